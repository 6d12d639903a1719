import random

import pytest
import xxhash

from spendlens.llm.simhash import RADIUS, fingerprint, simhash_groups

SCHEMA = "doc_id long, text string, print string, cell int"


def slow_fingerprint(text, words):
    own = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split() if w]
    size = min(words, len(own)) or 1
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + size]), 42) for i in range(len(own) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(texts):
    prints = {k: slow_fingerprint(t, 4) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= RADIUS:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (prints[k], group[k]) for k in texts}


@pytest.mark.parametrize("crowd", [2000, 3])
def test_groups_equal_all_pairs(spark, crowd):
    random.seed(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "Über x", 6: "über x", 7: " ".join(vocabulary * 400)}
    for i in range(6):
        text = random.choices(vocabulary, k=random.choice([200, 900, 3000]))
        for j in range(25):
            texts[100 * i + j + 10] = " ".join(text)
            text[random.randrange(len(text))] = random.choice(vocabulary)
    rows = [(k, t, "x", 1) for k, t in texts.items()]
    found = simhash_groups(spark.createDataFrame(rows, SCHEMA), crowd=crowd).collect()
    expected = brute_force(texts)
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in found} == expected
    assert len(found) == len(texts) and len({g for _, g in expected.values()}) < len(texts) / 2


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c", None, None)] * 2 + [(2, "a  B c", None, None)]
    found = simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1)]
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_text_counts_all_shingles(monkeypatch):
    text = " ".join(str(i * i % 977) for i in range(5000))
    monkeypatch.setattr("spendlens.llm.simhash.CHUNK", 700)
    assert fingerprint(text, 4) % 2**64 == slow_fingerprint(text, 4)
