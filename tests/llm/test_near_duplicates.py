import random

import numpy as np
import pytest

from spendlens.operators.components import connected_components
from spendlens.llm.hashing import U64
from spendlens.llm.near_duplicates import likely_similarity, near_duplicate_groups, sketch

SCHEMA = "doc_id long, text string, id string, band int, component string"


def brute_force(texts: dict, words: int, percent: int) -> dict:
    """(set size, smallest linked id) of each text, from all pairs."""
    sets = {}
    for key, text in texts.items():
        own = (text or "").lower().split()
        size = min(words, len(own)) or 1
        sets[key] = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs(spark, words):
    random.seed(words)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: " ".join(vocabulary * 300)}
    for i in range(12):
        text = random.choices(vocabulary, k=random.choice([8, 40, 150]))
        for j in range(12):
            texts[100 * i + j + 10] = " ".join(text)
            text[random.randrange(len(text))] = random.choice(vocabulary)
    rows = [(k, t, "x", 1, "y") for k, t in texts.items()]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, words, 80)
    assert len(found) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c", None, None, None)] * 2 + [(2, "a b c", None, None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 3000)).astype(U64)
    b[:2400] = a[:2400]
    both = sketch([a, b, np.unique(np.concatenate([a, b]))], 512)
    assert (np.maximum(both[0], both[1]) == both[2]).all()
    size = np.array([3000.0])
    assert abs(likely_similarity(size, size, both[:1], both[1:2])[0] - 2400 / 3600) < 0.1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
