from collections import Counter

import pytest

from spendlens.llm.mixing import mix_sources, share_budget

SCHEMA = "doc_id long, text string, lang string, source string, leaf int, part int, rest int"


def test_shortage_goes_to_siblings_first():
    have = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    assert share_budget(have, 100, {}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert share_budget(have, 180, {("b",): 2}) == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 100}
    assert share_budget(have, 1000, {}) == have
    assert share_budget(have, 50, {("a",): 0}) == {("b", "x"): 50}


def docs_of(spark):
    rows = [(i, "w " * (1 + i % 9), "en" if i % 10 else "de", "s0" if i % 3 else None, 0, 0, 0) for i in range(3000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_follow_the_weights(spark):
    docs = docs_of(spark)
    mixed = mix_sources(docs, ["lang", "source"], {("en",): 3.0}, share=0.4, max_epochs=4).collect()
    tokens = Counter()
    for r in mixed:
        tokens[r.lang] += r.n_tokens
    budget = 0.4 * sum(1 + i % 9 for i in range(3000))
    assert tokens["en"] == pytest.approx(0.75 * budget, abs=20) and tokens["de"] == pytest.approx(0.25 * budget, abs=20)
    epochs = Counter(r.doc_id for r in mixed)
    for lang in ("en", "de"):
        for rest in (0, 1):
            own = {epochs[i] for i in range(3000) if (i % 10 > 0) == (lang == "en") and bool(i % 3) == bool(rest)}
            assert max(own) - min(own) <= 1
    assert set(docs.columns) < set(mixed[0].__fields__)


def test_same_seed_same_rows(spark):
    runs = [
        {(r.doc_id, r.epoch) for r in mix_sources(docs_of(spark), ["lang"], {}, share=0.3, seed=s).collect()} for s in (1, 1, 2)
    ]
    assert runs[0] == runs[1] != runs[2]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", None), (3, "a b", "en", "x"), (3, "a b", "en", "x"), (None, "c", "en", "x")]
    docs = spark.createDataFrame([(*r, 0, 0, 0) for r in rows], SCHEMA)
    mixed = mix_sources(docs, ["lang", "source"], {}, share=1.0, max_epochs=1)
    assert Counter(r.doc_id for r in mixed.collect()) == {1: 1, 2: 1, 3: 2, None: 1}
    assert mix_sources(docs.limit(0), ["lang"], {}).count() == 0
