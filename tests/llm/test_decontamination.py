import random

from spendlens.llm import decontamination
from spendlens.llm.decontamination import benchmark_passages

DOCS, ITEMS = "doc_id long, text string, item string, words int", "item_id long, text string, size int"


def brute_force(text: str, item: str) -> bool:
    """Whether any window of the item's length shares 80 percent of the five-word runs."""
    def runs(words):
        out = {}
        for i in range(max(0, len(words) - 4)):
            key = tuple(words[i : i + 5])
            out[key] = out.get(key, 0) + 1
        return out

    words, own = text.lower().split(), item.lower().split()
    for at in range(len(words)):
        a, b = runs(words[at : at + len(own)]), runs(own)
        common = sum(min(n, b.get(k, 0)) for k, n in a.items())
        if common and 100 * common >= 80 * (sum(a.values()) + sum(b.values()) - common):
            return True
    return False


def test_windows_equal_brute_force(spark):
    random.seed(11)
    vocabulary = [f"w{i}" for i in range(300)]
    items = {i: random.choices(vocabulary, k=random.randint(20, 60)) for i in range(25)}
    docs = {}
    for i in range(150):
        copy = list(items[i % 25])
        for _ in range(i // 50):
            copy[random.choice([0, 1, -1, -2, random.randrange(len(copy))])] = "changed"
        docs[i] = " ".join(random.choices(vocabulary, k=30) + copy + random.choices(vocabulary, k=30))
    found = benchmark_passages(
        spark.createDataFrame([(i, t, "", 0) for i, t in docs.items()], DOCS),
        spark.createDataFrame([(i, " ".join(w), 0) for i, w in items.items()], ITEMS),
    ).collect()
    wanted = {(d, i) for d, t in docs.items() for i, w in items.items() if brute_force(t, " ".join(w))}
    assert {(r.doc_id, r.item_id) for r in found} == wanted and 60 < len(wanted) < 150


def test_words_put_in_and_left_out(spark):
    random.seed(12)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = {i: random.sample(vocabulary, 59) for i in range(20)}
    docs = {}
    for i in range(120):
        copy = list(items[i % 20])
        if i < 20:
            copy = copy[1:30] + ["new", "words"] + copy[30:-1]
        for _ in range(i // 20):
            at = random.randrange(len(copy))
            copy[at : at + random.randint(0, 2)] = random.choices(vocabulary, k=random.randint(0, 2))
        docs[i] = " ".join(random.choices(vocabulary, k=30) + copy + random.choices(vocabulary, k=30))
    found = benchmark_passages(
        spark.createDataFrame([(i, t, "", 0) for i, t in docs.items()], DOCS),
        spark.createDataFrame([(i, " ".join(w), 0) for i, w in items.items()], ITEMS),
    ).collect()
    wanted = {(d, i) for d, t in docs.items() for i, w in items.items() if brute_force(t, " ".join(w))}
    assert {(r.doc_id, r.item_id) for r in found} == wanted and {(i, i) for i in range(20)} <= wanted


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "yes, NO"), (3, "yes, NO"), (4, "word " * 50_000), (5, "It is: one two three four five!"), (None, "yes no")]
    items = [(1, None), (2, ""), (3, "Yes no"), (3, "Yes no"), (4, "one two three four five")]
    docs = spark.createDataFrame([(*d, "", 0) for d in docs], DOCS)
    items = spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    found = benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(3, 3, 0, 2), (5, 4, 2, 5)}
    assert benchmark_passages(docs.limit(0), items).count() == benchmark_passages(docs, items.limit(0)).count() == 0


def test_shuffles_only_texts_that_may_hold_an_item(spark, monkeypatch):
    held = "one two three four five six seven"
    docs = [(i, held if i % 50 == 0 else f"other words {i} " * 200, "", 0) for i in range(500)]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, held, 0)], ITEMS)
    found = benchmark_passages(docs, items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    wanted = {(i, 1.0) for i in range(0, 500, 50)}
    assert {(r.doc_id, r.similarity) for r in found.collect()} == wanted
    monkeypatch.setattr(decontamination, "BROADCAST_IDS", 3)
    assert {(r.doc_id, r.similarity) for r in benchmark_passages(docs, items).collect()} == wanted


def test_compares_windows_without_sorting_their_words(spark):
    held = "one two three four five six seven"
    docs = spark.createDataFrame([(i, f"word {i} {held} and more", "", 0) for i in range(20)], DOCS)
    found = benchmark_passages(docs, spark.createDataFrame([(1, held, 0)], ITEMS))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate(" in line or "Sort [" in line or "Exchange hash" in line]
    assert grouped and not any("window#" in line for line in grouped)
    assert {(r.doc_id, r.first_word, r.similarity) for r in found.collect()} == {(i, 2, 1.0) for i in range(20)}
