import random

from pyspark.sql import functions as F

from rows import folders, raw_rows
from spendlens.operators.dedup import dropped_by_keep_first, keep_first, keep_first_full_row
from spendlens.operators.ordinal import exact_quantiles, row_ordinal
from spendlens.plans.cleaning import clean_contracts, clean_contracts_chunked

KEY = "contract_transaction_unique_key"
F1, F2 = "FY2021_x/a.csv", "FY2021_x/b.csv"


def _ids(df):
    return sorted(r.record_id for r in df.select("record_id").collect())


def _raw(spark):
    # File 1 holds key a three times, file 2 once; padded and blank keys clean to a / null.
    return raw_rows(spark, [
        {"record_id": 1, "source_file": F1, KEY: "a", "federal_action_obligation": "1"},
        {"record_id": 2, "source_file": F1, KEY: " a ", "federal_action_obligation": "2"},
        {"record_id": 3, "source_file": F1, KEY: "a\t", "federal_action_obligation": "3"},
        {"record_id": 4, "source_file": F2, KEY: "a", "federal_action_obligation": "4"},
        {"record_id": 5, "source_file": F2, KEY: None},
        {"record_id": 6, "source_file": F2, KEY: "  "},
        {"record_id": 7, "source_file": F2, KEY: "N/A"},
        {"record_id": 8, "source_file": F2, KEY: "A"},
    ])


def test_scopes(spark):
    raw = _raw(spark)
    assert _ids(clean_contracts(raw, folders(spark), "global")) == [1, 5, 8]
    assert _ids(clean_contracts(raw, folders(spark), "file")) == [1, 4, 5, 8]
    assert _ids(clean_contracts(raw, folders(spark), "year")) == [1, 5, 8]


def test_chunks(spark):
    raw = _raw(spark)
    # Chunks of two raw rows: file 1 -> {1,2}, {3}; file 2 -> {4,5}, {6,7}, {8}.
    assert _ids(clean_contracts_chunked(raw, folders(spark), 2)) == [1, 3, 4, 5, 6, 8]
    assert _ids(clean_contracts_chunked(raw, folders(spark), 200_000)) == _ids(clean_contracts(raw, folders(spark), "file"))


def test_chunks_match_brute_force(spark):
    rnd = random.Random(5)
    ids = rnd.sample(range(400), 260)
    rows = [{"record_id": i, "source_file": rnd.choice([F1, F1, F2, None]), KEY: rnd.choice("abcd")} for i in ids]
    for size in (1, 7, 50, 120):
        expected, seen, position = [], set(), {}
        for r in sorted(rows, key=lambda r: r["record_id"]):
            place = position[r["source_file"]] = position.get(r["source_file"], -1) + 1
            key = (r["source_file"], place // size, r[KEY])
            if key not in seen:
                seen.add(key)
                expected.append(r["record_id"])
        assert _ids(clean_contracts_chunked(raw_rows(spark, rows), folders(spark), size)) == expected


def test_source_year_tag(spark):
    out = clean_contracts(_raw(spark), folders(spark), "file")
    assert {r[0] for r in out.select("source_fiscal_year").distinct().collect()} == {2021}


def test_keep_null_keys_as_one(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("k", 3)], "k string, id long")
    assert sorted(r.id for r in keep_first(df, ["k"], ["id"]).collect()) == [1, 3]


def test_quarantine(spark):
    df = spark.createDataFrame(
        [("f", "a", 1, "x"), ("f", "a", 2, "x"), ("f", "a", 3, "y"), ("f", None, 4, "z"), ("f", None, 5, "z"), ("g", "a", 6, "x")],
        "f string, k string, id long, v string",
    )
    got = sorted((r.id, r.kept_record_id, r.same_payload) for r in dropped_by_keep_first(df, ["f", "k"], "id", ["k", "v"]).collect())
    assert got == [(2, 1, True), (3, 1, False), (5, 4, True)]


def test_full_row_dedup(spark):
    df = spark.createDataFrame(
        [(1, "f1", "x", "1"), (2, "f2", "x", "1"), (3, "f1", "x", "2"), (4, "f1", None, None), (5, "f3", None, None), (6, "f1", "x ", "1")],
        "record_id long, source_file string, a string, b string",
    )
    got = sorted((r.record_id, r.source_file) for r in keep_first_full_row(df, ["record_id", "source_file"], "record_id").collect())
    assert got == [(1, "f1"), (3, "f1"), (4, "f1"), (6, "f1")]


def test_row_ordinal_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["g1", "g2", None, "hot"]) if i % 3 else "hot", i * 7 % 1009) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o long").dropDuplicates()
    got = {(r.g, r.o): r.pos for r in row_ordinal(df, ["g"], ["o"], name="pos", num_partitions=5).collect()}
    expected = {}
    for g in {g for g, _ in got}:
        for i, o in enumerate(sorted(o for gg, o in got if gg == g)):
            expected[(g, o)] = i
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rnd = random.Random(3)
    rows = [(y, float(rnd.choice([0, 1, 1, 2.5, rnd.randint(-50, 500)]))) for y in (1, 2) for _ in range(257)]
    rows += [(3, 42.0), (4, None)]
    df = spark.createDataFrame(rows, "y int, v double")
    got = {(r.y, r.prob): r.quantile for r in exact_quantiles(df, ["y"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for y in (1, 2, 3):
        vals = [v for yy, v in rows if yy == y and v is not None]
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert abs(got[(y, p)] - float(np.quantile(vals, p))) < 1e-9
    assert not any(k[0] == 4 for k in got)


def test_quarantine_matches_brute_force(spark, odd):
    from spendlens.plans.cleaning import cleaned_rows, dropped_duplicates
    from spendlens.sources.extracts import read_folders, read_harmonized
    from spendlens.schema import KEPT_COLUMNS

    raw = read_harmonized(spark, odd)
    fast = dropped_duplicates(raw)
    brute = dropped_by_keep_first(cleaned_rows(raw, read_folders(spark, odd)), ["source_file", KEY], "record_id", KEPT_COLUMNS)
    cols = ["record_id", "source_file", KEY, "kept_record_id", "same_payload"]
    assert sorted(fast.select(*cols).collect()) == sorted(brute.select(*cols).collect())


def test_quantiles_of_mostly_equal_values(spark):
    rows = [("a", 0)] * 5000 + [("a", 10), ("a", None), (None, 1), (None, 2), ("b", 7), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(4)
    found = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.5, 1.0]).collect()}
    assert found == {("a", 0.5): 0, ("a", 1.0): 10, (None, 0.5): 1.5, (None, 1.0): 2, ("b", 0.5): 7, ("b", 1.0): 7}
