import random

import pytest

from rows import folders, raw_rows
from spendlens.operators import marks
from spendlens.operators.dedup import keep_first, keep_first_full_row, keep_first_of_wide
from spendlens.plans.cleaning import clean_contracts

KEY = "contract_transaction_unique_key"


def _rows(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, *range(400)]), "x") for i in range(600)]
    return spark.createDataFrame(rows, "id long, file string, key int, value string")


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_rows_with_a_key_of_their_own_are_told_apart(spark):
    rows = spark.createDataFrame([(i, i % 990) for i in range(1000)], "id long, key long")
    repeated, single = marks.split_repeated(rows, ["key"])
    repeated, single = _ids(repeated), _ids(single)
    assert sorted(repeated + single) == list(range(1000))
    assert {*range(10), *range(990, 1000)} <= {*repeated} and len(repeated) < 30


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_wide_rows_are_deduplicated_as_others(spark, monkeypatch, bits):
    monkeypatch.setattr(marks, "MARKS", bits)
    rows = _rows(spark)
    assert _ids(keep_first_of_wide(rows, ["file", "key"], ["id"])) == _ids(keep_first(rows, ["file", "key"], ["id"]))
    assert _ids(keep_first_full_row(rows, ["id"], "id")) == _ids(keep_first(rows, ["file", "key", "value"], ["id"]))


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_rows_with_and_without_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(marks, "MARKS", bits)
    rows, keys = _rows(spark), spark.createDataFrame([(k,) for k in (1, 2, 2, 399, None)], "key int")
    assert _ids(marks.rows_with(rows, keys, "key")) == _ids(rows.where("key IN (1, 2, 399)"))
    assert _ids(marks.rows_without(rows, keys, "key")) == _ids(rows.where("key IS NULL OR key NOT IN (1, 2, 399)"))
    assert marks.rows_without(rows, keys, "key").columns == rows.columns


def test_whole_rows_are_cleaned_as_few_columns(spark):
    rnd = random.Random(4)
    rows = raw_rows(spark, [
        {"record_id": i, "source_file": f"FY2021_x/{rnd.choice('ab')}.csv", KEY: rnd.choice([None, " N/A", *"abcdefgh", f"k{i}"])}
        for i in range(80)
    ])
    for scope in ("file", "year", "global"):
        wide, plain = (clean_contracts(rows, folders(spark), scope, wide=w).orderBy("record_id").collect() for w in (True, False))
        assert wide == plain
