"""The ledger: transactions with their latest values; all rows are made up for the tests."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from spendlens.operators.kpi import agency_year_totals
from spendlens.plans import tables
from spendlens.plans.versions import current_version, publish
from spendlens.schema import AGENCY, AMOUNT, CLEAN_SCHEMA, KEY
from spendlens.session import shared_dir

OLD, NEW = datetime(2024, 1, 1), datetime(2025, 1, 1)


@pytest.fixture
def root(spark):
    return f"{shared_dir(spark)}/{uuid.uuid4().hex}"


def _rows(spark, rows):
    """Cleaned rows (record id, file, key, amount, agency, date)."""
    names = ["record_id", "source_file", KEY, AMOUNT, AGENCY, "last_modified_date"]
    full = [{**dict(zip(names, r)), AMOUNT: Decimal(r[3]), "source_fiscal_year": 2024} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in CLEAN_SCHEMA.names) for r in full], CLEAN_SCHEMA)


def _delivery(spark, rows):
    return _rows(spark, rows).withColumnRenamed("record_id", "row_number")


EXTRACTS = [
    (1, "f", "a", 1, "X", OLD), (2, "g", "a", 2, "X", OLD), (3, "g", "b", 3, "X", None), (4, "g", "b", 4, "X", OLD),
    (5, "f", None, 5, "X", OLD), (6, "f", None, 5, "X", OLD), (7, "f", "c", 7, "Y", NEW), (8, "f", "B", 8, None, None),
]
DELIVERED = [
    (1, "z", "a", 10, "X", OLD), (2, "y", "a", 11, "X", OLD), (1, "y", "b", 12, "Y", NEW), (3, "y", "c", 13, "X", OLD),
    (4, "y", "new", 14, "Z", None), (5, "y", None, 15, "X", None), (6, "y", "B", 16, None, None),
]
UPDATED = [
    ("", 0, 5, "y", 15), ("", 5, 0, "f", 5), ("", 6, 0, "f", 5), ("B", 0, 6, "y", 16), ("a", 0, 2, "y", 11),
    ("b", 0, 1, "y", 12), ("c", 7, 0, "f", 7), ("new", 0, 4, "y", 14),
]


def test_a_stopped_run_leaves_the_published_version(spark, root):
    assert current_version(spark, root) is None
    places = [publish(spark, root, lambda at, i=i: spark.range(i).write.mode("overwrite").parquet(at)) for i in (1, 2, 3)]
    assert places[0] == places[2] != places[1]

    def stop(at):
        spark.range(99).write.mode("overwrite").parquet(at)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        publish(spark, root, stop)
    assert current_version(spark, root) == (3, places[2]) and spark.read.parquet(places[2]).count() == 3


def test_masters_that_differ_are_not_published(spark, root, monkeypatch):
    rows = _rows(spark, EXTRACTS)
    built = tables.build_master(spark, rows, rows, root)
    assert tables.read_full(spark, f"{root}/years/full").count() == tables.read_full(spark, f"{built}/full").count() == 8
    read = tables.read_lean
    monkeypatch.setattr(tables, "read_lean", lambda spark, path: read(spark, path).limit(3))
    with pytest.raises(ValueError, match="not published"):
        tables.build_master(spark, rows, rows, root)
    assert current_version(spark, root) == (1, built)
