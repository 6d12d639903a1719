"""Physical-plan properties the jobs rely on at scale, read from ``explain`` output."""

import contextlib
import io
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from spendlens.jobs import spending, tables
from spendlens.plans.master import master
from spendlens.plans.tables import OPEN_FILES, write_partitioned
from spendlens.schema import SOURCE_YEAR


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_agencies_plan(spark, sf001):
    plan = _plan(spending.top_agencies(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The keep-first dedup limits rows per key before and after its shuffle.
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan
    # The folder table is broadcast; transaction rows are shuffled once for dedup, once for the sum.
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 2
    assert "TakeOrderedAndProject" in plan
    # Only the columns the query uses are read from the extracts.
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    widest = max(len(s.split(",")) for s in schemas)
    assert widest <= 6


def test_master_has_one_row_shuffle(spark, sf001):
    plan = _plan(master(spark, sf001))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1


def test_year_rows_push_folder_filter(spark, sf001):
    plan = _plan(tables.year_rows(spark, sf001, 2024))
    assert "StringStartsWith(source_file" in plan


def test_years_are_written_without_sorting_the_rows(spark, tmp_path, monkeypatch):
    write, seen = DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(spark.conf.get(OPEN_FILES)) or write(self, path))
    before = spark.conf.get(OPEN_FILES)
    rows = spark.range(300).selectExpr("id", f"cast(2000 + id % 30 as int) {SOURCE_YEAR}")
    write_partitioned(rows, f"{tmp_path}/table")  # more years than are written side by side
    assert int(seen[0]) > 4 and spark.conf.get(OPEN_FILES) == before
    assert sorted(spark.read.parquet(f"{tmp_path}/table").collect()) == sorted(rows.collect())
    with pytest.raises(AnalysisException):
        write_partitioned(rows, f"{tmp_path}/table", mode="error")
    assert spark.conf.get(OPEN_FILES) == before
