import pytest
from pyspark.sql.utils import AnalysisException

from spendlens.operators import profile
from spendlens.operators.validate import compare_counts


def test_missing_summary(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y"), (4, "z")], "a int, b string")
    got = {r.column_name: (r.missing_count, r.missing_pct, r.rank) for r in profile.missing_summary(df, ["a", "b"]).collect()}
    assert got == {"b": (1, 25.0, 1), "a": (0, 0.0, 2)}
    empty = df.limit(0)
    got = {r.column_name: (r.missing_count, r.missing_pct) for r in profile.missing_summary(empty, ["a", "b"]).collect()}
    assert got == {"a": (0, None), "b": (0, None)}


def test_column_profile_types(spark):
    df = spark.createDataFrame([(1, None, None)], "a int, b string, c decimal(20,2)")
    got = {r.column_name: (r.data_type, r.null_count, r.rank) for r in profile.column_profile(df, ["a", "b", "c"]).collect()}
    assert got == {"b": ("string", 1, 1), "c": ("decimal(20,2)", 1, 2), "a": ("int", 0, 3)}


def test_all_null_and_drop(spark):
    df = spark.createDataFrame([(1, None, "x", "f1"), (2, None, None, "f2")], "id int, empty string, partial string, f string")
    assert [r.column_name for r in profile.all_null_columns(df, ["empty", "partial"]).collect()] == ["empty"]
    assert profile.drop_all_null_columns(df, ["empty", "partial"]).columns == ["id", "partial", "f"]
    assert sorted(r.column_name for r in profile.all_null_columns(df.limit(0), ["empty", "partial"]).collect()) == ["empty", "partial"]


def test_compare_counts_reports_mismatch(spark):
    full = spark.createDataFrame([(2021,), (2021,), (2022,)], "y int")
    lean = spark.createDataFrame([(2021,), (2023,)], "y int")
    got = {r.y: (r.full_rows, r.lean_rows, r.matches) for r in compare_counts(full, lean, "y").collect()}
    assert got == {2021: (2, 1, False), 2022: (1, 0, False), 2023: (0, 1, False), None: (3, 2, False)}
    same = {r.y: r.matches for r in compare_counts(full, full, "y").collect()}
    assert all(same.values()) and None in same


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    rows = profile.table_shape({"full": df, "lean": df.select("x")}, {"full": ["x", "y"], "lean": ["x"]}).collect()
    assert {r.table_name: (r.row_count, r.column_count) for r in rows} == {"full": (1, 2), "lean": (1, 1)}
