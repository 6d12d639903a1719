"""Table profiles: shape, per-column types and nulls, missingness, empty columns.

Every profile is a single aggregation pass over the table (one ``agg`` holding an expression per
column), unpivoted to one row per column afterwards, so the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``__rows`` plus the null count of each column under its own name."""
    return df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )


def _per_column(counts: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    return counts.unpivot(["__rows"], list(cols), "column_name", value)


def _ranked(df: DataFrame, measure: str) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc(), F.col("column_name").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Name, declared type and null count per column, ranked by nulls descending then name."""
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(c, t) for c, t in df.dtypes if c in cols], "column_name string, data_type string"
    )
    nulls = _per_column(_null_counts(df, cols), cols, "null_count").drop("__rows")
    return _ranked(nulls.join(F.broadcast(types), "column_name"), "null_count").select(
        "column_name", "data_type", "null_count", "rank"
    )


def missing_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count and percent of rows per column, ranked by count descending then name."""
    per = _per_column(_null_counts(df, cols), cols, "missing_count")
    pct = F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("missing_count") / F.col("__rows"))
    return _ranked(per.withColumn("missing_pct", pct), "missing_count").select(
        "column_name", "missing_count", "missing_pct", "rank"
    )


def all_null_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns whose every value is null (all of them for an empty table)."""
    counts = df.agg(F.lit(0).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    return _per_column(counts, cols, "non_null").where(F.col("non_null") == 0).select("column_name")


def drop_all_null_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` without the columns of ``cols`` that hold no value.

    The output schema depends on the data, so the (at most ``len(cols)``) empty column names are
    computed first; the rows themselves never leave the executors.
    """
    empty = [r.column_name for r in all_null_columns(df, cols).collect()]
    return df.drop(*empty)


def table_shape(tables: dict[str, DataFrame], data_columns: dict[str, Sequence[str]]) -> DataFrame:
    """Row count and data-column count of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(data_columns[name])).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
