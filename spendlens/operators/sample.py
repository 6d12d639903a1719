"""Reproducible hash-ordered samples and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, order_col: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest md5(seed digits + key) (null key as ''), ties by ``order_col``.

    The same table and parameters always give the same rows; planned as a distributed top-k,
    so only ``n`` rows per task reach the final merge.
    """
    h = F.md5(F.concat(F.lit(str(seed)), F.coalesce(F.col(key), F.lit(""))))
    return df.withColumn("__h", h).orderBy("__h", order_col).limit(n).drop("__h")


def first_rows(df: DataFrame, order_col: str, n: int = 5, position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order_col`` ascending, numbered 1..n in ``position``."""
    top = df.orderBy(F.col(order_col).asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col(order_col).asc())).cast("int")
    return top.select(pos.alias(position), *df.columns)
