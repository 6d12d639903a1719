"""Filters for wide rows: a bitmap of hashed keys tells which rows a join or deduplication may concern.

Most rows of a large table are concerned by neither, as few keys repeat and few rows change. The bitmap
is broadcast, so those rows stay where they are and only the others are shuffled, sorted and compared in full.
A row can be taken for concerned by chance, which costs its shuffle and changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap (8 MB). When most of them are set, most rows are shuffled.
MARKS = 1 << 26


def split_by_marks(df: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may have a key in ``hashes`` (one column, the ``xxhash64`` of the keys), and all others."""
    name = hashes.columns[0]

    def word(h):
        return F.shiftright(F.pmod(h, F.lit(MARKS)), 6)

    def bit(h):
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))

    marks = hashes.groupBy(word(F.col(name)).alias("__word")).agg(F.bit_or(bit(F.col(name))).alias("__marks"))
    hashed = df.withColumn("__hash", F.xxhash64(*keys)).withColumn("__word", word(F.col("__hash")))
    found = hashed.join(F.broadcast(marks), "__word", "left")
    marked = F.coalesce(F.col("__marks").bitwiseAND(bit(F.col("__hash"))), F.lit(0)) != 0
    return found.where(marked).select(*df.columns), found.where(~marked).select(*df.columns)


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose keys may occur more than once (null equal to null), and those whose keys do not."""
    counts = df.select(F.xxhash64(*keys).alias("__of")).groupBy("__of").agg(F.count(F.lit(1)).alias("__n"))
    return split_by_marks(df, keys, counts.where("__n > 1").select("__of"))


def rows_with(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``: a semi join for few of many wide rows."""
    maybe, _ = split_by_marks(df, [key], keys.select(F.xxhash64(key).alias("__of")))
    return maybe.join(keys, key, "left_semi").select(*df.columns)


def rows_without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not in ``keys``: an anti join that drops few of many wide rows."""
    maybe, others = split_by_marks(df, [key], keys.select(F.xxhash64(key).alias("__of")))
    return others.union(maybe.join(keys, key, "left_anti").select(*df.columns))
