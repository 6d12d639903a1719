"""Keep-first deduplication and the companion reports of what it removes.

"First" is always defined by an explicit ordering column (the load position ``record_id``),
never by physical row order, so results do not depend on partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .marks import split_repeated

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group (nulls compare equal): the first by ``order_by`` ascending.

    Planned as a row_number filter, which Spark turns into a WindowGroupLimit on both sides of
    the shuffle: every map task forwards only its first row per group, so a hot key (or the
    null key) cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_first_of_wide(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """:func:`keep_first` for wide rows: only those whose keys may be repeated are shuffled and sorted.

    Reads ``df`` three times, once for the keys alone; a query of few columns is better off with one shuffle.
    """
    repeated, single = split_repeated(df, keys)
    return single.union(keep_first(repeated, keys, order_by))


def dropped_by_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    payload: Sequence[str],
    kept_name: str = "kept_record_id",
) -> DataFrame:
    """Rows that :func:`keep_first` removes, each with the order value of the row that was kept.

    ``same_payload`` tells whether the dropped row equals the kept one in every ``payload``
    column (null equal to null). The kept rows (one per key) are joined back on the keys with
    null-safe equality; a skewed key is a one-row build side, which adaptive execution splits.
    """
    kept = keep_first(df, keys, [order_col]).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(order_col).alias(kept_name),
        *[F.col(c).alias(f"__p_{c}") for c in payload],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    joined = df.join(kept, on=cond, how="inner").where(F.col(order_col) != F.col(kept_name))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"__p_{c}"))
    return joined.select(*df.columns, kept_name, same.alias("same_payload"))


def keep_first_full_row(df: DataFrame, ignore: Sequence[str], order_col: str) -> DataFrame:
    """One row per group of rows equal in every column but ``ignore`` (null equal to null).

    Returns the surviving rows' ``ignore`` columns (the first by ``order_col``, which must be unique and
    not null); the data columns can be joined back by it. Only rows whose hash occurs again are compared in
    full. These collapse before the shuffle, in a hash aggregation that holds one number per row.
    """
    data = [c for c in df.columns if c not in ignore]
    repeated, single = split_repeated(df, data)
    first = repeated.groupBy(*data).agg(F.min(order_col).alias(order_col)).select(order_col)
    return single.select(*ignore).union(repeated.select(*ignore).join(first, order_col, "left_semi").select(*ignore))
