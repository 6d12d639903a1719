"""Grouped sums and top-k rankings of net obligations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fiscal import net_sum
from ..schema import AMOUNT

TOTAL = "total_obligation"


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    amount: str = AMOUNT,
    keep_null: bool = True,
    row_count: str | None = "row_count",
) -> DataFrame:
    """Net sum of ``amount`` per ``keys`` (nulls count 0); ``keep_null=False`` drops null-key rows.

    Partial aggregation runs before the shuffle, so a hot key costs one row per map task.
    """
    if not keep_null:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    aggs = [net_sum(amount).alias(TOTAL)]
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    return df.groupBy(*keys).agg(*aggs)


def rank_order(measure: str, name: str):
    """Ranking order: measure descending, ties by name ascending."""
    return [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()]


def top_n(totals: DataFrame, name: str, n: int, measure: str = TOTAL, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``measure`` (ties by ``name``), numbered 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject); the numbering
    window then runs over at most ``n`` rows.
    """
    order = rank_order(measure, name)
    top = totals.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    totals: DataFrame, group: Sequence[str], name: str, n: int, measure: str = TOTAL, rank_col: str = "rank"
) -> DataFrame:
    """The ``n`` largest rows within each ``group`` (ties by ``name``), numbered 1..n per group."""
    w = Window.partitionBy(*group).orderBy(*rank_order(measure, name))
    return totals.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def top_n_per_group_bucketed(
    totals: DataFrame, group: Sequence[str], name: str, n: int, measure: str = TOTAL, buckets: int = 64
) -> DataFrame:
    """:func:`top_n_per_group` for groups with very many names (recipients per year, say).

    Names are first spread over ``buckets`` hash buckets within each group and ranked there;
    only each bucket's ``n`` best go on to the final ranking, so no task ranks a whole group.
    The result equals the single-stage ranking: a name in the overall top ``n`` is in its
    bucket's top ``n``.
    """
    bucket = F.pmod(F.xxhash64(F.col(name)), F.lit(buckets))
    staged = totals.withColumn("__bucket", bucket)
    first = top_n_per_group(staged, list(group) + ["__bucket"], name, n, measure, rank_col="__brank")
    return top_n_per_group(first.drop("__bucket", "__brank"), group, name, n, measure)
