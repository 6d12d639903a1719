"""Distributed row numbering and exact order statistics without single-task windows.

``row_number() over (partition by g order by o)`` sends a whole group to one task; when one file
or one year holds a third of all rows that task becomes the job. Here rows are instead
range-partitioned on (group, order) so every task gets an equal slice, numbered locally from
the partition's row positions, and shifted by the sizes of the earlier slices of the same
group (a small table: at most partitions + groups rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_ordinal(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Positions of ``df``'s (group, order) rows: group, order and ``name``, 0-based within group.

    Only the group and order columns are numbered; join the result back on them (or on a row
    key among them) to attach positions to wide rows. Rows that tie on (group, order) get
    distinct consecutive positions in an unspecified order; when (group, order) is unique the
    numbering is exact.

    The range-partitioned, locally numbered rows are checkpointed to the session's checkpoint
    folder before the per-slice sizes are taken from them: range bounds come from sampling, so
    both uses must read one materialized numbering rather than two recomputations.
    """
    group, order = list(group), list(order)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group + order]
    ranged = df.select(*group, *order).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id().cast("long")
    tagged = (
        ranged.withColumn("__pid", pid)
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy("__pid", *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first")
    )
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = stats.select(
        F.col("__pid").alias("__spid"),
        *[F.col(g).alias(f"__s_{g}") for g in group],
        "__offset",
        "__first",
    )
    cond = [F.col("__pid") == F.col("__spid")] + [F.col(g).eqNullSafe(F.col(f"__s_{g}")) for g in group]
    joined = tagged.join(stats, on=cond, how="inner")
    ordinal = (F.col("__offset") + F.col("__local") - F.col("__first")).cast("long")
    return joined.select(*group, *order, ordinal.alias(name))


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], count: str | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` by linear interpolation between closest ranks.

    For n non-null values sorted ascending, quantile p sits at position h = (n - 1) * p and is
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]). Returns group, ``prob`` and
    ``quantile`` (double).

    ``count`` names a column that says how often a row's value occurs. Equal values are counted first, so a value that fills most rows is one row from there on. The
    distinct values are range-partitioned and checkpointed; running counts within each slice, plus
    those of the group's earlier slices, give the value at any position.
    """
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        (F.sum(count) if count else F.count(F.lit(1))).alias("__n")
    )
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in [*group, value]])
    ranged = ranged.withColumn("__slice", F.spark_partition_id()).checkpoint()

    slices = ranged.groupBy("__slice", *group).agg(F.sum("__n").alias("__held"))
    whole = Window.partitionBy(*group)
    slices = slices.select(
        F.col("__slice").alias("__of"), *[F.col(g).alias(f"__of_{g}") for g in group],
        (F.sum("__held").over(whole.orderBy("__slice")) - F.col("__held")).alias("__before"),
        F.sum("__held").over(whole).alias("__all"),
    )
    within = F.sum("__n").over(Window.partitionBy("__slice", *group).orderBy(value))
    same = [F.col("__slice") == F.col("__of")] + [F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in group]
    ranked = ranged.withColumn("__within", within).join(slices, same)

    def at(position):
        return F.min(F.when(F.col("__before") + F.col("__within") > position, F.col(value))).cast("double")

    picked = []
    for p in map(float, probs):
        h = (F.col("__all") - 1) * F.lit(p)
        picked.append(F.struct(F.lit(p).alias("prob"), at(F.floor(h)).alias("lo"), at(F.ceil(h)).alias("hi"), F.max(h - F.floor(h)).alias("part")))
    found = ranked.groupBy(*group).agg(F.array(*picked).alias("__q")).select(*group, F.inline("__q"))
    return found.select(*group, "prob", (F.col("lo") + F.col("part") * (F.col("hi") - F.col("lo"))).alias("quantile"))
