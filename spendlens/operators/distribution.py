"""Distribution statistics of amounts: exact (distributed) and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordinal import exact_quantiles


def distribution(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count, min, quartiles, max, mean and sample stddev of non-null ``value`` per group.

    The input is read once, into counts of each distinct value, which are checkpointed; the moments and the
    quartiles (exact, by linear interpolation) are taken from those, so a value that fills most rows is one
    row from there on. The squared deviations are summed around the mean, not as a difference of large sums.
    """
    group = list(group)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    v, n = F.col(value).cast("double"), F.when(F.col(value).isNotNull(), F.col("n")).otherwise(0)
    sums = counts.groupBy(*group).agg(
        F.sum(n).alias("amounts"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        (F.sum(v * n) / F.nullif(F.sum(n), F.lit(0))).alias("mean"),
    )
    means = sums.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("mean").alias("__mean"))
    apart = counts.join(means, [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group])
    spread = apart.groupBy(*group).agg(F.sum(n * (v - F.col("__mean")) ** 2).alias("__squares"))
    spread = spread.select(*[F.col(g).alias(f"__{g}") for g in group], "__squares")
    stats = sums.join(spread, [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group])
    stats = stats.withColumn("stddev", F.when(F.col("amounts") > 1, F.sqrt(F.col("__squares") / (F.col("amounts") - 1))))
    q = exact_quantiles(counts, group, value, [0.25, 0.5, 0.75], count="n")
    wide = q.groupBy(*group).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    out = stats.join(wide, [stats[g].eqNullSafe(wide[g]) for g in group], "left")
    return out.select(
        *[stats[g] for g in group], "amounts", "min_amount", "max_amount", "q1", "median", "q3",
        F.when(F.col("amounts") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("amounts") > 1, F.col("stddev")).alias("stddev"),
    )


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
    name: str = "amount",
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (rank error about n / accuracy)."""
    probs = [float(p) for p in probs]
    per = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, probs, accuracy).alias("__q")
    )
    return per.select(
        *group,
        F.posexplode("__q").alias("__i", name),
    ).select(*group, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("__i") + 1).alias("prob"), name)
