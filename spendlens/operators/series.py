"""Runs, stretches and levels over time: each works on one row per name and date, never on all of a name's rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months of a level at least, and the weight of the penalty that every break costs.
LEAST_MONTHS, PENALTY = 3, 3.0


def stretches(periods: DataFrame, names: Sequence[str], start: str, end: str) -> DataFrame:
    """Longest stretches of days on which the same number of a name's periods runs: from_date, to_date, running.

    Periods include both ends. Only the days on which the number changes are kept, so no period is
    compared with another; days without any period give no row.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("day"), F.lit(1).alias("by")), F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("by"))))
    days = periods.select(*names, change.alias("change")).groupBy(*names, "change.day").agg(F.sum("change.by").alias("by"))
    over = Window.partitionBy(*names).orderBy("day")
    counted = days.where("by != 0").select(
        *names,
        F.col("day").alias("from_date"),
        F.date_sub(F.lead("day").over(over), 1).alias("to_date"),
        F.sum("by").over(over).alias("running"),
    )
    return counted.where("running > 0")


def runs(events: DataFrame, names: Sequence[str], day: str, amount: str, max_gap: int) -> DataFrame:
    """Runs of a name's events that follow each other within ``max_gap`` days: first_date, last_date, events, total."""
    days = events.groupBy(*names, F.col(day).alias("day")).agg(F.count("*").alias("n"), F.sum(amount).alias("sum"))
    over = Window.partitionBy(*names).orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(over)) > max_gap, F.lit(False)).cast("int")
    numbered = days.withColumn("starts", starts).withColumn("run", F.sum("starts").over(over))
    return numbered.groupBy(*names, "run").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("events"), F.sum("sum").alias("total")
    ).drop("run")


def cut_levels(values: Sequence[int], least: int = LEAST_MONTHS, weight: float = PENALTY) -> list[int]:
    """Places where a series moves to another level for good, by the cheapest cut into segments.

    A segment costs the squared differences from its mean, and every break ``weight`` * ln(n) * half the
    mean squared difference of neighbours. Ties go to fewer breaks, then to earlier ones. Sums are taken of
    whole numbers, so a flat series of any height costs nothing and has no break.
    """
    n = len(values)
    if n < 2 * least:
        return []
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    penalty = weight * math.log(n) * steps / (n - 1) / 2
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def cost(i: int, j: int) -> float:
        return ((squares[j] - squares[i]) * (j - i) - (sums[j] - sums[i]) ** 2) / (j - i)

    # Costs that differ by less than this are ties.
    unit = max(cost(0, n) * 1e-12, 1e-12)
    best: dict[int, tuple[float, list[int]]] = {}
    for j in range(least, n + 1):
        options = [(cost(0, j), [])]
        options += [(best[i][0] + penalty + cost(i, j), [*best[i][1], i]) for i in range(least, j - least + 1)]
        best[j] = min(options, key=lambda o: (round(o[0] / unit), len(o[1]), o[1]))
    return best[n][1]


def levels(months: DataFrame, name: str, month: str, value: str) -> DataFrame:
    """Levels of each name's monthly series: from_month, to_month, mean and change from the level before.

    ``months`` has one row for every name and month; ``value`` holds whole numbers. A name's series is as long
    as the period, however many rows it was summed from.
    """

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(month)
        values, dates = [int(v) for v in rows[value]], list(rows[month])
        ends = [*cut_levels(values), len(values)]
        found, start, before = [], 0, None
        for end in ends:
            mean = sum(values[start:end]) / (end - start)
            found.append((rows[name].iloc[0], dates[start], dates[end - 1], mean, None if before is None else mean - before))
            start, before = end, mean
        return pd.DataFrame(found, columns=[name, "from_month", "to_month", "mean", "change"])

    return months.groupBy(name).applyInPandas(of, f"{name} string, from_month date, to_month date, mean double, change double")
