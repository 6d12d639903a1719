"""Validation reports of cleaned tables: per-group shape, stated-year counts and top agencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import AGENCY, AMOUNT, KEPT_COLUMNS, STATED_YEAR
from .aggregates import TOTAL, sum_by, top_n_per_group


def validate_groups(df: DataFrame, group: Sequence[str], top: int = 5) -> DataFrame:
    """Per group: rows, filled kept columns + 1, stated-year counts, null-year rows, top agencies.

    The rows are aggregated once, to (group, stated year, agency) cells holding row counts,
    amount sums and per-column "has a value" flags, combined map-side, and the cell table is
    checkpointed to the session's checkpoint folder. The shape, the stated-year counts and the
    agency leaders are all derived from those few cells, so the input (a whole cleaning plan,
    for the master) is computed once rather than once per branch: column pruning would
    otherwise give each branch its own narrower copy of the aggregation.
    """
    group = list(group)
    flags = [f"__has_{i}" for i in range(len(KEPT_COLUMNS))]
    cells = df.groupBy(*group, STATED_YEAR, AGENCY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(AMOUNT).alias("__amount"),
        *[F.max(F.col(c).isNotNull().cast("int")).alias(f) for c, f in zip(KEPT_COLUMNS, flags)],
    ).checkpoint(eager=True)
    shape = cells.groupBy(*group).agg(
        F.sum("__n").alias("row_count"),
        F.sum(F.when(F.col(STATED_YEAR).isNull(), F.col("__n")).otherwise(F.lit(0).cast("bigint"))).alias("null_year_rows"),
        *[F.max(f).alias(f) for f in flags],
    )
    filled = sum(F.col(f) for f in flags)
    shape = shape.select(*group, "row_count", (filled + 1).cast("int").alias("column_count"), "null_year_rows")

    years = (
        cells.where(F.col(STATED_YEAR).isNotNull())
        .groupBy(*group, STATED_YEAR)
        .agg(F.sum("__n").alias("n"))
        .groupBy(*group)
        .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(STATED_YEAR, "n")))).alias("year_rows"))
    )
    totals = sum_by(cells, group + [AGENCY], amount="__amount", keep_null=False, row_count=None)
    leaders = (
        top_n_per_group(totals, group, AGENCY, top)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("rank", AGENCY))).alias("__top"))
        .select(*group, F.col(f"__top.{AGENCY}").alias("top_agencies"))
    )
    out = shape.join(years, group, "left").join(leaders, group, "left")
    return out.select(
        *group, "row_count", "column_count",
        F.coalesce("year_rows", F.create_map().cast("map<int,bigint>")).alias("year_rows"),
        "null_year_rows",
        F.coalesce("top_agencies", F.array().cast("array<string>")).alias("top_agencies"),
    )


def compare_counts(full: DataFrame, lean: DataFrame, year: str) -> DataFrame:
    """Per-year and total row counts of two tables that should match, with a ``matches`` flag.

    Both sides are tagged and unioned, then one ``rollup`` yields the years and the total row
    (year null); a mismatch is reported as ``matches = false``, never raised.
    """
    both = full.select(year, F.lit(True).alias("__full")).unionByName(lean.select(year, F.lit(False).alias("__full")))
    out = both.rollup(year).agg(
        F.count_if(F.col("__full")).alias("full_rows"),
        F.count_if(~F.col("__full")).alias("lean_rows"),
        F.grouping(year).alias("__total"),
    )
    out = out.where((F.col("__total") == 1) | F.col(year).isNotNull())
    return out.select(year, "full_rows", "lean_rows", (F.col("full_rows") == F.col("lean_rows")).alias("matches"))


__all__ = ["validate_groups", "compare_counts", "TOTAL"]
