"""Trend, growth, concentration and review KPIs of net obligations.

Every KPI starts from one aggregation of the transaction rows to (agency, fiscal year) totals;
the windows, ranks and quantiles below then run on that small table (agencies x years rows),
never on transaction rows. Unpartitioned windows appear only after that aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fiscal import growth_pct
from ..schema import AGENCY, SOURCE_YEAR
from .aggregates import TOTAL, rank_order, sum_by



def _zero() -> Column:
    return F.lit(0).cast("decimal(30,2)")


def _all():
    """Window over every row; used only on aggregated (agency x year) tables."""
    return Window.partitionBy()


def agency_year_totals(df: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    """Net total and rows per (agency, year) present, null agency included: the one transaction-level
    aggregation every KPI starts from. Reports built from several KPIs compute it once and
    checkpoint it, so their branches read this small table instead of the transactions."""
    return sum_by(df, [agency, year])


def with_subtotals(totals: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    """:func:`agency_year_totals` with subtotals per agency, per year and over all; two flags tell them apart."""
    return (
        totals.cube(agency, year)
        .agg(
            F.grouping(agency).cast("boolean").alias("agency_rollup"),
            F.grouping(year).cast("boolean").alias("year_rollup"),
            F.sum(TOTAL).cast("decimal(30,2)").alias(TOTAL),
            F.sum("row_count").alias("row_count"),
        )
        .select(agency, year, "agency_rollup", "year_rollup", TOTAL, "row_count")
    )


def agency_year_frame(
    df: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR, aggregated: bool = False
) -> DataFrame:
    """(agency, year) totals filled out to every year of the period, null agency included.

    The period runs from the first to the last year present in ``df`` (rows of any agency); a
    missing agency-year totals 0 with row_count 0, so ``lag`` always means the previous year.
    Columns: agency, year, total_obligation, row_count, year_total (all agencies that year),
    present (the agency had rows that year), first_year, last_year. Each agency's few years are
    gathered into one row and filled out from it, so the transactions are read once.
    """
    agg = df if aggregated else agency_year_totals(df, agency, year)
    cell = F.struct(F.col(year), F.struct(TOTAL, "row_count"))
    agencies = agg.groupBy(agency).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(year).isNotNull(), cell))).alias("cells"),
        F.min(year).alias("first"),
        F.max(year).alias("last"),
    )
    spanned = agencies.select(
        agency, "cells", F.min("first").over(_all()).alias("first_year"), F.max("last").over(_all()).alias("last_year")
    )
    years = spanned.select("*", F.explode(F.sequence("first_year", "last_year")).alias(year))
    filled = years.withColumn("cell", F.try_element_at("cells", F.col(year))).select(
        agency,
        year,
        F.coalesce(F.col(f"cell.{TOTAL}"), _zero()).alias(TOTAL),
        F.coalesce(F.col("cell.row_count"), F.lit(0).cast("bigint")).alias("row_count"),
        F.col("cell").isNotNull().alias("present"),
        "first_year",
        "last_year",
    )
    return filled.withColumn(
        "year_total", F.sum(TOTAL).over(Window.partitionBy(year)).cast("decimal(30,2)")
    )


def agency_panel(frame: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    """Panel of non-null agencies: one row per agency and year of the period."""
    return frame.where(F.col(agency).isNotNull()).select(agency, year, TOTAL, "row_count")


def yearly_totals(frame: DataFrame, year: str = SOURCE_YEAR) -> DataFrame:
    """Total over all rows (null agency included) per year of the period, with yoy KPIs."""
    years = frame.groupBy(year).agg(F.first("year_total").alias(TOTAL), F.sum("row_count").alias("row_count"))
    w = Window.orderBy(year)
    prev = F.lag(TOTAL).over(w)
    out = years.select(
        year, TOTAL, "row_count",
        (F.col(TOTAL) - prev).cast("decimal(31,2)").alias("change"),
        growth_pct(prev, F.col(TOTAL)).alias("yoy_growth_pct"),
    )
    acc = F.col("yoy_growth_pct") - F.lag("yoy_growth_pct").over(w)
    out = out.withColumn("acceleration_pp", acc)
    trend = (
        F.when(F.col("acceleration_pp") > 0, "accelerating")
        .when(F.col("acceleration_pp") < 0, "slowing")
        .when(F.col("acceleration_pp") == 0, "steady")
    )
    return out.withColumn("trend", trend)


def agency_growth(panel: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    """Year-over-year change and percent growth per agency (a filled 0 is a real previous value)."""
    w = Window.partitionBy(agency).orderBy(year)
    prev = F.lag(TOTAL).over(w)
    return panel.select(
        agency, year, TOTAL,
        prev.alias("previous_total"),
        (F.col(TOTAL) - prev).cast("decimal(31,2)").alias("change"),
        growth_pct(prev, F.col(TOTAL)).alias("growth_pct"),
    )


def agency_period(frame: DataFrame, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    """Per non-null agency: total, first/last-year totals, period growth, overall growth, CAGR, slope."""
    per = frame.groupBy(agency).agg(
        F.sum(TOTAL).cast("decimal(30,2)").alias(TOTAL),
        F.min_by(TOTAL, year).alias("first_total"),
        F.max_by(TOTAL, year).alias("last_total"),
        F.min_by("year_total", year).alias("overall_first"),
        F.max_by("year_total", year).alias("overall_last"),
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col(TOTAL).cast("double"), F.col(year).cast("double")).alias("slope"),
    )
    k = F.col("years")
    first, last = F.col("first_total"), F.col("last_total")
    cagr = F.when(
        (first > 0) & (last > 0) & (k > 1),
        F.lit(100.0) * (F.pow(last.cast("double") / first.cast("double"), F.lit(1.0) / (k - 1)) - 1),
    )
    return per.where(F.col(agency).isNotNull()).select(
        agency, TOTAL, "first_total", "last_total",
        (last - first).cast("decimal(31,2)").alias("increase"),
        growth_pct(first, last).alias("period_growth_pct"),
        growth_pct(F.col("overall_first"), F.col("overall_last")).alias("overall_growth_pct"),
        cagr.alias("cagr_pct"),
        F.when(k >= 2, F.col("slope")).alias("slope"),
    )


def growth_vs_overall(period: DataFrame, margin_pp: float = 10.0, agency: str = AGENCY) -> DataFrame:
    gap = F.col("period_growth_pct") - F.col("overall_growth_pct")
    return period.select(
        agency, "period_growth_pct", "overall_growth_pct", gap.alias("gap_pp"),
        F.coalesce(gap > F.lit(margin_pp), F.lit(False)).alias("outpaces"),
    )


def volatility(growth: DataFrame, agency: str = AGENCY) -> DataFrame:
    """Sample standard deviation of each agency's non-null growth rates (null with fewer than two)."""
    return growth.groupBy(agency).agg(
        F.count("growth_pct").alias("growth_rates"),
        F.stddev_samp("growth_pct").alias("volatility_pp"),
    ).select(
        agency, "growth_rates",
        F.when(F.col("growth_rates") >= 2, F.col("volatility_pp")).alias("volatility_pp"),
    )


def sharp_changes(growth: DataFrame, threshold_pct: float = 25.0, agency: str = AGENCY, year: str = SOURCE_YEAR) -> DataFrame:
    g = F.col("growth_pct")
    return growth.where(g.isNotNull() & (F.abs(g) >= F.lit(threshold_pct))).select(
        agency, year, "previous_total", TOTAL, "growth_pct",
        F.when(g > 0, "up").otherwise("down").alias("direction"),
    )


def shares(
    totals: DataFrame, grand: str, name: str = AGENCY, group: Sequence[str] = (), unnamed: bool = False
) -> DataFrame:
    """Rank, percent share of ``grand`` and cumulative percent of named rows within ``group``.

    ``totals`` holds one row per (group, name) including a null name, whose total counts in
    ``grand`` only. Shares are null when the grand total is 0. ``unnamed`` keeps the null name's row,
    without a rank.
    """
    has_name = F.col(name).isNotNull()
    named = totals if unnamed else totals.where(has_name)
    w_rank = Window.partitionBy(*group).orderBy(has_name.desc(), *rank_order(TOTAL, name))
    share = F.when(F.col(grand) != 0, F.lit(100.0) * F.col(TOTAL).cast("double") / F.col(grand).cast("double"))
    ranked = named.select(
        *group, name, TOTAL, grand,
        F.when(has_name, F.row_number().over(w_rank).cast("int")).alias("rank"),
        share.alias("share_pct"),
    )
    running = Window.partitionBy(*group).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("cumulative_pct", F.sum("share_pct").over(running))


def agency_shares(
    df: DataFrame,
    by_year: bool = False,
    agency: str = AGENCY,
    year: str = SOURCE_YEAR,
    aggregated: bool = False,
    unnamed: bool = False,
) -> DataFrame:
    """Agency shares of net obligations over the whole table or per year (only agencies with rows).

    ``aggregated``: ``df`` already holds :func:`agency_year_totals`.
    """
    group = [year] if by_year else []
    if aggregated:
        totals = df.groupBy(*group, agency).agg(F.sum(TOTAL).cast("decimal(30,2)").alias(TOTAL))
    else:
        totals = sum_by(df, group + [agency], row_count=None)
    totals = totals.withColumn("grand_total", F.sum(TOTAL).over(Window.partitionBy(*group)))
    return shares(totals, "grand_total", agency, group, unnamed)


def concentration(share_rows: DataFrame, ns: Sequence[int] = (1, 4, 10), group: Sequence[str] = ()) -> DataFrame:
    """CR-n: percent of the grand total held by the n largest named rows, one row per n (and group).

    Built from rank-filtered sums of the already ranked share rows, so no pairs are formed. Unnamed
    rows, kept by ``shares(unnamed=True)``, only make sure that a group without named ones has its rows.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col("rank") <= n, F.col(TOTAL))), _zero()).alias(f"__cr{n}") for n in ns
    ]
    aggs.append(F.first("grand_total").alias("__grand"))
    per = share_rows.groupBy(*group).agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).cast("int").alias("n"), F.col(f"__cr{n}").alias("top")) for n in ns])
    ).alias("__s")
    out = per.select(*group, "__grand", stacked)
    grand = F.col("__grand")
    cr = F.when(grand != 0, F.lit(100.0) * F.col("__s.top").cast("double") / grand.cast("double"))
    return out.select(*group, F.col("__s.n").alias("n"), cr.alias("cr_pct"))


def quantile_cut(col: str, q: float) -> Column:
    """Exact q-quantile (linear interpolation) of ``col`` over all rows, as a window column."""
    return F.percentile(F.col(col), F.lit(q)).over(_all())


def high_spend_high_growth(period: DataFrame, q: float = 0.5, agency: str = AGENCY) -> DataFrame:
    g = F.col("period_growth_pct")
    out = period.select(
        agency, TOTAL, "period_growth_pct",
        quantile_cut(TOTAL, q).cast("double").alias("total_cut"),
        quantile_cut("period_growth_pct", q).cast("double").alias("growth_cut"),
    )
    flagged = (F.col(TOTAL) >= F.col("total_cut")) & (g >= F.col("growth_cut")) & (g > 0)
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def review_priority(
    period: DataFrame, vol: DataFrame, weights: Sequence[float] = (1.0, 1.0, 1.0), agency: str = AGENCY
) -> DataFrame:
    """Weighted mean of percent ranks of total, period growth and volatility (nulls rank lowest).

    The order goes by the weighted sum of whole ranks, in which equal scores are exactly equal.
    """
    base = period.select(agency, TOTAL, "period_growth_pct").join(vol.select(agency, "volatility_pp"), agency, "left")
    measures = {
        "total_pr": F.round(F.col(TOTAL).cast("double"), 6),
        "growth_pr": F.round(F.col("period_growth_pct"), 6),
        "volatility_pr": F.round(F.col("volatility_pp"), 6),
    }
    ranked = base.select(
        agency,
        *[
            F.percent_rank().over(Window.orderBy(expr.asc_nulls_first())).alias(name)
            for name, expr in measures.items()
        ],
        sum(
            w * F.rank().over(Window.orderBy(expr.asc_nulls_first())) for w, expr in zip(weights, measures.values())
        ).alias("__ranks"),
    )
    w1, w2, w3 = (float(w) for w in weights)
    score = (w1 * F.col("total_pr") + w2 * F.col("growth_pr") + w3 * F.col("volatility_pr")) / F.lit(w1 + w2 + w3)
    ranked = ranked.withColumn("priority_score", score)
    order = Window.orderBy(F.col("__ranks").desc(), F.col(agency).asc())
    return ranked.withColumn("priority_rank", F.row_number().over(order).cast("int")).drop("__ranks")
