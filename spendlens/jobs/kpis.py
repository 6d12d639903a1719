"""Trend, growth, concentration and review KPIs of the full master, one function per named query.

Each builds its answer from the (agency, fiscal year) frame of ``operators.kpi``: the
transaction rows are scanned and aggregated once per query, everything after that runs on
agencies x years rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fiscal import net_sum
from ..operators import kpi
from ..operators.aggregates import TOTAL, top_n
from ..plans.master import master
from ..schema import AGENCY, SOURCE_YEAR


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.agency_year_frame(master(spark, data_dir))


def total_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net total of federal action obligations and the row count of the master."""
    return master(spark, data_dir).agg(net_sum("federal_action_obligation").alias(TOTAL), F.count(F.lit(1)).alias("row_count"))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percent growth of the yearly net total, years without rows counting 0."""
    return kpi.yearly_totals(_frame(spark, data_dir)).select(SOURCE_YEAR, TOTAL, "yoy_growth_pct")


def absolute_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year absolute change of the yearly net total."""
    return kpi.yearly_totals(_frame(spark, data_dir)).select(SOURCE_YEAR, TOTAL, "change")


def growth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the yearly growth rate in percentage points, labelled accelerating, steady or slowing."""
    return kpi.yearly_totals(_frame(spark, data_dir)).select(SOURCE_YEAR, "acceleration_pp", "trend")


def agency_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations of every agency in every year of the period, missing years as 0."""
    return kpi.agency_panel(_frame(spark, data_dir))


def agency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change and percent growth of each agency's net obligations."""
    growth = kpi.agency_growth(kpi.agency_panel(_frame(spark, data_dir)))
    return growth.select(AGENCY, SOURCE_YEAR, TOTAL, "change", "growth_pct")


def largest_increases(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` agencies whose net obligations rose most from the first to the last year."""
    period = kpi.agency_period(_frame(spark, data_dir))
    return top_n(period, AGENCY, n, measure="increase").select("rank", AGENCY, "first_total", "last_total", "increase")


def fastest_growing(spark: SparkSession, data_dir: str, n: int = 10, min_base: float = 0) -> DataFrame:
    """The ``n`` agencies with the highest period growth among those whose first year exceeds ``min_base``."""
    period = kpi.agency_period(_frame(spark, data_dir)).where(F.col("first_total") > F.lit(min_base))
    return top_n(period, AGENCY, n, measure="period_growth_pct").select(
        "rank", AGENCY, "first_total", "last_total", "period_growth_pct"
    )


def growth_vs_overall(spark: SparkSession, data_dir: str, margin_pp: float = 10.0) -> DataFrame:
    """Agency period growth against overall period growth, flagging agencies ahead by ``margin_pp``."""
    return kpi.growth_vs_overall(kpi.agency_period(_frame(spark, data_dir)), margin_pp)


def multi_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth and least-squares yearly slope of each agency's net obligations."""
    return kpi.agency_period(_frame(spark, data_dir)).select(AGENCY, "cagr_pct", "slope")


def spending_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each agency's year-over-year growth rates."""
    return kpi.volatility(kpi.agency_growth(kpi.agency_panel(_frame(spark, data_dir))))


def sharp_changes(spark: SparkSession, data_dir: str, threshold_pct: float = 25.0) -> DataFrame:
    """Agency-years whose growth reaches ``threshold_pct`` in either direction."""
    return kpi.sharp_changes(kpi.agency_growth(kpi.agency_panel(_frame(spark, data_dir))), threshold_pct)


def agency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's percent of total net obligations, with rank and cumulative percent."""
    rows = kpi.agency_shares(master(spark, data_dir))
    return rows.select("rank", AGENCY, TOTAL, "share_pct", "cumulative_pct")


def agency_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency shares, ranks and cumulative percents within each fiscal year."""
    rows = kpi.agency_shares(master(spark, data_dir), by_year=True)
    return rows.select(SOURCE_YEAR, AGENCY, "rank", TOTAL, "share_pct", "cumulative_pct")


def concentration_ratio(spark: SparkSession, data_dir: str, ns: Sequence[int] = (1, 4, 10)) -> DataFrame:
    """CR-n for each n: combined percent share of the n largest agencies."""
    return kpi.concentration(kpi.agency_shares(master(spark, data_dir), unnamed=True), ns)


def concentration_ratio_by_year(spark: SparkSession, data_dir: str, ns: Sequence[int] = (1, 4, 10)) -> DataFrame:
    """CR-n for each n within each fiscal year."""
    rows = kpi.agency_shares(master(spark, data_dir), by_year=True, unnamed=True)
    return kpi.concentration(rows, ns, group=[SOURCE_YEAR])


def high_spend_high_growth(spark: SparkSession, data_dir: str, q: float = 0.5) -> DataFrame:
    """Agencies whose total and period growth both reach their q-quantile, with positive growth."""
    return kpi.high_spend_high_growth(kpi.agency_period(_frame(spark, data_dir)), q)


def review_priority(spark: SparkSession, data_dir: str, weights: Sequence[float] = (1, 1, 1)) -> DataFrame:
    """Oversight ranking by the weighted mean of percent ranks of total, growth and volatility."""
    frame = kpi.agency_year_frame(_checkpointed_totals(spark, data_dir), aggregated=True)
    period = kpi.agency_period(frame)
    vol = kpi.volatility(kpi.agency_growth(kpi.agency_panel(frame)))
    return kpi.review_priority(period, vol, weights)


def _checkpointed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency-year totals of the master, materialized once for reports with many branches."""
    return kpi.agency_year_totals(master(spark, data_dir)).checkpoint(eager=True)


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per agency with its total, share, growth, trend, volatility, sharp years and priority."""
    totals = _checkpointed_totals(spark, data_dir)
    frame = kpi.agency_year_frame(totals, aggregated=True)
    period = kpi.agency_period(frame)
    growth = kpi.agency_growth(kpi.agency_panel(frame))
    vol = kpi.volatility(growth)
    sharp = kpi.sharp_changes(growth).groupBy(AGENCY).agg(F.count(F.lit(1)).alias("sharp_years"))
    share = kpi.agency_shares(totals, aggregated=True).select(AGENCY, "share_pct")
    flags = kpi.high_spend_high_growth(period).select(AGENCY, "flagged")
    prio = kpi.review_priority(period, vol).select(AGENCY, "priority_score", "priority_rank")
    vs = kpi.growth_vs_overall(period).select(AGENCY, "outpaces")
    out = (
        period.join(share, AGENCY, "left")
        .join(vs, AGENCY, "left")
        .join(vol.select(AGENCY, "volatility_pp"), AGENCY, "left")
        .join(sharp, AGENCY, "left")
        .join(flags, AGENCY, "left")
        .join(prio, AGENCY, "left")
    )
    return out.select(
        AGENCY, TOTAL, "share_pct", "increase", "period_growth_pct", "outpaces", "cagr_pct", "slope",
        "volatility_pp", F.coalesce("sharp_years", F.lit(0).cast("bigint")).alias("sharp_years"),
        "flagged", "priority_score", "priority_rank",
    )


def kpi_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fiscal year: total, change, growth, acceleration, agencies, CR-1/4/10 and top agency."""
    totals = _checkpointed_totals(spark, data_dir)
    frame = kpi.agency_year_frame(totals, aggregated=True)
    years = kpi.yearly_totals(frame)
    agencies = frame.where(F.col(AGENCY).isNotNull() & F.col("present")).groupBy(SOURCE_YEAR).agg(
        F.count(F.lit(1)).alias("agencies")
    )
    share_rows = kpi.agency_shares(totals, by_year=True, aggregated=True, unnamed=True)
    cr = kpi.concentration(share_rows, (1, 4, 10), group=[SOURCE_YEAR]).groupBy(SOURCE_YEAR).agg(
        *[F.max(F.when(F.col("n") == n, F.col("cr_pct"))).alias(f"cr{n}_pct") for n in (1, 4, 10)]
    )
    top = share_rows.where(F.col("rank") == 1).select(SOURCE_YEAR, F.col(AGENCY).alias("top_agency"))
    out = years.join(agencies, SOURCE_YEAR, "left").join(cr, SOURCE_YEAR, "left").join(top, SOURCE_YEAR, "left")
    return out.select(
        SOURCE_YEAR, TOTAL, "change", "yoy_growth_pct", "acceleration_pp",
        F.coalesce("agencies", F.lit(0).cast("bigint")).alias("agencies"),
        "cr1_pct", "cr4_pct", "cr10_pct", "top_agency",
    )


def dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows by agency and year with agency, year and grand subtotals."""
    return kpi.with_subtotals(kpi.agency_year_totals(master(spark, data_dir)))


def sql_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the master, panel and KPI views, then answer the yearly KPI question in SQL."""
    from ..plans.views import YEARLY_KPI_SQL, register_kpi_views

    register_kpi_views(spark, master(spark, data_dir))
    return spark.sql(YEARLY_KPI_SQL)
