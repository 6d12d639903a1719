"""Spending totals and rankings over the full master (named queries taking ``(spark, data_dir)``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fiscal import fiscal_year, net_sum
from ..operators.aggregates import TOTAL, sum_by, top_n, top_n_per_group, top_n_per_group_bucketed
from ..operators.entities import name_entities
from ..operators.ordinal import exact_quantiles, row_ordinal
from ..operators.series import levels, stretches
from ..plans.master import master
from ..schema import (
    ACTION_DATE,
    AGENCY,
    AMOUNT,
    AWARD_KEY,
    KEY,
    PERIOD_END,
    PERIOD_START,
    PLACE_STATE_CODE,
    PLACE_STATE_NAME,
    RECIPIENT,
    RECIPIENT_ID,
    RECORD_ID,
    SET_ASIDE,
    SOURCE_YEAR,
    SUB_AGENCY,
)

# Modification number of the base award; every other value is a later modification.
BASE_MODIFICATION = "0"
# Columns by which an agency's yearly change is split.
DRIVERS = [SUB_AGENCY, RECIPIENT, "product_or_service_code", "award_type"]
# Logarithm of the entries of a vendor sketch; a full one takes a megabyte.
SKETCH_SIZE = 17


def sum_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations per awarding agency, rows without an agency left out."""
    return sum_by(master(spark, data_dir), [AGENCY], keep_null=False, row_count=None)


def sum_by_agency_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations per awarding agency, rows without an agency kept as one null group."""
    return sum_by(master(spark, data_dir), [AGENCY], keep_null=True, row_count=None)


def obligations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per source fiscal year, agency or not."""
    return sum_by(master(spark, data_dir), [SOURCE_YEAR])


def top_agencies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` agencies with the largest net obligations, ties by name."""
    totals = sum_by(master(spark, data_dir), [AGENCY], keep_null=False, row_count=None)
    return top_n(totals, AGENCY, n).select("rank", AGENCY, TOTAL)


def top_agencies_by_year(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest agencies of each source fiscal year."""
    totals = sum_by(master(spark, data_dir), [SOURCE_YEAR, AGENCY], keep_null=False, row_count=None)
    return top_n_per_group(totals, [SOURCE_YEAR], AGENCY, n).select(SOURCE_YEAR, "rank", AGENCY, TOTAL)


def top_recipients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` recipients with the largest net obligations, with their transaction rows."""
    totals = sum_by(master(spark, data_dir), [RECIPIENT], keep_null=False, row_count="transaction_rows")
    return top_n(totals, RECIPIENT, n).select("rank", RECIPIENT, TOTAL, "transaction_rows")


def obligations_by_sub_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per agency, sub-agency and source fiscal year (nulls are values)."""
    return sum_by(master(spark, data_dir), [AGENCY, SUB_AGENCY, SOURCE_YEAR])


def obligations_by_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations, transaction rows, action-date range and agency count per award.

    Two aggregation levels: (award, agency) first, then award. Both combine map-side, so an
    award holding a large share of all rows reaches its reducer as one partial row per task.
    """
    rows = master(spark, data_dir)
    per_agency = rows.groupBy("contract_award_unique_key", AGENCY).agg(
        F.sum("federal_action_obligation").alias("__sum"),
        F.count(F.lit(1)).alias("__rows"),
        F.min("action_date").alias("__first"),
        F.max("action_date").alias("__last"),
    )
    return per_agency.groupBy("contract_award_unique_key").agg(
        F.coalesce(F.sum("__sum"), F.lit(0)).cast("decimal(30,2)").alias(TOTAL),
        F.sum("__rows").cast("bigint").alias("transaction_rows"),
        F.min("__first").alias("first_action_date"),
        F.max("__last").alias("last_action_date"),
        F.count(AGENCY).alias("agency_count"),
    )


def recipient_concentration(spark: SparkSession, data_dir: str, ns=(1, 4, 10)) -> DataFrame:
    """Per fiscal year, the percent of the year's net total held by its 1, 4 and 10 largest recipients.

    The vendor-side view of concentration. The grand total counts every row (null recipient
    included); the largest recipients come from a bucketed two-stage top-k, since recipients
    per year grow with the data.
    """
    totals = sum_by(master(spark, data_dir), [SOURCE_YEAR, RECIPIENT], row_count=None).checkpoint()
    grand = totals.groupBy(SOURCE_YEAR).agg(net_sum(TOTAL).alias("grand_total"))
    top = top_n_per_group_bucketed(totals.where(F.col(RECIPIENT).isNotNull()), [SOURCE_YEAR], RECIPIENT, max(ns))
    held = top.groupBy(SOURCE_YEAR).agg(
        *[F.sum(F.when(F.col("rank") <= n, F.col(TOTAL))).alias(f"__top{n}") for n in ns]
    )
    out = grand.join(held, SOURCE_YEAR, "left")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).cast("int").alias("n"), F.coalesce(F.col(f"__top{n}"), F.lit(0)).alias("top")) for n in ns])
    ).alias("__s")
    out = out.select(SOURCE_YEAR, "grand_total", stacked)
    cr = F.when(F.col("grand_total") != 0, F.lit(100.0) * F.col("__s.top").cast("double") / F.col("grand_total").cast("double"))
    return out.select(SOURCE_YEAR, F.col("__s.n").alias("n"), cr.alias("cr_pct"))


def competition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per agency, year and extent of competition, with each part's share.

    ``share_pct`` is the part's percent of the agency-year's net total (null when that is 0);
    a rising share of non-competed obligations is a review signal.
    """
    return _category_mix(master(spark, data_dir), "extent_competed")


def set_aside_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per agency, year and set-aside type, with each part's share.

    ``type_of_set_aside`` null is its own part (no set-aside recorded); ``share_pct`` is the
    part's percent of the agency-year's net total (null when that is 0), the measure tracked
    against small-business set-aside goals.
    """
    return _category_mix(master(spark, data_dir), SET_ASIDE)


def _category_mix(rows: DataFrame, category: str) -> DataFrame:
    """Per named agency, fiscal year and ``category`` value: net total, rows and share of the agency-year.

    The grouped sum combines map-side; the share window then runs over the small aggregated
    table, one agency-year per window partition.
    """
    parts = sum_by(rows.where(F.col(AGENCY).isNotNull()), [AGENCY, SOURCE_YEAR, category], keep_null=True)
    share = _share_within(parts, [AGENCY, SOURCE_YEAR])
    return parts.select(AGENCY, SOURCE_YEAR, category, TOTAL, "row_count", share.alias("share_pct"))


def _share_within(parts: DataFrame, group: list[str]):
    """Percent of each row's net total within its ``group`` (null where the group's total is 0)."""
    whole = F.sum(TOTAL).over(Window.partitionBy(*group))
    return F.when(whole != 0, F.lit(100.0) * F.col(TOTAL).cast("double") / whole.cast("double"))


def state_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per place-of-performance state and fiscal year, with the year's share.

    Rows without a state code form their own null-state row so the shares of a year add up
    to 100. ``share_of_year_pct`` is the state's percent of the year's net total (null when
    that is 0). The state name is the alphabetically first non-null name reported for the
    code that year (extracts may spell it differently); it is an aggregate, not a grouping
    key, so one code never splits into several rows.
    """
    rows = master(spark, data_dir)
    per_state = rows.groupBy(PLACE_STATE_CODE, SOURCE_YEAR).agg(
        net_sum(AMOUNT).alias(TOTAL),
        F.count(F.lit(1)).alias("row_count"),
        F.min(PLACE_STATE_NAME).alias(PLACE_STATE_NAME),
    )
    share = _share_within(per_state, [SOURCE_YEAR])
    return per_state.select(
        PLACE_STATE_CODE, PLACE_STATE_NAME, SOURCE_YEAR, TOTAL, "row_count", share.alias("share_of_year_pct")
    )


def award_modification_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per award, net obligations of the base award and of its later modifications, ranked.

    ``base_obligation`` sums the rows with modification ``0``; ``modification_obligation`` sums
    every other modification (rows without a modification number count in neither). Growth is
    100 * modifications / base when the base is positive, otherwise null (the base may lie in an
    earlier, absent year). ``rank`` orders awards by modification obligations, largest first,
    ties by award key; rows without an award key are left out.

    The per-award sums combine map-side, so an award holding a third of all rows reaches its
    reducer as one partial row per task. The rank is a distributed ordinal over a range
    partitioning of the award table, not a window over all awards in one task.
    """
    rows = master(spark, data_dir).where(F.col(AWARD_KEY).isNotNull())
    mod = F.col("modification_number")
    is_base = mod == F.lit(BASE_MODIFICATION)
    is_later = mod.isNotNull() & (mod != F.lit(BASE_MODIFICATION))
    per_award = rows.groupBy(AWARD_KEY).agg(
        F.coalesce(F.sum(F.when(is_base, F.col(AMOUNT))), F.lit(0)).cast("decimal(30,2)").alias("base_obligation"),
        F.coalesce(F.sum(F.when(is_later, F.col(AMOUNT))), F.lit(0)).cast("decimal(30,2)").alias("modification_obligation"),
        F.count_if(is_later).cast("bigint").alias("modification_rows"),
        F.count_distinct(F.when(is_later, mod)).cast("bigint").alias("modification_count"),
    )
    per_award = per_award.withColumn("__neg_mod", -F.col("modification_obligation"))
    sums = ["base_obligation", "modification_obligation", "modification_rows", "modification_count"]
    ranked = row_ordinal(per_award, [], ["__neg_mod", AWARD_KEY, *sums], name="__pos")
    growth = F.when(
        F.col("base_obligation") > 0,
        F.lit(100.0) * F.col("modification_obligation").cast("double") / F.col("base_obligation").cast("double"),
    )
    return ranked.select(
        (F.col("__pos") + 1).cast("bigint").alias("rank"),
        AWARD_KEY,
        *sums,
        growth.alias("modification_growth_pct"),
    )


def funding_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per fiscal year that one agency funds through another's awards.

    Rows whose funding agency is named and differs from the named awarding agency; each
    (funding agency, awarding agency, year) pair is one flow, with its percent of the funding
    agency's total interagency funding that year (null when that total is 0). A grouped sum
    combined map-side, then a window over the small pair table per funding agency and year.
    """
    funder = "funding_agency_name"
    rows = master(spark, data_dir).where(
        F.col(funder).isNotNull() & F.col(AGENCY).isNotNull() & (F.col(funder) != F.col(AGENCY))
    )
    flows = sum_by(rows, [funder, AGENCY, SOURCE_YEAR])
    share = _share_within(flows, [funder, SOURCE_YEAR])
    return flows.select(funder, AGENCY, SOURCE_YEAR, TOTAL, "row_count", share.alias("share_of_funder_pct"))


def recipient_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net obligations and rows per year, recipient state and state of performance (nulls are values)."""
    flows = sum_by(master(spark, data_dir), [SOURCE_YEAR, "recipient_state_name", PLACE_STATE_NAME])
    return flows.withColumn("out_of_state", F.col("recipient_state_name") != F.col(PLACE_STATE_NAME))


def year_end_surge(spark: SparkSession, data_dir: str, last_month: int = 9) -> DataFrame:
    """Each agency's obligations by fiscal year of action, and the percent made in the year's last month."""
    rows = master(spark, data_dir).where(F.col(AGENCY).isNotNull() & F.col(ACTION_DATE).isNotNull())
    late = F.when(F.month(ACTION_DATE) == last_month, F.col(AMOUNT))
    sums = rows.groupBy(AGENCY, fiscal_year(ACTION_DATE, last_month + 1).alias("action_fy")).agg(
        net_sum(AMOUNT).alias(TOTAL), net_sum(late).alias("september_obligation")
    )
    share = F.lit(100.0) * F.col("september_obligation").cast("double") / F.col(TOTAL).cast("double")
    return sums.withColumn("september_pct", F.when(F.col(TOTAL) > 0, share))


def unusual_transactions(spark: SparkSession, data_dir: str, spread: float = 1.5) -> DataFrame:
    """Transactions far above the usual amounts of their product or service code.

    Amounts are compared on a ratio scale: the limit lies ``spread`` times the ratio between the
    code's quartiles (as a power) above the upper one. The needed columns are checkpointed once,
    since the quartiles and the listing both read them.
    """
    code = "product_or_service_code"
    rows = master(spark, data_dir).where((F.col(AMOUNT) > 0) & F.col(code).isNotNull())
    rows = rows.select(RECORD_ID, KEY, AGENCY, RECIPIENT, code, AMOUNT).checkpoint()
    quartiles = exact_quantiles(rows, [code], AMOUNT, [0.25, 0.75]).groupBy(code)
    limits = quartiles.agg(F.min("quantile").alias("q1"), F.max("quantile").alias("q3"))
    limits = limits.select(code, (F.col("q3") * F.pow(F.col("q3") / F.col("q1"), F.lit(spread))).alias("upper_limit"))
    times = F.col(AMOUNT).cast("double") / F.col("upper_limit")
    listed = rows.join(limits, code).where(F.col(AMOUNT).cast("double") > F.col("upper_limit"))
    return listed.select(*rows.columns, "upper_limit", times.alias("times_limit"))


def recipient_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient name: the vendor it belongs to, by shared identifiers or spelling, and both their obligations."""
    rows = master(spark, data_dir, extra=[RECIPIENT_ID]).where(F.col(RECIPIENT).isNotNull())
    sums = sum_by(rows, [RECIPIENT, RECIPIENT_ID], row_count=None).checkpoint()
    names = sums.groupBy(RECIPIENT).agg(F.sum(TOTAL).cast("decimal(30,2)").alias(TOTAL))
    names = names.join(name_entities(sums, RECIPIENT, RECIPIENT_ID), RECIPIENT)
    entities = names.groupBy("entity_name").agg(
        F.count("*").alias("name_count"), F.sum(TOTAL).cast("decimal(30,2)").alias("entity_obligation")
    )
    return names.join(entities, "entity_name").select(RECIPIENT, "entity_name", "name_count", TOTAL, "entity_obligation")


def running_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many awards each vendor has running at the same time, by stretches of days, and when it has most."""
    rows = master(spark, data_dir).where(F.col(RECIPIENT).isNotNull() & F.col(AWARD_KEY).isNotNull())
    rows = rows.where(F.col(PERIOD_END) >= F.col(PERIOD_START))
    awards = rows.groupBy(RECIPIENT, AWARD_KEY).agg(F.min(PERIOD_START).alias("start"), F.max(PERIOD_END).alias("end"))
    running = stretches(awards, [RECIPIENT], "start", "end")
    most = F.max("running").over(Window.partitionBy(RECIPIENT))
    return running.select(
        RECIPIENT, "from_date", "to_date", F.col("running").alias("running_awards"), (F.col("running") == most).alias("is_peak")
    )


def spending_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an agency's spending moved to a lastingly higher or lower level, as the levels between them.

    Series run from the October that begins the master's first fiscal year to the September that ends its last.
    """
    month = F.trunc(ACTION_DATE, "month").alias("month")
    cells = master(spark, data_dir).groupBy(AGENCY, month, SOURCE_YEAR).agg(net_sum(AMOUNT).alias(TOTAL)).checkpoint()
    dated = cells.where(F.col(AGENCY).isNotNull() & F.col("month").isNotNull())
    first, last = cells.agg(F.min(SOURCE_YEAR), F.max(SOURCE_YEAR)).first()
    if first is None:
        first = last = 1970  # without a fiscal year there are no rows to give a series
    period = F.sequence(F.make_date(F.lit(first - 1), F.lit(10), F.lit(1)), F.make_date(F.lit(last), F.lit(9), F.lit(1)), F.expr("interval 1 month"))
    months = dated.select(AGENCY).distinct().select(AGENCY, F.explode(period).alias("month"))
    sums = dated.groupBy(AGENCY, "month").agg(F.sum(F.col(TOTAL) * 100).cast("decimal(38,0)").alias("cents"))
    series = months.join(sums, [AGENCY, "month"], "left").fillna(0, "cents")
    found = levels(series, AGENCY, "month", "cents")
    return found.select(
        AGENCY, "from_month", "to_month", (F.col("mean") / 100).alias("mean_obligation"), (F.col("change") / 100).alias("change")
    )


def shared_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vendors any two agencies have in common, per fiscal year and, with a null year, over all years.

    Counted from one sketch of vendors per agency and year, so rows are read once and no vendor is paired with
    another. Counts are exact up to 2 ** SKETCH_SIZE vendors and off by about 0.3 percent beyond.
    """
    rows = master(spark, data_dir).where(F.col(AGENCY).isNotNull() & F.col(RECIPIENT).isNotNull())
    yearly = rows.groupBy(SOURCE_YEAR, AGENCY).agg(F.theta_sketch_agg(RECIPIENT, SKETCH_SIZE).alias("vendors")).checkpoint()
    whole = yearly.groupBy(AGENCY).agg(F.theta_union_agg("vendors", SKETCH_SIZE).alias("vendors"))
    periods = [yearly.where(F.col(SOURCE_YEAR).isNotNull()), whole.select(F.lit(None).cast("int").alias(SOURCE_YEAR), AGENCY, "vendors")]
    sets = periods[0].union(periods[1]).withColumn("n", F.theta_sketch_estimate("vendors"))
    a, b = (sets.select(SOURCE_YEAR, *[F.col(c).alias(f"{c}_{x}") for c in (AGENCY, "vendors", "n")]) for x in "ab")
    pairs = a.join(b, a[SOURCE_YEAR].eqNullSafe(b[SOURCE_YEAR]) & (F.col(f"{AGENCY}_a") < F.col(f"{AGENCY}_b"))).drop(b[SOURCE_YEAR])
    shared = F.theta_sketch_estimate(F.theta_intersection("vendors_a", "vendors_b"))
    found = pairs.select(
        SOURCE_YEAR, F.col(f"{AGENCY}_a").alias("agency_a"), F.col(f"{AGENCY}_b").alias("agency_b"),
        F.col("n_a").alias("vendors_a"), F.col("n_b").alias("vendors_b"), shared.alias("shared_vendors"),
    )
    return found.withColumn("shared_pct", 100 * F.col("shared_vendors") / F.least("vendors_a", "vendors_b"))


def growth_drivers(spark: SparkSession, data_dir: str, dimensions: Sequence[str] = DRIVERS) -> DataFrame:
    """Which sub-agencies, vendors, products and award types each agency's yearly change comes from, largest first."""
    value = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in dimensions]))
    rows = master(spark, data_dir).select(AGENCY, SOURCE_YEAR, AMOUNT, value.alias("own")).select("*", "own.*")
    cells = sum_by(rows, [AGENCY, SOURCE_YEAR, "dimension", "dimension_value"], row_count=None).checkpoint()
    period = cells.agg(F.min(SOURCE_YEAR).alias("first"), F.max(SOURCE_YEAR).alias("last"))

    zero = F.lit(0).cast("decimal(30,2)")
    own = F.struct(F.col(SOURCE_YEAR).alias("year"), zero.alias("before"), F.col(TOTAL).alias("after"))
    next_ = F.struct((F.col(SOURCE_YEAR) + 1).alias("year"), F.col(TOTAL).alias("before"), zero.alias("after"))
    sides = cells.where(F.col(AGENCY).isNotNull()).select(AGENCY, "dimension", "dimension_value", F.inline(F.array(own, next_)))
    sides = sides.join(F.broadcast(period), (F.col("year") > F.col("first")) & (F.col("year") <= F.col("last")))
    changes = sides.groupBy(AGENCY, F.col("year").alias(SOURCE_YEAR), "dimension", "dimension_value").agg(
        F.sum("before").cast("decimal(30,2)").alias("before_obligation"),
        F.sum("after").cast("decimal(30,2)").alias("after_obligation"),
    )
    change = (F.col("after_obligation") - F.col("before_obligation")).cast("decimal(31,2)")
    changes = changes.withColumns({"size": -F.abs(change), "unnamed": F.col("dimension_value").isNull()})
    # Sums and ranks come without a task for each agency, as one may have most of the vendors.
    order = ["size", "unnamed", "dimension_value", "before_obligation", "after_obligation"]
    ranked = row_ordinal(changes, [AGENCY, SOURCE_YEAR, "dimension"], order, name="place").withColumn("change", change)
    whole = ranked.where(F.col("dimension") == dimensions[0]).groupBy(AGENCY, SOURCE_YEAR).agg(F.sum("change").alias("whole"))
    part = 100 * F.col("change").cast("double") / F.nullif(F.col("whole").cast("double"), F.lit(0.0))
    return ranked.join(whole, [AGENCY, SOURCE_YEAR]).select(
        AGENCY, SOURCE_YEAR, "dimension", "dimension_value", "before_obligation", "after_obligation", "change",
        part.alias("contribution_pct"), (F.col("place") + 1).cast("int").alias("driver_rank"),
    )
