"""Data-quality reports over the cleaned files and the master tables (named queries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fiscal import fiscal_year, net_sum
from ..operators import profile
from ..operators.aggregates import TOTAL
from ..operators.validate import compare_counts, validate_groups
from ..plans.master import lean, master
from ..plans.tables import read_full, read_lean
from ..plans.versions import current_version
from ..schema import (
    ACTION_DATE,
    AMOUNT,
    FULL_DATA_COLUMNS,
    KEY,
    LEAN_COLUMNS,
    RECORD_ID,
    SOURCE_FILE,
    SOURCE_YEAR,
    STATED_YEAR,
)
from ..session import table_location
from .tables import built_master


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned file: rows, filled columns, stated-year counts and its five largest agencies."""
    return validate_groups(master(spark, data_dir), [SOURCE_FILE, SOURCE_YEAR])


def validate_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source fiscal year of the master: the same checks as validate_files."""
    return validate_groups(master(spark, data_dir), [SOURCE_YEAR])


def validate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year and total row counts of the written full and lean masters, flagged when they differ.

    The masters are the published ones, built first if there are none.
    """
    version = current_version(spark, table_location(spark, "tables", data_dir))
    folder = version[1] if version else built_master(spark, data_dir)
    return compare_counts(read_full(spark, f"{folder}/full"), read_lean(spark, f"{folder}/lean"), SOURCE_YEAR)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and data-column counts of the full and lean masters."""
    full = master(spark, data_dir)
    return profile.table_shape(
        {"full": full, "lean": lean(full)}, {"full": FULL_DATA_COLUMNS, "lean": LEAN_COLUMNS}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of every data column of the full master, most nulls first."""
    return profile.column_profile(master(spark, data_dir), FULL_DATA_COLUMNS)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent per data column of the full master, highest first."""
    return profile.missing_summary(master(spark, data_dir), FULL_DATA_COLUMNS)


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data columns of the master that hold no value at all."""
    return profile.all_null_columns(master(spark, data_dir), FULL_DATA_COLUMNS)


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master without its all-null data columns."""
    return profile.drop_all_null_columns(master(spark, data_dir, wide=True), FULL_DATA_COLUMNS)


def fiscal_year_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stated action fiscal year within each source fiscal year, nulls included."""
    return master(spark, data_dir).groupBy(SOURCE_YEAR, STATED_YEAR).agg(F.count(F.lit(1)).alias("row_count"))


def fiscal_year_consistency(spark: SparkSession, data_dir: str, start_month: int = 10) -> DataFrame:
    """Per source year: rows with a missing or disagreeing stated or date-derived fiscal year."""
    rows = master(spark, data_dir)
    date_fy = fiscal_year(ACTION_DATE, start_month)
    stated = F.col(STATED_YEAR)
    return rows.groupBy(SOURCE_YEAR).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(stated.isNull()).alias("stated_missing"),
        F.count_if(F.col(ACTION_DATE).isNull()).alias("date_missing"),
        F.count_if(stated.isNotNull() & F.col(ACTION_DATE).isNotNull() & (stated != date_fy)).alias("stated_vs_date"),
        F.count_if(F.col(ACTION_DATE).isNotNull() & (date_fy != F.col(SOURCE_YEAR))).alias("date_vs_source"),
    )


def late_reported_transactions(spark: SparkSession, data_dir: str, start_month: int = 10) -> DataFrame:
    """Rows and net obligations reported in another fiscal year's extract than their action date's."""
    rows = master(spark, data_dir).where(F.col(ACTION_DATE).isNotNull())
    rows = rows.withColumn("action_fy", fiscal_year(ACTION_DATE, start_month)).where(F.col("action_fy") != F.col(SOURCE_YEAR))
    return rows.groupBy(SOURCE_YEAR, "action_fy").agg(
        F.count(F.lit(1)).alias("rows"), net_sum(AMOUNT).alias(TOTAL)
    ).select(
        SOURCE_YEAR, "action_fy", (F.col(SOURCE_YEAR) - F.col("action_fy")).cast("int").alias("lag_years"), "rows", TOTAL
    )


def cross_file_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys held by two or more master rows, with their file, year and amount spread.

    Pre-aggregated to (key, file, year, amount), so repeated rows of one key collapse map-side. Files, years and
    amounts are counted for repeated keys only; most keys occur once.
    """
    rows = master(spark, data_dir).where(F.col(KEY).isNotNull())
    cells = rows.groupBy(KEY, SOURCE_FILE, SOURCE_YEAR, AMOUNT).agg(
        F.count(F.lit(1)).alias("__n"), F.min(RECORD_ID).alias("__first")
    ).checkpoint()
    repeated = cells.groupBy(KEY).agg(F.sum("__n").alias("rows"), F.min("__first").alias("first_record_id")).where("rows >= 2")
    spread = cells.join(repeated.select(KEY), KEY, "left_semi").groupBy(KEY).agg(
        F.count_distinct(SOURCE_FILE).alias("files"),
        F.count_distinct(SOURCE_YEAR).alias("years"),
        (F.count_distinct(AMOUNT) + F.max(F.col(AMOUNT).isNull().cast("int"))).cast("bigint").alias("amount_variants"),
    )
    return repeated.join(spread, KEY).select(KEY, "rows", "files", "years", "amount_variants", "first_record_id")


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, exact quartiles, mean and spread of amounts per source fiscal year."""
    from ..operators.distribution import distribution

    return distribution(master(spark, data_dir), [SOURCE_YEAR], AMOUNT)


def amount_quantiles_approx(spark: SparkSession, data_dir: str, probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of amounts per source fiscal year, for inputs too large to rank."""
    from ..operators.distribution import approx_quantiles

    return approx_quantiles(master(spark, data_dir), [SOURCE_YEAR], AMOUNT, probs)
