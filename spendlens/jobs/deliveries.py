"""Jobs over deliveries of raw CSV files (named queries taking ``(spark, data_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.kpi import with_subtotals
from ..operators.series import runs
from ..plans import ledger
from ..plans.cleaning import clean_tagged
from ..plans.master import master
from ..plans.tables import write_clean_table
from ..schema import ACTION_DATE, AMOUNT, KEPT_COLUMNS, MODIFICATION, OFFICE, RECIPIENT, RECORD_ID, SOURCE_FILE, SOURCE_YEAR
from ..session import table_location
from ..sources.deliveries import read_staged, stage_files
from ..sources.extracts import table_path


def clean_delivered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a delivery of raw CSV files into typed rows, the first row per key within each file.

    Stages the files, reads them by their own headers, and writes the clean table with a report of
    the rows read and written per file, replacing both on a rerun; returns the written table.
    """
    root = table_location(spark, "delivery", data_dir)
    stage_files(spark.read.parquet(table_path(data_dir, "delivered_csv")), f"{root}/staged")
    raw = read_staged(spark, f"{root}/staged").withColumnRenamed("row_number", RECORD_ID)
    table = write_clean_table(spark, raw, clean_tagged(raw, wide=True), root)
    return table.withColumnRenamed(RECORD_ID, "row_number").select(SOURCE_FILE, "row_number", *KEPT_COLUMNS, SOURCE_YEAR)


def _updated(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Ledger versions of the extracts alone and with the delivery taken in."""
    root = table_location(spark, "ledger", data_dir)
    before = ledger.open_ledger(spark, f"{root}/extracts", master(spark, data_dir, wide=True))
    return before, ledger.apply_delivery(spark, before, clean_delivered_csv(spark, data_dir), f"{root}/updated")


def apply_delivery_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master brought up to date with a delivery: each transaction once, with its latest values."""
    return ledger.read_master(spark, _updated(spark, data_dir)[1])


def delivery_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delivery revises each agency's yearly obligations, and the transactions it adds or corrects."""
    return ledger.revisions(spark, *_updated(spark, data_dir))


def current_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's totals, kept current while one delivery per fiscal year arrives after another."""
    root = table_location(spark, "dashboard", data_dir)
    version = ledger.open_ledger(spark, root, master(spark, data_dir, wide=True))
    delivered = clean_delivered_csv(spark, data_dir)
    for (year,) in delivered.select(SOURCE_YEAR).distinct().orderBy(SOURCE_YEAR).collect():
        new = delivered.where(delivered[SOURCE_YEAR].eqNullSafe(year))
        version = ledger.apply_delivery(spark, version, new, root, whole=False)
    return with_subtotals(ledger.read_totals(spark, version))


def split_purchases(spark: SparkSession, data_dir: str, limit: int = 10_000, max_gap: int = 30) -> DataFrame:
    """Small orders of one office from one vendor in quick succession, which may be one purchase split under ``limit``.

    An order is the base award of a purchase; orders within ``max_gap`` days of the one before form a run.
    """
    orders = apply_delivery_to_master(spark, data_dir).where(
        (F.col(MODIFICATION) == "0") & (F.col(AMOUNT) > 0) & (F.col(AMOUNT) < limit)
        & F.col(ACTION_DATE).isNotNull() & F.col(OFFICE).isNotNull() & F.col(RECIPIENT).isNotNull()
    )
    found = runs(orders, [OFFICE, RECIPIENT], ACTION_DATE, AMOUNT, max_gap)
    return found.select(
        OFFICE, RECIPIENT, "first_date", "last_date", F.col("events").alias("order_count"),
        F.col("total").cast("decimal(30,2)").alias("total_obligation"),
        ((F.col("events") > 1) & (F.col("total") >= limit)).alias("may_be_split"),
    )
