"""Value cleaning and deduplication of the raw extracts (named queries taking ``(spark, data_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import nullify_na_tokens as _nullify_na
from ..operators.clean import nullify_sentinels as _nullify_sentinels
from ..operators.clean import coerce_columns, parse_clean_text, string_columns, trim_columns
from ..operators.dedup import keep_first_full_row
from ..plans.cleaning import clean_contracts, clean_contracts_chunked, dropped_duplicates
from ..plans.tables import write_report
from ..schema import (
    DATE_COLUMNS,
    FULL_COLUMNS,
    INTEGER_COLUMNS,
    KEPT_COLUMNS,
    KEY,
    MONEY_COLUMNS,
    PARSED_COLUMNS,
    RECORD_ID,
    SOURCE_FILE,
    TIMESTAMP_COLUMNS,
)
from ..session import table_location
from ..sources.extracts import STANDARD_EXTRACT, read_folders, read_harmonized, read_raw_table

# Rows per block in the chunked (batch-parity) deduplication mode.
CHUNK_SIZE = 200_000


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the standard extract stripped of leading and trailing Unicode white space."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    cols = string_columns(raw, exclude=[SOURCE_FILE])
    return trim_columns(raw.select(RECORD_ID, *cols), cols)


def nullify_text_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns trimmed, with the placeholders '', 'nan' and 'None' turned into null."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    cols = string_columns(raw, exclude=[SOURCE_FILE])
    return _nullify_sentinels(raw.select(RECORD_ID, *cols), cols)


def nullify_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns trimmed, with the nineteen not-available spellings turned into null."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    cols = string_columns(raw, exclude=[SOURCE_FILE])
    return _nullify_na(raw.select(RECORD_ID, *cols), cols)


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns as decimal cents and count columns as integers; unparseable values null."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    cols = MONEY_COLUMNS + INTEGER_COLUMNS
    return coerce_columns(raw.select(RECORD_ID, *cols), cols)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates and the last-modified instant parsed strictly; invalid values null."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    cols = DATE_COLUMNS + TIMESTAMP_COLUMNS
    return coerce_columns(raw.select(RECORD_ID, *cols), cols)


def rejected_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column, the trimmed raw values cleaning turned into null though they held data.

    Written to the table ``quarantine/rejected_values``, which is returned.
    Only rejected cells are exploded (an array of per-column structs filtered to non-null), so
    the aggregation sees one row per rejected cell, never one per cell.
    """
    raw = _nullify_na(read_harmonized(spark, data_dir).select(RECORD_ID, *PARSED_COLUMNS), PARSED_COLUMNS)
    cells = []
    for c in PARSED_COLUMNS:
        rejected = F.col(c).isNotNull() & parse_clean_text(c).isNull()
        cells.append(F.when(rejected, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))))
    exploded = raw.select(
        RECORD_ID, F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("__cell")
    )
    report = exploded.groupBy(
        F.col("__cell.column_name").alias("column_name"), F.col("__cell.raw_value").alias("raw_value")
    ).agg(F.count(F.lit(1)).alias("rows"), F.min(RECORD_ID).alias("first_record_id"))
    return write_report(report, table_location(spark, "quarantine/rejected_values", data_dir))


def dedup_global_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row (smallest record_id) of each transaction key across all files and years."""
    return clean_contracts(read_harmonized(spark, data_dir), read_folders(spark, data_dir), "global", wide=True)


def dedup_by_chunk(spark: SparkSession, data_dir: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Keys deduplicated only within consecutive blocks of ``chunk_size`` raw rows of each file."""
    return clean_contracts_chunked(read_harmonized(spark, data_dir), read_folders(spark, data_dir), chunk_size)


def dedup_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id and file of the first row of every group of rows equal in all data columns."""
    raw = read_raw_table(spark, data_dir, STANDARD_EXTRACT)
    return keep_first_full_row(raw, [RECORD_ID, SOURCE_FILE], RECORD_ID)


def duplicate_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row per-file deduplication drops, with the kept row's id and a same-payload flag.

    Written to the table ``quarantine/duplicate_keys``, which is returned.
    """
    dropped = dropped_duplicates(read_harmonized(spark, data_dir))
    return write_report(dropped, table_location(spark, "quarantine/duplicate_keys", data_dir))


__all__ = [
    "trim_text",
    "nullify_text_sentinels",
    "nullify_na_tokens",
    "coerce_amounts",
    "coerce_dates",
    "rejected_value_report",
    "dedup_global_by_key",
    "dedup_by_chunk",
    "dedup_full_rows",
    "duplicate_key_quarantine",
]
