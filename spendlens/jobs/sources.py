"""Source discovery and header alignment (named queries taking ``(spark, data_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import files as listing
from ..sources.extracts import read_file_listing, read_folders, read_harmonized

# Default glob for selecting the first fiscal year's contract files.
DEFAULT_PATTERN = "FY2021_All_Contracts_Full_*.csv"


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw header name of every data file mapped to its standard snake-case column name."""
    return listing.header_columns(read_file_listing(spark, data_dir))


def scan_extract_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of each fiscal-year folder with the folder's year, header, data flag and header group."""
    return listing.scan_folders(read_file_listing(spark, data_dir), read_folders(spark, data_dir))


def scan_files_by_pattern(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Files of the known folders whose file name matches a glob pattern."""
    return listing.files_matching(read_file_listing(spark, data_dir), read_folders(spark, data_dir), pattern)


def harmonize_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and legacy extracts stacked into one raw table aligned by column name."""
    return read_harmonized(spark, data_dir)
