"""Readers for the raw extract tables, the file listing and the fiscal-year folder table.

Raw extracts are read with a declared all-text schema: values stay exactly as delivered and
columns bind by name, so a drifted header can never shift values into the wrong column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schema import KEPT_COLUMNS, RECORD_ID, SOURCE_FILE, raw_schema

STANDARD_EXTRACT = "txn_extract"
LEGACY_EXTRACT = "txn_extract_legacy"
FILE_LISTING = "extract_files"
FOLDERS = "extract_folders"

FILE_LISTING_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("folder_name", StringType()),
        StructField("header_line", StringType()),
        StructField("byte_size", LongType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_extract(
    spark: SparkSession, data_dir: str, name: str = STANDARD_EXTRACT, extra: Sequence[str] = ()
) -> DataFrame:
    """One raw extract table with the declared all-text schema of the kept columns and any ``extra`` ones.

    Kept columns the table lacks come back as null text; columns outside the kept list are
    not read at all (the scan's ReadSchema holds only what the plan uses).
    """
    return spark.read.schema(raw_schema(extra)).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str = STANDARD_EXTRACT) -> DataFrame:
    """A raw extract table as stored, every column included (used by whole-row checks)."""
    return spark.read.parquet(table_path(data_dir, name))


def harmonize_extracts(*extracts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """UNION ALL of raw extracts aligned by name onto record_id, source_file, the kept and ``extra`` columns.

    A kept column missing from an input becomes null text; other columns are dropped. Nothing
    is trimmed, parsed or deduplicated here.
    """
    cols = [RECORD_ID, SOURCE_FILE, *KEPT_COLUMNS, *extra]
    aligned = []
    for df in extracts:
        present = set(df.columns)
        aligned.append(
            df.select(
                *[
                    F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                    for c in cols
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def read_harmonized(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Standard and legacy extracts stacked by column name."""
    return harmonize_extracts(
        read_raw_extract(spark, data_dir, STANDARD_EXTRACT, extra),
        read_raw_extract(spark, data_dir, LEGACY_EXTRACT, extra),
        extra=extra,
    )


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, FILE_LISTING))


def read_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, FOLDERS))
