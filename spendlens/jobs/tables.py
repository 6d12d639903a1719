"""Jobs that write the clean, year, master and export tables (named queries).

Tables go to a stable folder under the session's shared ``spark.checkpoint.dir`` derived from
the input folder, so reruns on the same input overwrite rather than pile up; of published masters
the current one and the one before exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sample import first_rows, hash_sample
from ..plans import tables
from ..plans.cleaning import clean_contracts, clean_from_extracts, folder_of
from ..plans.master import lean, master, master_rows_at
from ..schema import CLEAN_SCHEMA, KEY, RECORD_ID, SOURCE_FILE, SOURCE_YEAR
from ..session import table_location
from ..sources.csv_io import read_csv, read_csv_inferred, write_csv
from ..sources.extracts import read_folders, read_harmonized


def _root(spark: SparkSession, data_dir: str) -> str:
    return table_location(spark, "tables", data_dir)


def clean_contract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every extract file into the clean table (first row per key within each file).

    Writes the table partitioned by source fiscal year plus a rows-read/rows-written report per
    file, replacing both on a rerun; returns the written table.
    """
    raw = read_harmonized(spark, data_dir)
    clean = clean_contracts(raw, read_folders(spark, data_dir), scope="file", wide=True)
    return tables.write_clean_table(spark, raw, clean, _root(spark, data_dir))


def year_rows(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Cleaned rows of the files in ``year``'s folders only.

    The folder names of the year (a handful of rows) become source_file prefix filters, which
    reach the scan as pushed-down predicates instead of filtering after a full clean.
    """
    folders = read_folders(spark, data_dir)
    names = [r[0] for r in folders.where(F.col("fiscal_year") == year).select("folder_name").collect()]
    cond = F.lit(False)
    for name in names:
        cond = cond | F.col(SOURCE_FILE).startswith(f"{name}/")
    raw = read_harmonized(spark, data_dir).where(cond)
    rows = clean_contracts(raw, folders, scope="file", wide=True)
    return rows.where(F.col(SOURCE_YEAR) == year)


def consolidate_fiscal_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Full and lean year tables of ``year``; only that year's partitions are replaced."""
    full, _ = tables.write_year_tables(spark, year_rows(spark, data_dir, year), _root(spark, data_dir), year)
    return full


def built_master(spark: SparkSession, data_dir: str) -> str:
    """Build the master from the extracts and publish it; returns its folder."""
    clean = clean_from_extracts(spark, data_dir, wide=True)
    return tables.build_master(spark, read_harmonized(spark, data_dir), clean, _root(spark, data_dir))


def build_master_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild clean table, year tables and masters, validate and publish; returns the full master."""
    return tables.read_full(spark, f"{built_master(spark, data_dir)}/full")


def build_master_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the master; returns the lean master (27 analysis columns + year)."""
    return tables.read_lean(spark, f"{built_master(spark, data_dir)}/lean")


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lean master as a CSV folder with a header; returns the rows read back."""
    path = table_location(spark, "exports/lean_master_csv", data_dir)
    return tables.export_csv(spark, lean(master(spark, data_dir, wide=True)), path)


def read_export_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lean master as CSV, then read the folder back with inferred column types."""
    path = table_location(spark, "exports/lean_master_csv_inferred", data_dir)
    write_csv(lean(master(spark, data_dir, wide=True)), path)
    return read_csv_inferred(spark, path)


def sample_extract(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Reproducible ``n``-row sample of the master by key hash, written as one CSV file.

    The rows are drawn by their keys alone; only those drawn are then cleaned as a whole.
    """
    drawn = hash_sample(master(spark, data_dir).select(SOURCE_FILE, RECORD_ID, KEY), KEY, RECORD_ID, n, seed).checkpoint()
    sample = hash_sample(master_rows_at(spark, data_dir, drawn), KEY, RECORD_ID, n, seed)
    path = table_location(spark, f"exports/sample_{seed}_{n}", data_dir)
    write_csv(sample, path, single_file=True)
    return read_csv(spark, path, CLEAN_SCHEMA)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` master rows in load order, with their position."""
    return first_rows(master(spark, data_dir), RECORD_ID, n)


__all__ = [
    "clean_contract_files",
    "consolidate_fiscal_year",
    "build_master_full",
    "build_master_lean",
    "export_master_csv",
    "read_export_inferred",
    "sample_extract",
    "preview_rows",
    "year_rows",
    "folder_of",
]
