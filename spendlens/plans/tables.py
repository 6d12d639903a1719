"""Written tables: the clean table, year tables, the published masters and exports.

Layout under a table root (any shared filesystem or object store path):

* ``clean``, ``clean_report``    - clean table, partitioned by source_fiscal_year, and its rows per file
* ``years/full``, ``years/lean`` - year tables; one year's partition can be replaced at a time
* ``versions/...``, ``published`` - masters (full, lean, validation reports) and the log of published ones

A master rebuild runs all steps in order and publishes the new master last, so readers switch from one
whole master to the next. A run that stops before that leaves the published one, and a rerun gives
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.validate import compare_counts, validate_groups
from ..schema import CLEAN_SCHEMA, FULL_COLUMNS, LEAN_SCHEMA, LEAN_TABLE_COLUMNS, SOURCE_FILE, SOURCE_YEAR
from ..sources.csv_io import read_csv, write_csv
from .versions import publish

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that a task writes side by side; it sorts its remaining rows if there are more.
MOST_OPEN = 16


def write_partitioned(
    df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False, by: Sequence[str] = (SOURCE_YEAR,)
) -> None:
    """Parquet table partitioned by source fiscal year; ``dynamic`` replaces only the partitions written.

    Each task keeps a file open for every year. By default it would sort its rows by year to write one file
    after another, which holds all of them in memory and spills what does not fit.
    """
    writer = df.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(MOST_OPEN))
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_full(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*FULL_COLUMNS)


def read_lean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEAN_SCHEMA).parquet(path).select(*LEAN_TABLE_COLUMNS)


def file_row_report(raw: DataFrame, written: DataFrame) -> DataFrame:
    """Rows read and rows written per source file (files with no surviving row report 0 written)."""
    read = raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_read"))
    wrote = written.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_written"))
    return read.join(wrote, SOURCE_FILE, "full").select(
        SOURCE_FILE,
        F.coalesce("rows_read", F.lit(0).cast("bigint")).alias("rows_read"),
        F.coalesce("rows_written", F.lit(0).cast("bigint")).alias("rows_written"),
    )


def write_clean_table(spark: SparkSession, raw: DataFrame, clean: DataFrame, root: str) -> DataFrame:
    """Overwrite ``root/clean`` with the clean rows and ``root/clean_report`` with per-file counts."""
    write_partitioned(clean, f"{root}/clean")
    table = read_full(spark, f"{root}/clean")
    file_row_report(raw, table).write.mode("overwrite").parquet(f"{root}/clean_report")
    return table


def write_year_tables(spark: SparkSession, year_rows: DataFrame, root: str, year: int) -> tuple[DataFrame, DataFrame]:
    """Replace ``year`` in ``root/years/full`` and ``root/years/lean``; without rows the year becomes empty."""

    def write(rows: DataFrame, name: str) -> str:
        rows.drop(SOURCE_YEAR).write.mode("overwrite").parquet(f"{root}/years/{name}/{SOURCE_YEAR}={year}")
        return f"{root}/years/{name}"

    full = read_full(spark, write(year_rows, "full")).where(F.col(SOURCE_YEAR) == year)
    lean = read_lean(spark, write(full.select(*LEAN_TABLE_COLUMNS), "lean"))
    return full, lean.where(F.col(SOURCE_YEAR) == year)


def build_master(spark: SparkSession, raw: DataFrame, clean: DataFrame, root: str) -> str:
    """Write the clean table, the year tables, both masters and their validations, then publish; returns the folder.

    ``clean`` holds the cleaned rows of ``raw``; every later step copies what the one before has written.
    Raises ValueError, and publishes nothing, if the full and lean masters differ in their rows.
    """
    table = write_clean_table(spark, raw, clean, root)
    write_partitioned(table, f"{root}/years/full")
    years = read_full(spark, f"{root}/years/full")
    write_partitioned(years.select(*LEAN_TABLE_COLUMNS), f"{root}/years/lean")

    def write(version: str) -> None:
        write_partitioned(years, f"{version}/full")
        write_partitioned(read_lean(spark, f"{root}/years/lean"), f"{version}/lean")
        validate_master(spark, version)

    return publish(spark, root, write)


def validate_master(spark: SparkSession, version: str) -> None:
    """Write the validation reports of a written master; raises ValueError if full and lean differ."""
    full, lean = read_full(spark, f"{version}/full"), read_lean(spark, f"{version}/lean")
    validate_groups(full, [SOURCE_YEAR]).write.mode("overwrite").parquet(f"{version}/reports/validate_years")
    compare_counts(full, lean, SOURCE_YEAR).write.mode("overwrite").parquet(f"{version}/reports/validate_master")
    if not spark.read.parquet(f"{version}/reports/validate_master").where("NOT matches").isEmpty():
        raise ValueError(f"full and lean master differ, {version} is not published")


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a report or quarantined rows; returns the written table."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def append_to_master(batch: DataFrame, path: str) -> None:
    """Append cleaned rows to an existing master table, aligned by column name.

    Columns are selected in the master's order by name, so a batch whose columns arrive in
    another order can never land values under the wrong name. Nothing is deduplicated against
    rows already there: appending the same batch twice stores it twice.
    """
    write_partitioned(batch.select(*FULL_COLUMNS), path, mode="append")


def export_csv(spark: SparkSession, df: DataFrame, path: str, schema=LEAN_SCHEMA) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return the rows read back with ``schema``.

    Fails if the rows read back differ from those written, in number or in the sum of their hashes.
    """
    hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hashes")
    written = Observation()
    write_csv(df.observe(written, F.count(F.lit(1)).alias("rows"), hashes), path)
    back = read_csv(spark, path, schema)
    found = back.select(*df.columns).agg(F.count(F.lit(1)).alias("rows"), hashes).first().asDict()
    if found != written.get:
        raise ValueError(f"{path} reads back as {found}, but {written.get} was written")
    return back


__all__ = [
    "write_partitioned",
    "read_full",
    "read_lean",
    "write_clean_table",
    "write_year_tables",
    "build_master",
    "validate_master",
    "write_report",
    "append_to_master",
    "export_csv",
    "file_row_report",
]
