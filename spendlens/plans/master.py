"""The full and lean master tables of all fiscal years.

Reports take the master's rows from the raw extracts, cleaned anew for each. Where a master is built and
published regularly, set ``spendlens.master`` to ``published``: all reports then read the current
published master, and only the columns that they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..schema import LEAN_TABLE_COLUMNS
from ..session import table_location
from .cleaning import clean_from_extracts, clean_rows_at, rows_at
from .tables import read_full
from .versions import current_version

#: Session setting that says where reports take the master from: ``extracts`` (the default) or ``published``.
MASTER_SETTING = "spendlens.master"


def master(spark: SparkSession, data_dir: str, extra: Sequence[str] = (), wide: bool = False) -> DataFrame:
    """Rows of the full master: every file cleaned, first row per key kept within each file.

    A lazy plan over the raw extracts; queries that only need a few columns read only those. ``extra``
    names further columns of the extracts, which come back as cleaned text; a published master lacks them, so
    they are always taken from the extracts. Set ``wide`` to use all columns, so that few rows are shuffled.
    """
    source = spark.conf.get(MASTER_SETTING, "extracts")
    if source not in ("extracts", "published"):
        raise ValueError(f"{MASTER_SETTING} must be extracts or published, got {source!r}")
    if source == "published" and not extra:
        return read_full(spark, f"{published_master(spark, data_dir)}/full")
    return clean_from_extracts(spark, data_dir, scope="file", extra=extra, wide=wide)


def master_rows_at(spark: SparkSession, data_dir: str, places: DataFrame) -> DataFrame:
    """Whole rows of :func:`master` at a few ``places``, which are rows of it cut to source_file, record_id and key."""
    if spark.conf.get(MASTER_SETTING, "extracts") == "published":
        return rows_at(master(spark, data_dir), places)
    return clean_rows_at(spark, data_dir, places)


def published_master(spark: SparkSession, data_dir: str) -> str:
    """Folder of the current published master of ``data_dir``'s extracts; ValueError if there is none."""
    version = current_version(spark, table_location(spark, "tables", data_dir))
    if version is None:
        raise ValueError(f"no master of {data_dir} is published yet; build it first")
    return version[1]


def lean(full: DataFrame) -> DataFrame:
    """The lean projection of full-master rows."""
    return full.select(*LEAN_TABLE_COLUMNS)
