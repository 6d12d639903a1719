"""Versions of a table or group of tables, published one after another.

A version is written to one of two folders and then made current by appending a row to a log.
Readers thus go from one whole version to the next, and a run that stops before that leaves the
current one as it was. The next version takes the other folder's place, so no more than two exist;
data read from a version stays readable until the version after the next is written. Only one run
may write to the same root at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LOG_SCHEMA = "version long, location string, published_at timestamp"


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the version that readers should use, or None before the first."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.orderBy("version", ascending=False).first()
    return row and (row.version, row.location)


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a folder, overwriting what lies there, then publish it; returns the folder.

    If ``write`` raises an error, nothing is published.
    """
    number, _ = current_version(spark, root) or (0, None)
    location = f"{root}/versions/{(number + 1) % 2}"
    write(location)
    row = [(number + 1, location, datetime.now(timezone.utc))]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return location
