"""Session-level settings the jobs rely on: where shared tables live."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: the session's ``spark.checkpoint.dir``.

    Written tables must live on storage every executor can reach, so the jobs never fall back
    to a machine-local temporary folder. Set ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``) before running a job that writes.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write tables"
        )
    return base.rstrip("/")


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """Stable location of the table ``name`` derived from the input folder ``source``.

    The same input always maps to the same folder, so a rerun overwrites instead of piling up.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/spendlens/{tag}/{name}"
