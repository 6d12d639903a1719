"""Plain folders of CSV files, read where they lie, each file by its own header."""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..schema import KEPT_COLUMNS, RECORD_ID, SOURCE_FILE
from .deliveries import OPTIONS

FILE = "_metadata.file_path"


def _files(spark: SparkSession, pattern: str):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)


def header_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(path, header_line) of every file below ``folder`` whose name matches; empty files have none.

    Takes one pass over the files as text, of which only each file's first line is kept.
    """
    lines = _files(spark, pattern).text(folder).where("_metadata.file_block_start = 0")
    lines = lines.select(F.col(FILE).alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    return lines.groupBy("path").agg(F.min_by("value", "at").alias("header_line"))


def _standard_names(spark: SparkSession, line: str) -> list[str]:
    raw = next(csv.reader([line.removeprefix("﻿")]))
    rows = spark.createDataFrame(list(enumerate(raw)), "at int, name string")
    names = [n for _, n in sorted(rows.select("at", normalize_name("name")).collect())]
    twice = sorted({n for n in names if n is not None and names.count(n) > 1})
    if twice:
        raise ValueError(f"colliding column names in the header {line!r}: {', '.join(twice)}")
    return names


def _below(folder: str) -> Column:
    """A file's path below ``folder``, as text instead of as part of a URL."""
    plain = F.url_decode(F.replace(F.col(FILE), F.lit("+"), F.lit("%2B")))
    start = re.sub(r"^\w+:/*", "/", folder).rstrip("/") + "/"
    return F.substr(plain, F.instr(plain, start) + len(start))


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Records of all CSV files below ``folder``: record_id, source_file and the kept columns as text.

    Files may have different headers: values follow their column's standard name, and a kept column that a
    file lacks is null. record_id counts each file's records from 1; source_file is the path below
    ``folder``. Every distinct header is one scan, of the files that have it. Raises ValueError when two
    names of a header become the same standard name. A header takes one line.
    """
    headers = header_lines(spark, folder, pattern).where("trim(header_line) != ''")
    groups = headers.groupBy("header_line").agg(F.collect_list("path").alias("paths")).collect()
    scans = []
    for line, paths in groups:
        names = _standard_names(spark, line)
        schema = ", ".join(f"field_{i} string" for i in range(len(names)))
        rows = _files(spark, pattern).options(**OPTIONS, header="true").schema(schema).csv(folder)
        kept = [F.col(f"field_{names.index(c)}") if c in names else F.lit(None).cast("string") for c in KEPT_COLUMNS]
        at, values = F.monotonically_increasing_id().alias("at"), [v.alias(c) for v, c in zip(kept, KEPT_COLUMNS)]
        scans.append(rows.where(F.col(FILE).isin(paths)).select(at, _below(folder).alias(SOURCE_FILE), *values))
    if not scans:
        columns = ", ".join(f"{c} string" for c in KEPT_COLUMNS)
        return spark.createDataFrame([], f"{RECORD_ID} long, {SOURCE_FILE} string, {columns}")
    # A file is read by one task from start to end; its numbers are written before the first is subtracted.
    rows = reduce(DataFrame.union, scans).checkpoint()
    first = rows.groupBy(SOURCE_FILE).agg(F.min("at").alias("first"))
    numbered = rows.join(first, SOURCE_FILE).withColumn(RECORD_ID, F.col("at") - F.col("first") + 1)
    return numbered.select(RECORD_ID, SOURCE_FILE, *KEPT_COLUMNS)
