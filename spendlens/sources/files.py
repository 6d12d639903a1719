"""The extract file listing: header names, data-file detection, folder years and glob selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_name


def is_data_file(file_path="file_path", header_line="header_line"):
    """A data file carries a header line and a name ending in '.csv' (case-sensitive)."""
    return F.col(header_line).isNotNull() & F.col(file_path).endswith(".csv")


def header_columns(files: DataFrame) -> DataFrame:
    """One row per (data file, header position): raw name and normalized snake-case column name.

    Fails the job (``raise_error`` in a filter, which column pruning cannot remove) when two names of one
    file normalize to the same column name.
    """
    data = files.where(is_data_file()).select("file_path", "header_line")
    names = data.select("file_path", F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("pos", "raw_name"))
    names = names.select(
        "file_path", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
        normalize_name("raw_name").alias("column_name"),
    )
    dupes = F.count(F.lit(1)).over(Window.partitionBy("file_path", "column_name"))
    message = F.concat(F.lit("colliding column names in "), F.col("file_path"), F.lit(": "), F.col("column_name"))
    unique = F.when(F.col("__same") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return names.withColumn("__same", dupes).where(unique).drop("__same")


def _folder_years(folders: DataFrame) -> DataFrame:
    """Folder -> fiscal year; a file-backed dimension the planner broadcasts by its size estimate."""
    return folders.select("folder_name", F.col("fiscal_year").cast("int").alias("fiscal_year"))


def scan_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Files of known fiscal-year folders with year, header, data flag and header group.

    Header groups number the distinct header lines of data files in ascending text order; the
    numbering runs over the distinct headers (a handful), not over the files.
    """
    listed = files.join(_folder_years(folders), "folder_name", "inner").withColumn("is_data", is_data_file())
    headers = listed.where("is_data").select("header_line").distinct()
    groups = headers.select("header_line", F.dense_rank().over(Window.orderBy("header_line")).cast("int").alias("header_group"))
    out = listed.join(groups, "header_line", "left")
    return out.select(
        "file_path", "folder_name", "fiscal_year", "header_line", "is_data",
        F.when(F.col("is_data"), F.col("header_group")).alias("header_group"),
    )


def glob_to_like(pattern: str) -> str:
    """SQL LIKE pattern (escape '\\') for a glob where '*' is any run and '?' any one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def files_matching(files: DataFrame, folders: DataFrame, pattern: str) -> DataFrame:
    """Files of known folders whose name (after the last '/') matches the glob ``pattern``."""
    name = F.substring_index(F.col("file_path"), "/", -1)
    hits = files.where(name.like(glob_to_like(pattern)))
    return hits.join(_folder_years(folders), "folder_name", "inner").select(
        "file_path", "folder_name", "fiscal_year", "byte_size"
    )
