"""CSV folders that round-trip exactly, and the ad hoc inferred-type reader.

Written text keeps commas, quotes (doubled, RFC 4180 style), embedded newlines, padding and
trailing backslashes; a null is an empty unquoted field and an empty string a quoted ``""``.
Dates are yyyy-MM-dd, timestamps UTC with microseconds, decimals plain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""', "quoteAll": "false"}
# A quoted empty field is read as this marker and mapped back to "", so it stays apart from
# null (an unquoted empty field). Texts made of this character alone are written with one more.
EMPTY_MARKER = "\u0000"
READ_OPTIONS = {**_COMMON, "multiLine": "true", "nullValue": "", "emptyValue": EMPTY_MARKER, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with one header per part file (one part when ``single_file``)."""
    marked = {c: F.when(_only_markers(c), F.concat(c, F.lit(EMPTY_MARKER))).otherwise(F.col(c)) for c in _text_columns(df)}
    out = df.withColumns(marked)
    out = out.coalesce(1) if single_file else out
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with its declared schema."""
    df = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
    return _restore_empty(df)


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(_only_markers(c), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _text_columns(df)})


def _text_columns(df: DataFrame) -> list[str]:
    return [n for n, t in df.dtypes if t == "string"]


def _only_markers(name: str) -> Column:
    return F.col(name).rlike(r"\A\x00+\z")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported or ad hoc CSV folder with column types inferred from the values.

    Inference costs one extra pass over the files; use :func:`read_csv` with a declared schema
    for tables this library wrote.
    """
    return _restore_empty(spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path))
