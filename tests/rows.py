"""Builders of small raw extract rows for tests (values are made up for the tests)."""

from __future__ import annotations

from spendlens.schema import KEPT_COLUMNS, raw_schema

FOLDERS = [("FY2021_x", 2021, "Contracts"), ("FY2022_x", 2022, "Contracts")]


def raw_rows(spark, rows):
    """Raw extract DataFrame from dicts holding record_id, source_file and any kept columns."""
    full = []
    for r in rows:
        full.append(tuple([r["record_id"], r["source_file"]] + [r.get(c) for c in KEPT_COLUMNS]))
    return spark.createDataFrame(full, raw_schema())


def folders(spark):
    return spark.createDataFrame(FOLDERS, "folder_name string, fiscal_year int, award_category string")
