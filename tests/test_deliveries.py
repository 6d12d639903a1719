"""Deliveries of raw CSV files; the file contents are made up for the tests."""

import csv
import io
import uuid
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from spendlens.jobs.deliveries import clean_delivered_csv
from spendlens.session import shared_dir

KEY = "contract_transaction_unique_key"


def _delivery(spark, files):
    folder = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    rows = spark.createDataFrame(files, "file_path string, fiscal_year int, content string")
    rows.write.parquet(f"{folder}/delivered_csv.parquet")
    return folder


def test_values_follow_their_own_header(spark):
    files = [
        ("a/1.csv", 2021, f"﻿{KEY},Recipient Name,Action Date\r\nk1,\"Smith, \"\"J\"\"\nand Co\",2021-01-05\r\nk2,x\\,\r\nk1,later,"),
        ("a/2 b=%.csv", 2022, f'"Federal Action Obligation",other,"{KEY.upper()}"\n12.50,?,k1\n,,\n,,"nan"\n'),
        ("a/3.csv", 2022, f"{KEY},recipient_name"),
        ("a/4.csv", 2022, ""),
        ("a/5.csv", 2021, f'{KEY},recipient_name\r\nk9,"last, quoted"'),
    ]
    found = clean_delivered_csv(spark, _delivery(spark, files))
    shown = found.select("source_file", "row_number", KEY, "recipient_name", "action_date", "federal_action_obligation", "source_fiscal_year")
    assert sorted(map(tuple, shown.collect())) == [
        ("a/1.csv", 1, "k1", 'Smith, "J"\nand Co', date(2021, 1, 5), None, 2021),
        ("a/1.csv", 2, "k2", "x\\", None, None, 2021),
        ("a/2 b=%.csv", 1, "k1", None, None, Decimal("12.50"), 2022),
        ("a/2 b=%.csv", 2, None, None, None, None, 2022),
        ("a/5.csv", 1, "k9", "last, quoted", None, None, 2021),
    ]


def test_colliding_names_fail(spark):
    with pytest.raises(ValueError, match="colliding"):
        clean_delivered_csv(spark, _delivery(spark, [("a.csv", 2021, "Award Type,award_type\n1,2\n")]))


def test_empty_delivery(spark):
    assert clean_delivered_csv(spark, _delivery(spark, [])).count() == 0


def test_first_row_of_each_key_survives(spark, odd):
    files = duckdb.sql(f"SELECT file_path, content FROM '{odd}/delivered_csv.parquet'").fetchall()
    expected = set()
    for path, content in files:
        names, *rows = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
        at = [n.strip().lower().replace(" ", "_") for n in names].index(KEY)
        first = {}
        for i, row in enumerate(rows, 1):
            first.setdefault(row[at].strip() or None, i)
        expected |= {(path, i, key) for key, i in first.items()}
    found = clean_delivered_csv(spark, odd).select("source_file", "row_number", KEY).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
