"""Plain folders of CSV files; the small files' contents are made up for the tests."""

import duckdb
import pytest

from spendlens.jobs.deliveries import clean_delivered_csv
from spendlens.plans.cleaning import clean_contracts
from spendlens.schema import KEPT_COLUMNS, KEY, SOURCE_YEAR
from spendlens.sources.folders import read_csv_folder


def _write(folder, path, content):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode())


def test_folder_gives_the_rows_of_the_delivery(spark, odd, tmp_path):
    files = duckdb.sql(f"SELECT file_path, fiscal_year, content FROM '{odd}/delivered_csv.parquet'").fetchall()
    for path, _, content in files:
        _write(tmp_path, path, content)
    years = {(path.split("/")[0], year) for path, year, _ in files}
    folders = spark.createDataFrame(sorted(years), "folder_name string, fiscal_year int")
    columns = ["source_file", *KEPT_COLUMNS, SOURCE_YEAR]
    found = clean_contracts(read_csv_folder(spark, str(tmp_path)), folders).select("record_id", *columns)
    delivered = clean_delivered_csv(spark, odd).select("row_number", *columns)
    assert found.count() == delivered.count() > 0
    assert found.exceptAll(delivered).isEmpty() and delivered.exceptAll(found).isEmpty()


def test_files_with_odd_names_headers_and_other_kinds(spark, tmp_path):
    _write(tmp_path, "a b/1 +%.csv", f"﻿{KEY},Recipient Name\r\nk1,\"Smith,\nCo\"\r\nk2,x\\\r\n")
    _write(tmp_path, "a b/2.csv", f'"Recipient Name","other, too",{KEY}\nBolt,?,k3')
    _write(tmp_path, "a b/empty.csv", "")
    _write(tmp_path, "a b/only header.csv", f"{KEY},recipient_name\n")
    _write(tmp_path, "a b/notes.txt", "no,table\n1,2\n")
    found = read_csv_folder(spark, f"file://{tmp_path}/").select("source_file", "record_id", KEY, "recipient_name")
    assert sorted(map(tuple, found.collect())) == [
        ("a b/1 +%.csv", 1, "k1", "Smith,\nCo"), ("a b/1 +%.csv", 2, "k2", "x\\"), ("a b/2.csv", 1, "k3", "Bolt"),
    ]
    _write(tmp_path, "a b/3.csv", "Award Type,award_type\n1,2\n")
    with pytest.raises(ValueError, match="colliding"):
        read_csv_folder(spark, str(tmp_path))


def test_folder_without_csv_files(spark, tmp_path):
    _write(tmp_path, "notes.txt", "no,table\n")
    assert read_csv_folder(spark, str(tmp_path)).count() == 0
