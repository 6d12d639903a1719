import pytest
from pyspark.sql import functions as F

from spendlens.sources.extracts import harmonize_extracts
from spendlens.sources.files import files_matching, glob_to_like, header_columns, scan_folders

FILES = "file_path string, folder_name string, header_line string, byte_size bigint"


def test_header_columns(spark):
    files = spark.createDataFrame(
        [("d/a.csv", "d", "k, Action Date ,A  B", 1), ("d/README.txt", "d", None, 1), ("d/b.csv.partial", "d", "k", 1)], FILES
    )
    got = [(r.position, r.raw_name, r.column_name) for r in header_columns(files).orderBy("position").collect()]
    assert got == [(1, "k", "k"), (2, " Action Date ", "action_date"), (3, "A  B", "a__b")]


def test_header_collision_fails(spark):
    files = spark.createDataFrame([("d/a.csv", "d", "Action Date,action_date", 1)], FILES)
    with pytest.raises(Exception, match="colliding"):
        header_columns(files).collect()


def test_glob():
    assert glob_to_like("FY2021_*.csv") == "FY2021\\_%.csv"
    assert glob_to_like("a?b%") == "a_b\\%"


def test_files_matching_and_scan(spark):
    files = spark.createDataFrame(
        [
            ("FY1/FY2021_A_1.csv", "FY1", "x,y", 10),
            ("FY1/FY2021_A_1.csv.partial", "FY1", "x,y", 10),
            ("FY1/fy2021_A_2.csv", "FY1", "y,x", 10),
            ("FY1/README.txt", "FY1", None, 3),
            ("ZZ/FY2021_A_9.csv", "ZZ", "x,y", 10),
        ],
        FILES,
    )
    folders = spark.createDataFrame([("FY1", 2021)], "folder_name string, fiscal_year int")
    hits = [r.file_path for r in files_matching(files, folders, "FY2021_*.csv").collect()]
    assert hits == ["FY1/FY2021_A_1.csv"]
    scan = {r.file_path: (r.is_data, r.header_group, r.fiscal_year) for r in scan_folders(files, folders).collect()}
    assert scan == {
        "FY1/FY2021_A_1.csv": (True, 1, 2021),
        "FY1/FY2021_A_1.csv.partial": (False, None, 2021),
        "FY1/fy2021_A_2.csv": (True, 2, 2021),
        "FY1/README.txt": (False, None, 2021),
    }


def test_harmonize_by_name(spark):
    a = spark.createDataFrame([(1, "f", "k1", "10")], "record_id long, source_file string, contract_transaction_unique_key string, federal_action_obligation string")
    b = spark.createDataFrame([("20", "k2", "g", 2)], "federal_action_obligation string, contract_transaction_unique_key string, source_file string, record_id long")
    rows = {r.record_id: (r.contract_transaction_unique_key, r.federal_action_obligation, r.action_date) for r in harmonize_extracts(a, b).collect()}
    assert rows == {1: ("k1", "10", None), 2: ("k2", "20", None)}
