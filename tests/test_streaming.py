"""The ingestion stream over CSV landing files equals the batch cleaning, and a landing file whose
header is in another order is rejected instead of binding its values by position."""

import pytest
from pyspark.errors import StreamingQueryException

from spendlens.plans.cleaning import clean_contracts
from spendlens.schema import FULL_COLUMNS
from spendlens.sources.csv_io import write_csv
from spendlens.sources.extracts import read_folders, read_raw_extract
from spendlens.streaming.ingest import read_ingested, start_ingest


def test_csv_stream_equals_batch_cleaning(spark, sf001, tmp_path):
    raw = read_raw_extract(spark, sf001)
    folders = read_folders(spark, sf001)
    write_csv(raw, str(tmp_path / "landing"))
    start_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "state"), folders, file_format="csv").awaitTermination()
    got = read_ingested(spark, str(tmp_path / "state"))
    want = clean_contracts(raw, folders).select(*FULL_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_stream_rejects_reordered_header(spark, sf001, tmp_path):
    raw = read_raw_extract(spark, sf001)
    write_csv(raw.select(*reversed(raw.columns)), str(tmp_path / "landing"))
    query = start_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "state"), read_folders(spark, sf001), file_format="csv")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
