import uuid

import pytest
from pyspark.sql import functions as F

from spendlens.llm.archives import deduplicate_archives, payload_digest, read_headers, with_payloads, write_records
from spendlens.session import shared_dir

SCHEMA = "record_id string, record_type string, url string, refers_to string, payload binary, archive int"


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"


def write(spark, rows, folder):
    records = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    payload = F.coalesce("payload", F.lit(b""))
    records = records.withColumn("payload_bytes", F.length(payload).cast("long"))
    write_records(records.withColumn("payload_digest", payload_digest(payload)), folder)


def test_each_payload_is_kept_once(spark, folder):
    tricky = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\xff\x00" * 3
    rows = [("u:%03d" % i, "response", "http://a.example/ x\r\n", None, p) for i, p in enumerate([tricky, b"a", None, b"a", b"", b"b" * 3_000_000, b"a"])]
    write(spark, rows + [("u:100", "revisit", None, "u:old", b"")], f"{folder}/a")
    deduplicate_archives(spark, f"{folder}/a", f"{folder}/b")
    found = {r.record_id: r for r in with_payloads(read_headers(spark, f"{folder}/b")).collect()}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {
        "u:001": "u:006", "u:003": "u:006", "u:002": "u:004", "u:100": "u:004"
    }
    assert found["u:000"].payload == tricky and found["u:005"].payload == b"b" * 3_000_000
    assert found["u:001"].payload is None and found["u:001"].payload_bytes == 1
    assert found["u:001"].payload_digest == found["u:006"].payload_digest == found["u:003"].payload_digest
    assert found["u:000"].url == "http://a.example/x" and found["u:100"].url is None


def test_small_payloads_stay(spark, folder):
    write(spark, [(f"u:{i}", "response", "", None, p) for i, p in enumerate([b"a", b"a", b"long", b"long"])], f"{folder}/a")
    deduplicate_archives(spark, f"{folder}/a", f"{folder}/b", min_bytes=2)
    found = {r.record_id: r.record_type for r in read_headers(spark, f"{folder}/b").collect()}
    assert found == {"u:0": "response", "u:1": "response", "u:2": "revisit", "u:3": "response"}


def test_empty_archives(spark, folder):
    write(spark, [], f"{folder}/a")
    deduplicate_archives(spark, f"{folder}/a", f"{folder}/b")
    assert read_headers(spark, f"{folder}/b").count() == 0


def test_digest_is_base32_sha1(spark):
    import base64
    import hashlib

    payloads = [b"", b"a", bytes(range(256))]
    found = spark.createDataFrame([(p,) for p in payloads], "p binary").select(payload_digest(F.col("p"))).collect()
    assert [r[0] for r in found] == [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
