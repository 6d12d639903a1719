r"""Web archives (WARC): reading, writing, and removing payloads that were captured more than once.

A record is a block of ``Name: value`` lines, an empty line and its content. For a ``response`` that is
the HTTP answer; a ``revisit`` has the answer's head only and names the response that holds its payload.

Spark's text sink writes the files, so half-written ones of lost tasks never show. Tasks read them as a
stream, a record at a time, through ``pyarrow.fs`` (local and shared folders, S3, GCS, HDFS).
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: What is known of a record without its payload; ``archive`` and ``at`` say where it stands.
HEADERS = (
    "record_id string, record_type string, url string, payload_bytes long, payload_digest string,"
    " refers_to string, archive string, at long"
)
#: Bytes of payload handed over to Spark at a time.
BATCH = 8_000_000


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_records(records: DataFrame, folder: str) -> None:
    """Write records (the columns record_id to refers_to of HEADERS, and payload) as WARC files, in a new folder.

    Every header is written anew. A null payload counts as empty, a null url or refers_to is left out;
    control characters and spaces in a url are dropped, as they cannot stand in a header.
    """

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))

    payload = F.coalesce(F.col("payload"), F.lit(b""))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
        line("Content-Length", F.col("payload_bytes")),
        F.lit(END),
    )
    head = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), F.format_string("<%s>", "refers_to"))),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        line("Content-Length", F.octet_length(http) + F.octet_length(payload)),
        F.lit(END),
    )
    record = F.concat(F.encode(F.concat(head, http), "UTF-8"), payload).cast("string")
    records.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(folder)


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name; empty at the end of the file."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _records(archive: str) -> Iterator[tuple]:
    """(HEADERS..., payload) of every response and revisit of a file, in order."""
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) if path.endswith(".gz") else raw as stream:
        at = 0
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = _fields(stream)
            content = stream.read(int(fields["content-length"]))
            kind = fields.get("warc-type")
            if kind not in ("response", "revisit"):
                continue
            head, _, payload = content.partition(b"\r\n\r\n")
            http = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
            size = len(payload) if kind == "response" else int(http.get(b"content-length", 0))
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            digest = digest or b32encode(hashlib.sha1(payload).digest()).decode()
            own, other = (fields.get(f"warc-{x}", "").strip("<>") or None for x in ("record-id", "refers-to"))
            yield own, kind, fields.get("warc-target-uri"), size, digest, other, archive, at, payload
            at += 1


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size; the last value of a row is its payload."""
    held, size = [], 0
    for row in rows:
        held.append(row[: len(columns)])
        size += 500 + len(row[-1] or b"")
        if size > BATCH:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    yield pd.DataFrame(held, columns=columns)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """HEADERS of every response and revisit in a folder's WARC files; a missing digest is computed."""
    columns = [part.split()[0] for part in HEADERS.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                yield from _frames((r[:-1] + (None,) for r in _records(archive)), columns)

    files = spark.read.format("binaryFile").load(folder).select("path")
    return files.repartition(max(1, len(files.inputFiles())), "path").mapInPandas(read, HEADERS)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with record_type and refers_to set anew, so that each payload is kept once.

    Of the responses with one payload, that with the last record id keeps it, and all other records
    of the payload revisit it. Payloads below ``min_bytes`` stay with each response. A revisit whose
    payload no response has stays as it is. Only these narrow rows are shuffled, by payload digest.
    """
    large = F.col("payload_bytes") >= min_bytes
    originals = headers.where(large & (F.col("record_type") == "response"))
    originals = originals.groupBy("payload_digest").agg(F.max("record_id").alias("original"))
    joined = headers.join(originals, "payload_digest", "left")
    moved = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    moved = moved & (large | (F.col("record_type") == "revisit"))
    return joined.select(
        *[c for c in headers.columns if c not in ("record_type", "refers_to")],
        F.when(moved, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(moved, F.col("original")).otherwise(F.col("refers_to")).alias("refers_to"),
    )


def with_payloads(headers: DataFrame) -> DataFrame:
    """Rows of ``headers`` with the payloads of the responses, read from their archives, null for revisits.

    Rows go to their archive, not payloads to their row: each file is read once, by the task that has
    the rows it holds.
    """
    columns = [part.split()[0] for part in HEADERS.split(",")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        archive, records = None, iter(())
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.archive != archive:
                    archive, records = row.archive, _records(row.archive)
                payload = next(r[-1] for r in records if r[7] == row.at)
                yield (*row, payload if row.record_type == "response" else None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(rows(batches), [*columns, "payload"])

    placed = headers.select(*columns).repartition("archive").sortWithinPartitions("archive", "at")
    return placed.mapInPandas(read, f"{HEADERS}, payload binary")


def deduplicate_archives(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Write the WARC files of ``source`` to the new folder ``target``, each payload once, the rest as revisits."""
    write_records(with_payloads(resolve_revisits(read_headers(spark, source), min_bytes)), target)
