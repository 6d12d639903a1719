"""Incremental ingestion of arriving raw extract files into the cleaned master.

Files land in a folder; a Structured Streaming file source picks them up, each file whole in one
micro-batch. Every micro-batch is cleaned with the same plan as the batch jobs (per-file
deduplication is exact because a file never spans batches) and written into its own
``ingest_batch=<id>`` partition with dynamic partition overwrite.

Exactly-once: the stream checkpoint logs which files belong to which batch before the batch
runs and commits the batch after ``foreachBatch`` returns. A batch interrupted by a stop or a
lost executor is re-run with the same id and the same files after restart, and its overwrite
replaces whatever part of it was already written, so no file is lost or stored twice. The
checkpoint's file log plus the ``progress`` table are the durable record of processed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.cleaning import clean_contracts
from ..plans.tables import write_partitioned
from ..schema import FULL_COLUMNS, SOURCE_FILE, SOURCE_YEAR, raw_schema
from ..sources.csv_io import READ_OPTIONS
from ..sources.extracts import harmonize_extracts

BATCH_COLUMN = "ingest_batch"


def _write_batch(folders: DataFrame, master_dir: str, progress_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = clean_contracts(harmonize_extracts(batch), folders, scope="file", wide=True)
        rows = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        write_partitioned(rows, master_dir, dynamic=True, by=[BATCH_COLUMN, SOURCE_YEAR])
        progress = batch.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(batch_id).cast("long").alias(BATCH_COLUMN), SOURCE_FILE, "rows_read",
            F.current_timestamp().alias("processed_at"),
        )
        (
            progress.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(progress_dir)
        )

    return write


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    folders: DataFrame,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) ingesting raw files from ``landing_dir`` into ``state_dir/master``.

    ``state_dir`` holds the stream checkpoint, the master table and the progress table; reuse
    it to resume after a stop. Parquet landing files bind to the raw schema by column name; CSV
    landing files must carry the raw schema's header (record_id, source_file, the kept columns),
    which is checked against the schema so a file with another header fails instead of binding
    its values by position. ``available_now`` processes what has arrived and stops;
    otherwise the query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(raw_schema()).format(file_format)
    if file_format == "csv":
        reader = reader.options(**READ_OPTIONS).option("enforceSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing_dir)
    writer = stream.writeStream.foreachBatch(
        _write_batch(folders, f"{state_dir}/master", f"{state_dir}/progress")
    ).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ingested master: every committed batch's cleaned rows, columns as the clean table."""
    return spark.read.parquet(f"{state_dir}/master").select(*FULL_COLUMNS)


def read_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Processed files: batch id, source file, raw rows read and processing time."""
    return spark.read.parquet(f"{state_dir}/progress")
