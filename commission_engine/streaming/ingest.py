"""Streaming ingest of landing files into bronze, exactly once.

Landing files arrive as rows of the landing queue (file id, path, feed,
arrival time, whole text). Each micro-batch validates its files, appends the
typed lines of loaded files to the feed's bronze table and records one status
row per file. Processed queue files are moved to an archive folder so they
are not read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from commission_engine.feeds import EVENT_FEEDS, FEEDS_BY_NAME
from commission_engine.sources.landing import ingest_status, landing_rows, loaded_lines
from commission_engine.streaming.batches import file_stream, read_batches, write_batch

LANDING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType())])

STATUS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("filename", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType())])


def _store_batch(batch: DataFrame, batch_id: int, feeds: list[str], warehouse_dir: str, run_ts: str) -> None:
    """Store one micro-batch: the status of each file, judged once, and the lines of loaded ones."""
    batch.persist()
    status = ingest_status(batch).persist()
    try:
        write_batch(status, os.path.join(warehouse_dir, "landing_status"), batch_id)
        for feed in feeds:
            write_batch(loaded_lines(batch, feed, run_ts, status),
                        os.path.join(warehouse_dir, "bronze", FEEDS_BY_NAME[feed].table), batch_id)
    finally:
        status.unpersist()
        batch.unpersist()


def start_landing_ingest(spark: SparkSession, queue_dir: str, warehouse_dir: str,
                         checkpoint_dir: str, run_ts: str, archive_dir: str | None = None,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; bronze and status tables go under ``warehouse_dir``.

    ``run_ts`` is the one ingestion timestamp used for every micro-batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, [f.name for f in EVENT_FEEDS], warehouse_dir, run_ts)

    stream = file_stream(spark, queue_dir, LANDING_SCHEMA, files_per_batch, archive_dir)
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_results(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Status rows of every processed file."""
    return read_batches(spark, os.path.join(warehouse_dir, "landing_status"),
                        STATUS_SCHEMA).drop("batch_id")


def start_csv_landing_ingest(spark: SparkSession, landing_root: str, feed: str, warehouse_dir: str,
                             checkpoint_dir: str, run_ts: str, archive_dir: str | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Ingest CSV files of one feed as they arrive in ``<landing_root>/<feed>/``.

    Each file is read whole so its own header binds its columns; processed
    files are moved to ``archive_dir`` when given.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.load(os.path.join(landing_root, feed)).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("mtime"))
    rows = landing_rows(files, F.lit(feed))

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, [feed], warehouse_dir, run_ts)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
