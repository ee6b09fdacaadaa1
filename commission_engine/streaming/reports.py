"""Live daily reports kept current as delivered lines stream in.

Corrections may arrive at any age (a redelivered file replaces its earlier
rows, late events and late clicks change old days), so no watermark is used
and no row is dropped for lateness. Instead each micro-batch

1. appends its lines to per-feed bronze tables, partitioned by event day
   inside the batch's folder so later recomputes read only affected days;
2. records its deliveries (feed, file, arrival, event day) in a small index;
3. finds the affected days: the event days of its lines plus those of earlier
   deliveries of the same files;
4. recomputes the report for those days only, from the current delivery of
   every file, and overwrites just those days' partitions of the report.

A day of a daily report depends only on rows of that day (events, and clicks
at the same hour), so recomputing affected days gives the same rows as a full
rebuild. A day whose rows all disappear keeps one placeholder row with NULL
keys, which ``read_report`` filters out.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from commission_engine.feeds import FEEDS_BY_NAME, Feed
from commission_engine.functions.dates import event_time_of_lines
from commission_engine.plans.star import Silver
from commission_engine.sources.tables import FeedTables
from commission_engine.streaming.batches import file_stream, read_batches, write_batch

INDEX_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("filename", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("event_day", T.DateType())])


def _event_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", F.to_date(event_time_of_lines()))


@dataclass
class DailyReportStream:
    """A report over event feeds, recomputed per affected day as lines arrive.

    ``report`` maps a ``Silver`` (built from the affected days' current rows
    and the static lookups) to report rows; ``date_col`` names the report's
    day column and ``key_cols`` its other key columns.
    """

    feeds: list[Feed]
    lookups: FeedTables
    report: Callable[[Silver], DataFrame]
    date_col: str
    key_cols: list[str]
    warehouse_dir: str

    def _bronze(self, feed: Feed) -> str:
        return os.path.join(self.warehouse_dir, "bronze", feed.table)

    def _index(self) -> str:
        return os.path.join(self.warehouse_dir, "deliveries")

    def _report_dir(self) -> str:
        return os.path.join(self.warehouse_dir, "report")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _event_day(batch).persist()
        try:
            for feed in self.feeds:
                rows = batch.where(F.col("feed") == feed.name).select(
                    "filename", "landed_at", *feed.columns, "event_day")
                write_batch(rows, self._bronze(feed), batch_id, partition_by="event_day")
            delivered = batch.select("feed", "filename", "landed_at", "event_day").distinct()
            write_batch(delivered, self._index(), batch_id)
        finally:
            batch.unpersist()
        index = read_batches(spark, self._index(), INDEX_SCHEMA, upto=batch_id)
        touched = index.where(F.col("batch_id") == batch_id).select("feed", "filename").distinct()
        days = (index.join(touched, ["feed", "filename"], "left_semi")
                .where(F.col("event_day").isNotNull()).select("event_day").distinct())
        # Affected days are calendar days touched by one batch (a bounded list):
        # as literals they prune bronze to those day partitions.
        day_list = [r.event_day for r in days.collect()]
        if not day_list:
            return
        in_days = F.col("event_day").isin(day_list)
        frames = {}
        for feed in self.feeds:
            latest = (index.where(F.col("feed") == feed.name).groupBy("filename")
                      .agg(F.max("landed_at").alias("landed_at")))
            schema = T.StructType(list(feed.table_schema().fields)
                                  + [T.StructField("event_day", T.DateType())])
            rows = (read_batches(spark, self._bronze(feed), schema, upto=batch_id)
                    .where(in_days)
                    .join(latest, ["filename", "landed_at"], "left_semi"))
            frames[feed.name] = rows.select(*feed.table_schema().fieldNames())
        silver = Silver(self._tables(spark, frames), event_rows=lambda df: df)
        out = self.report(silver)
        days_out = days.select(F.col("event_day").alias(self.date_col))
        empty_days = days_out.join(out.select(self.date_col).distinct(), self.date_col, "left_anti")
        placeholders = empty_days.select(
            *[F.lit(None).cast(out.schema[c].dataType).alias(c) for c in out.columns
              if c != self.date_col], self.date_col).select(*out.columns)
        (out.unionByName(placeholders).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.date_col)
         .parquet(self._report_dir()))

    def _tables(self, spark: SparkSession, frames: dict[str, DataFrame]) -> FeedTables:
        def rows(name: str) -> DataFrame:
            if name in frames:
                return frames[name]
            return spark.createDataFrame([], FEEDS_BY_NAME[name].table_schema())
        return self.lookups.replace(traffic=rows("routy"), manual=rows("manual"),
                                    scrapers=rows("scrapers"), clicks=rows("voluum"))

    def start(self, spark: SparkSession, queues: dict[str, str], checkpoint_dir: str,
              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """``queues`` maps feed name to the folder its delivered lines arrive in."""
        streams = [file_stream(spark, queues[f.name], f.table_schema(), files_per_batch)
                   .withColumn("feed", F.lit(f.name)) for f in self.feeds]
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s, allowMissingColumns=True)
        writer = (union.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read_report(self, spark: SparkSession) -> DataFrame:
        """The report as it stands (placeholder rows of emptied days removed)."""
        df = spark.read.parquet(self._report_dir())
        keep = F.lit(True)
        for c in self.key_cols:
            keep = keep & F.col(c).isNotNull()
        return df.where(keep)
