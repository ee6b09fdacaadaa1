"""Alerts for event files delivered more than a day after the end of their date.

Each micro-batch records its deliveries (feed, file name, arrival) in an
index and emits an alert for every late delivery not alerted before; a
delivery is flagged as a redelivery when an earlier delivery of the same
file is known. Alerts are written per batch id, so a replayed batch replaces
its own alerts and each alert exists once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from commission_engine.feeds import EVENT_FEEDS
from commission_engine.functions.dates import file_date
from commission_engine.streaming.batches import file_stream, read_batches, write_batch

DELIVERY_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("filename", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType())])
ALERT_SCHEMA = T.StructType(list(DELIVERY_SCHEMA.fields) + [
    T.StructField("file_date", T.DateType()), T.StructField("lag_hours", T.DoubleType()),
    T.StructField("redelivery", T.BooleanType())])


def late_deliveries(deliveries: DataFrame, known: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Deliveries arriving more than ``max_hours`` after the midnight ending their file date."""
    d = deliveries.withColumn("file_date", file_date(F.col("filename"))).where(
        F.col("file_date").isNotNull())
    day_end = F.to_timestamp_ntz(F.date_add("file_date", 1))
    lag = F.timestamp_diff("MICROSECOND", day_end, F.col("landed_at")) / F.lit(3_600_000_000.0)
    first = known.groupBy("feed", "filename").agg(F.min("landed_at").alias("_first"))
    d = d.withColumn("lag_hours", lag).where(F.col("lag_hours") > max_hours)
    return (d.join(first, ["feed", "filename"], "left")
            .withColumn("redelivery", F.coalesce(F.col("landed_at") > F.col("_first"), F.lit(False)))
            .select(*ALERT_SCHEMA.fieldNames()))


def start_late_file_alerts(spark: SparkSession, queues: dict[str, str], warehouse_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """``queues`` maps event feed name to the folder its delivered lines arrive in."""
    index_dir = os.path.join(warehouse_dir, "deliveries")
    alerts_dir = os.path.join(warehouse_dir, "late_file_alerts")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("feed", "filename", "landed_at").distinct(), index_dir, batch_id)
        known = read_batches(spark, index_dir, DELIVERY_SCHEMA, upto=batch_id)
        new = known.where(F.col("batch_id") == batch_id).drop("batch_id")
        alerted = read_batches(spark, alerts_dir, ALERT_SCHEMA, before=batch_id)
        alerts = late_deliveries(new, known).join(
            alerted.select("feed", "filename", "landed_at"), ["feed", "filename", "landed_at"],
            "left_anti")
        write_batch(alerts, alerts_dir, batch_id)

    streams = [file_stream(spark, queues[f.name], f.table_schema(), files_per_batch)
               .select(F.lit(f.name).alias("feed"), "filename", "landed_at")
               for f in EVENT_FEEDS if f.name in queues]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    writer = union.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(warehouse_dir, "late_file_alerts"),
                        ALERT_SCHEMA).drop("batch_id")
