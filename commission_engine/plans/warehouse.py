"""Stored tables of a warehouse, brought up to date delivery by delivery.

Cleaned tables are partitioned by delivered file and the traffic fact by event
day. A refresh cleans only files that arrived since the last one, notes the
days on which their old and new rows lie, and rebuilds the fact for those days.
A new brand or operator mapping changes how all traffic is read, so it renews
every day.

Each step can be repeated: files count as processed only after their rows are
stored, and days stay noted until the fact, the dimensions and each report hold
them. A run that broke off is completed by the next one, and a run that finds
nothing new writes nothing. One refresh may run at a time.

Lists of files and days are broadcast to the rows that they select, as the planner
would otherwise shuffle whole tables to meet them.

Texts of loaded files are kept in ``archive``, so that the landing zone can be
emptied; files that were loaded or rejected before are not read again.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.feeds import ALL_FEEDS, FEEDS_BY_NAME, LOOKUP_FEEDS
from commission_engine.functions.keys import delivery_id
from commission_engine.plans.star import Silver
from commission_engine.session import durable_dir
from commission_engine.sources import sinks
from commission_engine.sources.landing import base_name, ingest_status, loaded_lines
from commission_engine.sources.tables import FIELD_OF_FEED, FeedTables

# Feed -> its cleaned table as an attribute of ``Silver``, and the stored table's name.
CLEANED = {"routy": ("traffic", "clean_traffic"), "manual": ("manual", "clean_manual"),
           "scrapers": ("scraped", "clean_scraped"), "voluum": ("clicks", "clean_clicks"),
           "deals": ("deals", "clean_deals"), "voluum_mapper": ("brand_mapping", "clean_brand_mapping"),
           "central_mapping": ("operator_mapping", "clean_operator_mapping")}
MAPPING_FEEDS = ("voluum_mapper", "central_mapping")
# Dimension -> its attribute of ``Silver`` and the key whose rows are replaced together.
DIMENSIONS = {"dim_country": ("countries", "country_id"),
              "dim_marketing_source": ("sources", "marketing_source_id"),
              "dim_operator": ("operators", "operator_id")}

ARCHIVE_SCHEMA = ("text_id long, file_id long, path string, feed string, landed_at timestamp_ntz, "
                  "archived_at timestamp_ntz, body string")


def event_day() -> Column:
    """Partition of an event; events without a date share a day before all others."""
    return F.coalesce("event_date", F.to_date(F.lit("1900-01-01")))


def all_days(changes: DataFrame) -> DataFrame | None:
    """The days of ``changes``, or None if they concern every day."""
    if changes.where("event_day is null").isEmpty():
        return changes.select("event_day").distinct()
    return None


@dataclass
class Warehouse:
    """Stored tables under ``folder``.

    ``tables`` are lines delivered outside the warehouse; files that it
    ingests itself are added to them. ``run_ts`` stamps what a run writes.
    """

    spark: SparkSession
    tables: FeedTables
    folder: str
    run_ts: str

    def __post_init__(self):
        durable_dir(self.spark)

    def path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def ingest(self, landing: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
        """Store the lines of valid landing files of ``feeds``; return the status of each new file.

        A file is one delivery: its feed, name and arrival. Those handled before are left out.
        """
        delivery = F.xxhash64("source_id", "landed_at")
        files = landing.where(F.col("feed").isin(*feeds)).withColumn(
            "source_id", delivery_id(F.col("feed"), base_name("path"))).withColumn("delivery", delivery)
        handled = sinks.read_table(self.spark, self.path("bronze", "files"))
        if handled is not None:
            files = files.join(handled.select("delivery"), "delivery", "left_anti")
        status = ingest_status(files.drop("source_id", "delivery")).checkpoint(eager=True)
        self._store_lines(files.drop("source_id", "delivery"), status)
        if not status.isEmpty():
            known = status.join(files.select("file_id", "landed_at", "path", "body", "delivery"), "file_id")
            texts = known.where("status = 'loaded'").select(
                F.xxhash64("file_id", "path", "landed_at").alias("text_id"), "file_id", "path", "feed", "landed_at",
                F.lit(self.run_ts).cast("timestamp_ntz").alias("archived_at"), "body")
            sinks.insert_new_keys(self.spark, texts, self.path("archive"), "text_id")
            arrived = (known.groupBy("delivery", "feed", "filename", "landed_at")
                       .agg(F.max(F.col("status") == "loaded").alias("loaded")))
            sinks.insert_new_keys(self.spark, arrived, self.path("bronze", "files"), "delivery")
        self.__dict__.pop("lines", None)
        return status

    def _store_lines(self, files: DataFrame, status: DataFrame) -> None:
        """Store the lines of those ``files`` that ``status`` calls loaded, each delivery in place of its old lines."""
        for feed in [row.feed for row in status.select("feed").distinct().collect()]:
            lines = loaded_lines(files, feed, self.run_ts, status)
            sinks.replace_by_key(lines.withColumn("delivery", F.xxhash64("source_id", "landed_at")),
                                 self.path("bronze", FEEDS_BY_NAME[feed].table), "delivery")

    def archive(self) -> DataFrame:
        """Texts of all files loaded so far, as landing rows with the time of archiving."""
        stored = sinks.read_table(self.spark, self.path("archive"), ARCHIVE_SCHEMA)
        return self.spark.createDataFrame([], ARCHIVE_SCHEMA) if stored is None else stored

    def restore(self) -> DataFrame:
        """Write the stored lines anew from the archive alone; return the status of each archived file.

        Brings back lost or damaged line tables. Lines that are still there are replaced
        by the same ones, so that a restore can be repeated.
        """
        durable_dir(self.spark)
        files = self.archive()
        status = ingest_status(files).checkpoint(eager=True)
        self._store_lines(files, status)
        self.__dict__.pop("lines", None)
        return status

    @cached_property
    def lines(self) -> FeedTables:
        """Delivered lines, those ingested here included."""
        extra = {}
        for feed in ALL_FEEDS:
            # The schema is given, as a feed without any valid file has no part files to infer it from.
            ingested = sinks.read_table(self.spark, self.path("bronze", feed.table), feed.table_schema())
            if ingested is not None:
                field = FIELD_OF_FEED[feed.name]
                extra[field] = getattr(self.tables, field).unionByName(
                    ingested.select(*feed.table_schema().fieldNames()))
        return self.tables.replace(**extra)

    def _deliveries(self, feed: str) -> DataFrame:
        """Latest arrival of each file, files without any line included.

        ``mapping`` identifies the operator mapping that manual traffic is
        cleaned with; a new one makes all of its files due again.
        """
        arrivals = self.lines.by_feed()[feed].select("filename", "landed_at")
        files = sinks.read_table(self.spark, self.path("bronze", "files"))
        if files is not None:
            arrivals = arrivals.unionByName(
                files.where(F.col("loaded") & (F.col("feed") == feed)).select("filename", "landed_at"))
        latest = (arrivals.where("filename IS NOT NULL").groupBy("filename")
                  .agg(F.max("landed_at").alias("landed_at")))
        mapping = 0
        if feed == "manual":
            mapping = self._deliveries("central_mapping").agg(
                F.coalesce(F.bit_xor(F.xxhash64("filename", "landed_at")), F.lit(0))).first()[0]
        return latest.withColumn("mapping", F.lit(mapping).cast("long"))

    def store_feed(self, feed: str) -> None:
        """Clean the files of a feed that are new or corrected, replacing their stored rows."""
        attribute, table = CLEANED[feed]
        processed = self.path("processed", feed)
        new, done = self._deliveries(feed), sinks.read_table(self.spark, processed)
        if done is not None:
            new = new.join(done, new.columns, "left_anti")
        new = new.checkpoint(eager=True)
        if new.isEmpty():
            return
        lines = self.lines.by_feed()[feed].join(F.broadcast(new), ["filename", "landed_at"], "left_semi")
        source_id = delivery_id(feed, F.col("filename")).alias("source_id")
        rows = getattr(Silver(self.lines.replace(**{FIELD_OF_FEED[feed]: lines})), attribute)
        files = new.select(source_id)
        self._note_days(feed, files)  # days that lose rows
        sinks.replace_keys(rows.withColumn("source_id", source_id), files, self.path("silver", table))
        self._note_days(feed, files)  # days that gain rows
        new.write.mode("append").parquet(processed)

    def _note_days(self, feed: str, files: DataFrame) -> None:
        """Note the days that depend on ``files`` as stored now; new deal terms concern every day (null)."""
        if feed == "deals":
            self._note(self.spark.range(1).select(F.lit(None).cast("date").alias("event_day")))
        changed = CLEANED if feed in MAPPING_FEEDS else [feed]
        for name in changed:
            stored = sinks.read_rows(self.spark, self.path("silver", CLEANED[name][1]))
            if stored is None or "event_date" not in stored.columns:
                continue
            if name == feed:
                stored = stored.join(F.broadcast(files), "source_id", "left_semi")
            self._note(stored.select(event_day().alias("event_day")).distinct())

    def _note(self, days: DataFrame) -> None:
        days.withColumn("change", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(self.path("changes", "noted"))

    def pending(self, table: str) -> DataFrame | None:
        """Changes noted since ``table`` was last brought up to date, or None if there are none."""
        noted = sinks.read_table(self.spark, self.path("changes", "noted"))
        if noted is None:
            return None
        applied = sinks.read_table(self.spark, self.path("changes", f"applied_{table}"))
        if applied is not None:
            noted = noted.join(applied, "change", "left_anti")
        noted = noted.checkpoint(eager=True)
        return None if noted.isEmpty() else noted

    def settle(self, table: str, changes: DataFrame) -> None:
        """Record that ``table`` holds ``changes``."""
        changes.select("change").distinct().write.mode("append").parquet(self.path("changes", f"applied_{table}"))

    def store_fact(self) -> None:
        """Rebuild the fact for the days noted since it was last stored.

        Rows that differ in their clicks only are stored as one event with the number and the
        sum of its click counts. The counts themselves are those of the stored clicks; a copy
        with every event would grow with traffic times clicks.
        """
        changes = self.pending("fact_sums")
        if changes is None:
            return
        days = changes.where("event_day is not null").select("event_day").distinct()
        fact = (self._cleaned(days).fact_events.drop("click_counts").withColumn("event_day", event_day())
                .withColumn("loaded_at", F.lit(self.run_ts).cast("timestamp_ntz")))
        sinks.replace_keys(fact, days, self.path("silver", "fact_traffic"), "event_day")
        self.settle("fact_sums", changes)

    def store_dimensions(self) -> None:
        """Renew the dimension rows of every key that occurs on changed days."""
        changes = self.pending("dimensions")
        if changes is None:
            return
        silver = self._cleaned(all_days(changes))
        for table, (attribute, key) in DIMENSIONS.items():
            rows = getattr(silver, attribute).withColumn("loaded_at", F.lit(self.run_ts).cast("timestamp_ntz"))
            sinks.merge_by_key(self.spark, rows, self.path("silver", table), key)
            # Operators refer to every country, not only to those of the changed days.
            setattr(silver, attribute, sinks.read_table(self.spark, self.path("silver", table), rows.schema))
        self.settle("dimensions", changes)

    def _cleaned(self, days: DataFrame | None = None) -> Silver:
        """The stored cleaned tables, events limited to ``days`` if given."""
        silver = Silver(self.lines)
        for attribute, table in CLEANED.values():
            rows = sinks.read_rows(self.spark, self.path("silver", table))
            if rows is None:  # its run has not taken place yet
                rows = getattr(silver, attribute).where(F.lit(False))
            elif days is not None and "event_date" in rows.columns:
                rows = rows.join(F.broadcast(days), event_day() == days["event_day"], "left_semi")
            setattr(silver, attribute, rows)
        return silver

    def silver(self) -> Silver:
        """Everything stored, for reports and quality rules to read."""
        silver = self._cleaned()
        fact = sinks.read_rows(self.spark, self.path("silver", "fact_traffic"))
        if fact is not None:
            silver.fact_events = fact
        return silver

    def silver_around(self, days: DataFrame) -> Silver:
        """The stored tables with the fact of ``days`` and of the days before them only."""
        before = days.select(F.date_sub("event_day", 1).alias("event_day"))
        silver = self._cleaned()
        fact = sinks.read_rows(self.spark, self.path("silver", "fact_traffic"))
        silver.fact_events = fact.join(F.broadcast(days.unionByName(before).distinct()), "event_day", "left_semi")
        silver.all_traffic = silver.fact_events  # which the first and last day are read from
        return silver

    def refresh(self, feeds: tuple[str, ...]) -> Silver:
        """Bring the lookups, the cleaned tables of ``feeds``, fact and dimensions up to date."""
        for feed in [*(f.name for f in LOOKUP_FEEDS), *feeds]:
            self.store_feed(feed)
        self.store_fact()
        self.store_dimensions()
        return self.silver()
