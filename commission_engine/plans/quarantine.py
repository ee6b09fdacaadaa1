"""A review table for event rows that break the not-null rules.

Cleaning drops rows without an event time, operator or country. They are kept here
with the reasons, so that someone can have the file corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.feeds import MANUAL, ROUTY, VOLUUM
from commission_engine.functions.dates import event_time_of_lines
from commission_engine.functions.keys import delivery_id
from commission_engine.operators.deliveries import current_rows
from commission_engine.plans.cleaned import ET, sql_current
from commission_engine.sources import sinks
from commission_engine.sources.tables import FeedTables

# Columns that must have a value, in ascending order.
REQUIRED = {ROUTY: ["country_code", "event_time", "marketing_source", "operator"],
            MANUAL: ["event_time", "marketing_source", "operator"],
            VOLUUM: ["event_time", "voluum_brand"]}


def failed_rows(rows: DataFrame, feed) -> DataFrame:
    """Rows of a feed that lack a required value, as delivered, with ``reasons``."""
    values = {c: F.col(c) for c in REQUIRED[feed]} | {"event_time": event_time_of_lines()}
    if "country_code" in values:
        values["country_code"] = F.coalesce("country_code", "country")
    reasons = F.filter(F.array(*[F.when(values[c].isNull(), c) for c in REQUIRED[feed]]), lambda c: c.isNotNull())
    return rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def store_failed_rows(rows: DataFrame, feed, path: str) -> DataFrame:
    """Replace the review rows of every file in ``rows``, also by nothing; return the new ones.

    ``rows`` holds delivered lines of whole files; the latest delivery of each counts.
    """
    source_id = delivery_id(feed.name, F.col("filename")).alias("source_id")
    current = current_rows(rows)
    failed = failed_rows(current, feed)
    sinks.replace_keys(failed.withColumn("source_id", source_id), current.select(source_id), path)
    return failed


def quarantine_failed_rows(feeds: FeedTables, folder: str) -> DataFrame:
    """Fill the review tables under ``folder``; return how many lines of each file failed, and why."""
    report = None
    for feed in REQUIRED:
        failed = store_failed_rows(feeds.by_feed()[feed.name], feed, f"{folder}/{feed.table}")
        is_click = feed is VOLUUM
        lines = failed.select(F.lit(feed.name).alias("feed"), "filename", "date",
                              (F.lit(None).cast("string") if is_click else F.col("marketing_source")).alias("marketing_source"),
                              F.col("voluum_brand" if is_click else "operator").alias("name"), "reasons")
        report = lines if report is None else report.unionByName(lines)
    return report.groupBy(*report.columns).agg(F.count(F.lit(1)).alias("lines"))


def _failed_sql(feed: str, table: str, source: str, name: str, checks: dict[str, str]) -> str:
    reasons = ", ".join(f"CASE WHEN {value} IS NULL THEN '{c}' END" for c, value in checks.items())
    return f"""
SELECT '{feed}' AS feed, filename, date, {source} AS marketing_source, {name} AS name,
       list_filter([{reasons}], lambda r: r IS NOT NULL) AS reasons
FROM {sql_current(table)}"""


# Plain statement for DuckDB.
QUARANTINE_FAILED_ROWS_SQL = "SELECT *, count(*) AS lines FROM (" + " UNION ALL ".join([
    _failed_sql("routy", "traffic_rows", "marketing_source", "operator", {
        "country_code": "coalesce(countryCode, country)", "event_time": ET, "marketing_source": "marketing_source",
        "operator": "operator"}),
    _failed_sql("manual", "manual_rows", "marketing_source", "operator", {
        "event_time": ET, "marketing_source": "marketing_source", "operator": "operator"}),
    _failed_sql("voluum", "click_rows", "NULL", "voluum_brand", {"event_time": ET, "voluum_brand": "voluum_brand"}),
]) + ") WHERE len(reasons) > 0 GROUP BY ALL"
