"""History of the replacement files: deals, brand mapping and operator mapping.

A delivery replaces the one before under the same file name. The current tables
only show the last one; these jobs show what each delivery changed, and from when
until when each deal was in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.feeds import LOOKUP_FEEDS, Feed
from commission_engine.functions.keys import delivery_id
from commission_engine.functions.money import as_double
from commission_engine.operators.deliveries import current_rows
from commission_engine.plans import reports
from commission_engine.plans.cleaned import DEAL_COMMENT_TERMS_SQL, deal_terms_of
from commission_engine.plans.star import Silver
from commission_engine.sources import sinks
from commission_engine.sources.tables import FeedTables


def _deliveries(rows: DataFrame) -> DataFrame:
    """Every delivery with the arrival of the one before and after it, null at either end."""
    order = Window.partitionBy("filename").orderBy("landed_at")
    return rows.select("filename", "landed_at").distinct().select(
        "filename", "landed_at", F.lag("landed_at").over(order).alias("previous_at"),
        F.lead("landed_at").over(order).alias("next_at"))


def deal_terms_history(feeds: FeedTables) -> DataFrame:
    """Unbroken periods in which each combination of source, deal and comment was in force.

    A delivery holds until the next one of its file arrives. Periods of the same terms
    that touch or overlap, also from different files, are one; ``valid_to`` is exclusive
    and null while the terms are still in force.
    """
    terms = ["marketing_source", "deal", "comments"]
    periods = feeds.deals.join(_deliveries(feeds.deals), ["filename", "landed_at"]).select(
        *terms, F.col("landed_at").alias("start"), F.col("next_at").alias("end")).distinct()
    earlier = Window.partitionBy(*terms).orderBy("start", F.col("end").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    # An open end goes on for ever, whatever ends before it.
    open_before = F.coalesce(F.bool_or(F.col("end").isNull()).over(earlier), F.lit(False))
    gap = ~open_before & F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    upto = Window.partitionBy(*terms).orderBy("start", F.col("end").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = periods.withColumn("gap", gap).withColumn("period", F.sum(F.col("gap").cast("int")).over(upto))
    return numbered.groupBy(*terms, "period").agg(
        F.min("start").alias("valid_from"),
        F.when(~F.bool_or(F.col("end").isNull()), F.max("end")).alias("valid_to")).drop("period")


def deal_period_commission(silver: Silver) -> DataFrame:
    """What each deal cost while it was in force.

    Tracked events are priced under the terms of their source that were valid at their
    own time, once under each if there are several, and by raw earnings if there are
    none. A deal delivered later never changes the price of earlier events. Events are
    summed per source and time before they meet the periods.
    """
    periods = deal_terms_history(silver.feeds).select(
        F.col("marketing_source").alias("deal_source"), "deal", "comments", "valid_from", "valid_to",
        F.col("deal").alias("deal_type"), *deal_terms_of())
    totals = reports.tracked_totals(silver.fact_events, ["event_time"])
    in_force = (F.col("event_time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    priced = totals.join(periods, (F.col("marketing_source") == F.col("deal_source")) & in_force, "left")
    return (priced.withColumn("commission", reports.total_commission())
            .groupBy("marketing_source", "deal", "comments", "valid_from", "valid_to")
            .agg(F.sum("n_rows").alias("events"), as_double(F.sum("sum_raw")).alias("raw_earnings"),
                 as_double(F.sum("commission")).alias("commission")))


def delivery_changes(rows: DataFrame, feed: Feed) -> DataFrame:
    """Per delivery: its lines, those with a missing value, and what it added and removed.

    A line that several deliveries in a row hold is looked at once, in the order of
    arrival: it was added where the delivery before lacks it, and removed by the next
    delivery that lacks it.
    """
    key = ["filename", "landed_at"]
    missing = F.greatest(*[F.col(c).isNull() for c in feed.columns])
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("lines"), F.count_if(missing).alias("incomplete_lines"))
    held = Window.partitionBy("filename", *feed.columns).orderBy("landed_at")
    lines = (rows.select(*key, *feed.columns).distinct().join(_deliveries(rows), key)
             .withColumn("added", F.col("previous_at").isNull()
                         | ~F.lag("landed_at").over(held).eqNullSafe(F.col("previous_at")))
             .withColumn("removed", F.col("next_at").isNotNull() & ~F.lead("landed_at").over(held).eqNullSafe(F.col("next_at"))))
    no = F.lit(0).cast("long")

    def change(at: str, added: Column, removed: Column) -> Column:
        return F.struct(F.col(at).alias("landed_at"), added.alias("added"), removed.alias("removed"))

    changes = lines.select("filename", F.explode(F.array(
        change("landed_at", F.col("added").cast("long"), no), change("next_at", no, F.col("removed").cast("long")))).alias("change"))
    counts = changes.where("change.landed_at is not null").groupBy("filename", "change.landed_at").agg(
        F.sum("change.added").alias("added_lines"), F.sum("change.removed").alias("removed_lines"))
    return sizes.join(counts, key).select(F.lit(feed.name).alias("feed"), *key, "lines", "incomplete_lines",
                                          "added_lines", "removed_lines")


def store_lookup(delivered: DataFrame, feed: Feed, path: str) -> bool:
    """Replace the stored rows of each file in ``delivered`` by those of its latest delivery.

    Nothing is written, and False returned, if one of the feed's columns is absent.
    """
    if not set(feed.columns) <= set(delivered.columns):
        return False
    rows = current_rows(delivered).select("filename", "landed_at", *feed.columns)
    sinks.replace_by_key(rows.withColumn("source_id", delivery_id(feed.name, F.col("filename"))), path)
    return True


def load_lookup_deliveries(feeds: FeedTables, folder: str) -> DataFrame:
    """Store the current deals and mappings under ``folder``; return what every delivery changed."""
    report = None
    for feed in LOOKUP_FEEDS:
        rows = feeds.by_feed()[feed.name]
        store_lookup(rows, feed, f"{folder}/{feed.table}")
        changes = delivery_changes(rows, feed)
        report = changes if report is None else report.unionByName(changes)
    return report


# Plain statements for DuckDB.
DEAL_TERMS_HISTORY_SQL = """
WITH held AS (
  SELECT DISTINCT marketing_source, deal, comments, landed_at AS start,
         coalesce((SELECT min(n.landed_at) FROM deal_terms n WHERE n.filename = d.filename AND n.landed_at > d.landed_at),
                  TIMESTAMP '9999-01-01') AS stop
  FROM deal_terms d),
starts AS (
  SELECT DISTINCT marketing_source, deal, comments, start FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM held e WHERE e.marketing_source IS NOT DISTINCT FROM h.marketing_source
    AND e.deal IS NOT DISTINCT FROM h.deal AND e.comments IS NOT DISTINCT FROM h.comments
    AND e.start < h.start AND e.stop >= h.start)),
stops AS (
  SELECT DISTINCT marketing_source, deal, comments, stop FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM held e WHERE e.marketing_source IS NOT DISTINCT FROM h.marketing_source
    AND e.deal IS NOT DISTINCT FROM h.deal AND e.comments IS NOT DISTINCT FROM h.comments
    AND e.start <= h.stop AND e.stop > h.stop))
SELECT s.marketing_source, s.deal, s.comments, s.start AS valid_from,
       nullif(min(t.stop), TIMESTAMP '9999-01-01') AS valid_to
FROM starts s JOIN stops t ON t.marketing_source IS NOT DISTINCT FROM s.marketing_source
  AND t.deal IS NOT DISTINCT FROM s.deal AND t.comments IS NOT DISTINCT FROM s.comments AND t.stop > s.start
GROUP BY 1, 2, 3, 4"""


def _changes_sql(feed: Feed) -> str:
    """Set differences between each delivery and the one before, written out with EXCEPT."""
    columns, table = ", ".join(feed.columns), feed.table
    at = "SELECT DISTINCT {c} FROM {t} x WHERE x.filename = d.filename AND x.landed_at = {time}"
    now, before = (at.format(c=columns, t=table, time=time) for time in ("d.landed_at", "d.previous_at"))
    return f"""
SELECT '{feed.name}' AS feed, filename, landed_at, lines, incomplete_lines,
       (SELECT count(*) FROM ({now} EXCEPT {before})) AS added_lines,
       (SELECT count(*) FROM ({before} EXCEPT {now})) AS removed_lines
FROM (SELECT filename, landed_at, count(*) AS lines,
             count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in feed.columns)}) AS incomplete_lines,
             lag(landed_at) OVER (PARTITION BY filename ORDER BY landed_at) AS previous_at
      FROM {table} GROUP BY filename, landed_at) d"""


LOAD_LOOKUP_DELIVERIES_SQL = " UNION ALL ".join(_changes_sql(feed) for feed in LOOKUP_FEEDS)

DEAL_PERIOD_COMMISSION_SQL = f"""WITH {reports.REPORT_SQL},
terms AS (
  SELECT p.*, t.add_amount, t.has_plus_clicks, t.clicks_multiplier
  FROM ({DEAL_TERMS_HISTORY_SQL}) p
  JOIN ({DEAL_COMMENT_TERMS_SQL}) t ON p.comments IS NOT DISTINCT FROM t.comments),
priced AS (
  SELECT s.marketing_source, t.deal, t.comments, t.valid_from, t.valid_to,
         CAST(f.raw_earnings AS DECIMAL(18,4)) AS raw,
         CASE WHEN coalesce(t.deal, 'FIXED 0') = 'FIXED 0' THEN 0
              WHEN t.has_plus_clicks THEN t.add_amount + CAST(f.clicks AS DECIMAL(18,4)) * t.clicks_multiplier
              ELSE t.add_amount END AS extra
  FROM fact f JOIN (SELECT DISTINCT marketing_source_id, marketing_source FROM dim_marketing_source) s
    ON f.marketing_source_id = s.marketing_source_id
  LEFT JOIN terms t ON t.marketing_source = s.marketing_source AND f.event_time >= t.valid_from
    AND (t.valid_to IS NULL OR f.event_time < t.valid_to)
  WHERE f.source <> 'scrapers')
SELECT marketing_source, deal, comments, valid_from, valid_to, count(*) AS events,
       CAST(sum(raw) AS DOUBLE) AS raw_earnings, CAST(sum(raw + extra) AS DOUBLE) AS commission
FROM priced GROUP BY ALL"""
