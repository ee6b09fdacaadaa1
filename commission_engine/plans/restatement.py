"""Restatement and repricing: what a corrected delivery or new deal changes.

A file delivered again under the same name replaces its earlier rows
everywhere downstream; new deal terms reprice all history. These plans
compare report states side by side so the change can be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.feeds import EVENT_FEEDS
from commission_engine.functions.money import as_double
from commission_engine.operators.deliveries import delivery_sizes, first_rows, previous_rows
from commission_engine.plans import cleaned, reports
from commission_engine.plans.quality import _union
from commission_engine.plans.star import Silver
from commission_engine.sources.tables import FeedTables


def restate_delivery(feeds: FeedTables) -> DataFrame:
    """Files delivered more than once: the current and the previous delivery.

    Deliveries are summarised first (one row per file name and arrival), so
    the ranking window only sees those summary rows.
    """
    frames = feeds.by_feed()
    parts = []
    for feed in EVENT_FEEDS:
        sizes = delivery_sizes(frames[feed.name].withColumn(
            "_amount", F.col(feed.amount).cast("decimal(18,4)")), "_amount")
        w = F.dense_rank().over(Window.partitionBy("filename").orderBy(F.col("landed_at").desc()))
        ranked = sizes.withColumn("_rank", w)
        per_file = ranked.groupBy("filename").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("landed_at").alias("current_landed_at"),
            F.max(F.when(F.col("_rank") == 1, F.col("rows"))).alias("current_rows"),
            F.max(F.when(F.col("_rank") == 1, F.col("amount"))).alias("current_amount"),
            F.max(F.when(F.col("_rank") == 2, F.col("rows"))).alias("previous_rows"),
            F.max(F.when(F.col("_rank") == 2, F.col("amount"))).alias("previous_amount"))
        parts.append(per_file.where(F.col("deliveries") > 1).select(
            F.lit(feed.name).alias("feed"), "filename", "deliveries", "current_landed_at",
            "current_rows", as_double(F.col("current_amount")).alias("current_amount"),
            "previous_rows", as_double(F.col("previous_amount")).alias("previous_amount")))
    return _union(parts)


def _report_diff(before: DataFrame, after: DataFrame, before_name: str,
                 after_name: str) -> DataFrame:
    """Source-days whose commission differs between two report states."""
    b = before.select(F.col("marketing_source").alias("_ms"), F.col("date").alias("_d"),
                      F.col("total_commission").alias(before_name))
    a = after.select("marketing_source", "date", F.col("total_commission").alias(after_name))
    on = F.col("_ms").eqNullSafe(F.col("marketing_source")) & (F.col("_d") == F.col("date"))
    j = b.join(a, on, "full")
    return (j.where(~F.col(before_name).eqNullSafe(F.col(after_name)))
            .select(F.coalesce("marketing_source", "_ms").alias("marketing_source"),
                    F.coalesce("date", "_d").alias("date"), before_name, after_name))


def reprice_history(feeds: FeedTables) -> DataFrame:
    """Daily tracked commission under the previous and the newest deal terms."""
    current = Silver(feeds)
    previous = Silver(feeds, deal_rows=previous_rows)
    return _report_diff(reports.tracked_source_daily(previous),
                        reports.tracked_source_daily(current), "old_commission", "new_commission")


def restatement_report_impact(feeds: FeedTables) -> DataFrame:
    """Daily tracked commission with first deliveries against current ones."""
    original = Silver(feeds, event_rows=first_rows)
    current = Silver(feeds)
    return _report_diff(reports.tracked_source_daily(original),
                        reports.tracked_source_daily(current),
                        "original_commission", "current_commission")


# ---------------------------------------------------------------------------
# SQL statements of the restatement queries, used to check the DataFrame plans
# on DuckDB.

_EVENT_AMOUNTS = [("routy", "traffic_rows", "rawEarnings"), ("manual", "manual_rows", "raw_earnings"),
                  ("scrapers", "scraper_rows", "total_earnings"), ("voluum", "click_rows", "clicks")]

RESTATE_DELIVERY_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, filename, landed_at, count(*) AS n, "
    f"sum(coalesce(CAST({amount} AS DECIMAL(18,4)), 0)) AS a FROM {table} GROUP BY filename, landed_at"
    for feed, table, amount in _EVENT_AMOUNTS) + """),
r AS (SELECT *, dense_rank() OVER (PARTITION BY feed, filename ORDER BY landed_at DESC) AS rk FROM d)
SELECT feed, filename, count(*) AS deliveries, max(landed_at) AS current_landed_at,
       max(n) FILTER (WHERE rk = 1) AS current_rows,
       CAST(max(a) FILTER (WHERE rk = 1) AS DOUBLE) AS current_amount,
       max(n) FILTER (WHERE rk = 2) AS previous_rows,
       CAST(max(a) FILTER (WHERE rk = 2) AS DOUBLE) AS previous_amount
FROM r GROUP BY feed, filename HAVING count(*) > 1"""


def _diff_sql(before_sql: str, after_sql: str, before: str, after: str) -> str:
    return f"""
SELECT coalesce(n.marketing_source, o.marketing_source) AS marketing_source,
       coalesce(n.date, o.date) AS date, o.total_commission AS {before},
       n.total_commission AS {after}
FROM ({before_sql}) o FULL JOIN ({after_sql}) n
  ON o.marketing_source IS NOT DISTINCT FROM n.marketing_source AND o.date = n.date
WHERE o.total_commission IS DISTINCT FROM n.total_commission"""


REPRICE_HISTORY_SQL = _diff_sql(
    cleaned.sql_with_deliveries(reports.TRACKED_SOURCE_DAILY_SQL, ["deal_terms"],
                                cleaned.sql_previous),
    reports.TRACKED_SOURCE_DAILY_SQL, "old_commission", "new_commission")

RESTATEMENT_REPORT_IMPACT_SQL = _diff_sql(
    cleaned.sql_with_deliveries(reports.TRACKED_SOURCE_DAILY_SQL, cleaned.EVENT_TABLES,
                                cleaned.sql_first),
    reports.TRACKED_SOURCE_DAILY_SQL, "original_commission", "current_commission")
