"""Whose clicks were they, and which operator is this?

The reports attach a click count to every traffic row at its exact time, so a
count may be used several times or not at all. ``attribute_clicks`` shares
each count once. ``suggest_operator_mappings`` proposes mapping rows for
operator names that the mapping lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commission_engine.operators.alias_join import alias_keys
from commission_engine.operators.likeness import alike_names, plain_form
from commission_engine.plans import cleaned
from commission_engine.plans.monitoring import unmapped_operators
from commission_engine.plans.star import STAR_SQL, Silver


def _hour() -> Column:
    return F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")


def attribute_clicks(silver: Silver) -> DataFrame:
    """Clicks per marketing source, operator and day, each click count shared once.

    The clicks of a brand and hour go to the tracked rows of that hour whose
    source is mapped to the brand, in proportion to their visits (negative ones
    count as none), or equally if there were no visits. Clicks without such a row
    stay under a null source and operator, so the sum of all clicks is kept.

    Rows are summed per source, operator and hour before they meet any click. A
    brand then yields a rate per visit or per row for each of its sources and
    hours, and a group's clicks are its visits and rows times those rates.
    """
    # Without a mapping, cleaning keeps each manual row once.
    manual = cleaned.clean_manual(silver.event_rows(silver.feeds.manual), silver.operator_mapping.where(F.lit(False)),
                                  current=False)
    groups = (silver.traffic.unionByName(manual)
              .groupBy("marketing_source", "operator", "event_date", _hour())
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.greatest("visits", F.lit(0.0))).alias("visits")))
    sources = groups.groupBy("marketing_source", "hour").agg(F.sum("rows").alias("rows"), F.sum("visits").alias("visits"))
    clicks = silver.clicks.groupBy("voluum_brand", "event_date", _hour()).agg(F.sum("clicks").alias("clicks"))
    mapped = silver.brand_mapping.select("voluum_brand", "marketing_source").distinct()
    pairs = clicks.join(mapped, "voluum_brand").join(sources, ["marketing_source", "hour"])
    brands = pairs.groupBy("voluum_brand", "hour").agg(F.first("clicks").alias("clicks"), F.sum("rows").alias("rows"),
                                                       F.sum("visits").alias("visits"))
    by_visits = F.col("visits") > 0
    rates = (brands.join(mapped, "voluum_brand").groupBy("marketing_source", "hour")
             .agg(F.sum(F.when(by_visits, F.col("clicks") / F.col("visits")).otherwise(0.0)).alias("per_visit"),
                  F.sum(F.when(~by_visits, F.col("clicks") / F.col("rows")).otherwise(0.0)).alias("per_row")))
    shared = (groups.join(rates, ["marketing_source", "hour"]).groupBy("marketing_source", "operator", "event_date")
              .agg(F.sum(F.col("visits") * F.col("per_visit") + F.col("rows") * F.col("per_row")).alias("clicks")))
    left_over = (clicks.join(brands.select("voluum_brand", "hour"), ["voluum_brand", "hour"], "left_anti")
                 .groupBy("event_date").agg(F.sum("clicks").alias("clicks"))
                 .select(F.lit(None).cast("string").alias("marketing_source"), F.lit(None).cast("string").alias("operator"),
                         "event_date", "clicks"))
    return shared.unionByName(left_over)


def suggest_operator_mappings(silver: Silver) -> DataFrame:
    """The most similar mapped operator for every unmapped operator name in tracked traffic.

    Names are compared in lower case and without spaces and punctuation; one edit
    is allowed for every five characters. ``suggestion`` and ``distance`` are null
    if no mapped name is that close.
    """
    unmapped = (unmapped_operators(silver).groupBy("operator").agg(F.sum("rows").alias("rows"))
                .withColumn("left", plain_form(F.col("operator"))))
    mapping = silver.operator_mapping.where("operator is not null").withColumn("suggestion", F.col("operator"))
    known = alias_keys(mapping, ("variants", "operator"), ["suggestion"], "name").select(
        plain_form(F.col("name")).alias("right"), "suggestion").distinct()
    best = (alike_names(unmapped.select("left"), known.select("right")).join(known, "right")
            .groupBy("left").agg(F.min(F.struct("distance", "suggestion")).alias("best")))
    return unmapped.join(best, "left", "left").select("operator", "rows", "best.suggestion", "best.distance")


# Plain statement for DuckDB: every click row meets every tracked row of its hour.
ATTRIBUTE_CLICKS_SQL = f"""WITH {STAR_SQL},
tracked AS (
  SELECT row_number() OVER () AS row_id, * FROM (
    SELECT marketing_source, operator, event_date, event_time, greatest(visits, 0) AS visits FROM clean_traffic
    UNION ALL
    SELECT marketing_source, operator, CAST(t AS DATE), t, greatest(coalesce(visits, 0), 0)
    FROM (SELECT *, {cleaned.ET} AS t FROM {cleaned.sql_current('manual_rows')})
    WHERE t IS NOT NULL AND operator IS NOT NULL)),
click AS (SELECT row_number() OVER () AS click_id, * FROM clean_clicks),
pairs AS (
  SELECT c.click_id, c.clicks, t.* FROM click c
  JOIN (SELECT DISTINCT voluum_brand, marketing_source FROM clean_brand_mapping) b ON b.voluum_brand = c.voluum_brand
  JOIN tracked t ON t.marketing_source = b.marketing_source
    AND date_trunc('hour', t.event_time) = date_trunc('hour', c.event_time)),
shares AS (
  SELECT *, CASE WHEN sum(visits) OVER w > 0 THEN clicks * visits / sum(visits) OVER w
                 ELSE clicks / count(*) OVER w END AS share
  FROM pairs WINDOW w AS (PARTITION BY click_id))
SELECT marketing_source, operator, event_date, sum(share) AS clicks FROM shares GROUP BY ALL
UNION ALL
SELECT NULL, NULL, event_date, sum(clicks) FROM click
WHERE click_id NOT IN (SELECT click_id FROM pairs) GROUP BY event_date"""
