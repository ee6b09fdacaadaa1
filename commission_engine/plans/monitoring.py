"""Delivery and feed monitoring: volumes, gaps, conflicts and lateness.

These profile the delivered lines and cleaned tables so that operations can
spot late, repeated or inconsistent deliveries and lookup gaps before they
show up as wrong commission. Every query aggregates before it joins, so the
wide event rows are scanned once and only grouped rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commission_engine.feeds import ALL_FEEDS, EVENT_FEEDS
from commission_engine.functions.dates import file_date
from commission_engine.functions.keys import delivery_id
from commission_engine.functions.money import as_double, money
from commission_engine.operators.alias_join import alias_keys
from commission_engine.operators.deliveries import current_rows
from commission_engine.plans.quality import _union
from commission_engine.plans import cleaned
from commission_engine.plans.star import STAR_SQL, Silver
from commission_engine.sources.tables import FeedTables


def _money_sum(c: str):
    return as_double(F.sum(money(c)))


def current_deliveries(feeds: FeedTables) -> DataFrame:
    """Per feed and file name: the delivery that counts now and its size."""
    frames = feeds.by_feed()
    parts = []
    for feed in ALL_FEEDS:
        per_delivery = frames[feed.name].groupBy("filename", "landed_at").agg(
            F.count(F.lit(1)).alias("n"))
        per_file = per_delivery.groupBy("filename").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("landed_at").alias("current_landed_at"),
            F.max_by("n", "landed_at").alias("current_rows"),
            F.sum("n").alias("all_rows"))
        parts.append(per_file.select(
            F.lit(feed.name).alias("feed"), "filename",
            delivery_id(feed.name, F.col("filename")).alias("source_id"), "deliveries",
            "current_landed_at", "current_rows",
            (F.col("all_rows") - F.col("current_rows")).alias("superseded_rows")))
    return _union(parts)


def null_counts_by_feed(spark: SparkSession, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values of every column of the delivered-lines tables.

    ``raw_tables`` maps table name to the table as delivered (column names as
    in the files). Blanks are strings that are empty or only white space.
    """
    parts = []
    for table, df in raw_tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            blank = (F.count_if(F.col(f.name).rlike(r"^\s*$"))
                     if isinstance(f.dataType, T.StringType) else F.lit(0))
            aggs.append(blank.alias(f"b__{f.name}"))
        counts = df.agg(*aggs)
        cols = [F.struct(F.lit(f.name).alias("column_name"),
                         F.col(f"n__{f.name}").cast("long").alias("nulls"),
                         F.col(f"b__{f.name}").cast("long").alias("blanks"))
                for f in df.schema.fields]
        parts.append(counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*cols)).alias("c"))
                     .select(F.lit(table).alias("table_name"), "c.column_name",
                             F.col("rows").cast("long").alias("rows"), "c.nulls", "c.blanks"))
    return _union(parts)


def duplicate_lines_report(feeds: FeedTables) -> DataFrame:
    """Deliveries of event feeds holding exactly repeated lines."""
    frames = feeds.by_feed()
    parts = []
    for feed in EVENT_FEEDS:
        df = frames[feed.name]
        lines = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_delivery = lines.groupBy("filename", "landed_at").agg(
            F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        parts.append(per_delivery.where(F.col("lines") > F.col("distinct_lines")).select(
            F.lit(feed.name).alias("feed"), "filename", "landed_at", "lines", "distinct_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines")))
    return _union(parts)


def deal_coverage_gaps(silver: Silver) -> DataFrame:
    """Tracked sources with no current deal (priced as ``FIXED 0``)."""
    per_source = (silver.tracked_traffic.where(F.col("marketing_source").isNotNull())
                  .groupBy("marketing_source")
                  .agg(F.count(F.lit(1)).alias("rows"), _money_sum("raw_earnings").alias("raw_earnings")))
    with_deal = silver.deals.select("marketing_source").where(F.col("marketing_source").isNotNull())
    return per_source.join(with_deal, "marketing_source", "left_anti")


def brand_mapping_conflicts(silver: Silver) -> DataFrame:
    """Brands mapped to two or more sources; their clicks count once per source."""
    m = silver.brand_mapping.where(F.col("voluum_brand").isNotNull()
                                   & F.col("marketing_source").isNotNull())
    g = m.groupBy("voluum_brand").agg(F.array_sort(F.collect_set("marketing_source")).alias("sources"))
    return (g.withColumn("n_sources", F.size("sources").cast("long"))
            .where(F.col("n_sources") >= 2))


def operator_variant_conflicts(silver: Silver) -> DataFrame:
    """Variants tied to two or more (operator, country) pairs."""
    m = silver.operator_mapping.where(F.col("variants").isNotNull())
    g = m.groupBy("variants").agg(
        F.count_distinct(F.struct("operator", "country_code")).alias("pairs"),
        F.array_sort(F.collect_set("operator")).alias("operators"),
        F.array_sort(F.collect_set("country_code")).alias("countries"))
    return g.where(F.col("pairs") >= 2).select("variants", F.col("pairs").cast("long"),
                                               "operators", "countries")


def country_code_mismatch(feeds: FeedTables) -> DataFrame:
    """Current traffic lines whose ``country`` and ``country_code`` disagree."""
    t = current_rows(feeds.traffic)
    return (t.where(F.col("country").isNotNull() & F.col("country_code").isNotNull()
                    & (F.col("country") != F.col("country_code")))
            .groupBy("country", "country_code").agg(F.count(F.lit(1)).alias("rows")))


def feed_daily_volume(silver: Silver) -> DataFrame:
    """Cleaned rows and money per feed and event day."""
    traffic = silver.all_traffic.select("source", "event_date", "visits", "signups",
                                        "raw_earnings", "total_earnings",
                                        F.lit(0.0).alias("clicks"))
    clicks = silver.clicks.select("source", "event_date", F.lit(0.0).alias("visits"),
                                  F.lit(0.0).alias("signups"), F.lit(0.0).alias("raw_earnings"),
                                  F.lit(0.0).alias("total_earnings"), "clicks")
    rows = traffic.unionByName(clicks).where(F.col("event_date").isNotNull())
    return rows.groupBy("source", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("visits").alias("visits"),
        F.sum("signups").alias("signups"), _money_sum("raw_earnings").alias("raw_earnings"),
        _money_sum("total_earnings").alias("total_earnings"), F.sum("clicks").alias("clicks"))


def _hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def delivery_lateness(feeds: FeedTables) -> DataFrame:
    """How long after the end of its date each dated file first arrived."""
    frames = feeds.by_feed()
    parts = []
    for feed in EVENT_FEEDS:
        per_file = (frames[feed.name].select("filename", "landed_at").distinct()
                    .groupBy("filename").agg(F.min("landed_at").alias("first_landed_at"),
                                             F.count(F.lit(1)).alias("deliveries")))
        dated = per_file.withColumn("file_date", file_date(F.col("filename"))).where(
            F.col("file_date").isNotNull())
        day_end = F.to_timestamp_ntz(F.date_add("file_date", 1))
        parts.append(dated.select(
            F.lit(feed.name).alias("feed"), "filename", "file_date", "first_landed_at",
            _hours_between(day_end, F.col("first_landed_at")).alias("lag_hours"),
            "deliveries"))
    return _union(parts)


def late_event_rows(silver: Silver) -> DataFrame:
    """Current rows whose event date differs from their file's date."""
    rows = (silver.all_traffic.select("source", "filename", "event_date")
            .unionByName(silver.clicks.select("source", "filename", "event_date")))
    days = F.datediff(file_date(F.col("filename")), F.col("event_date"))
    return (rows.where(F.col("event_date").isNotNull())
            .withColumn("days_late", days).where(F.col("days_late").isNotNull()
                                                 & (F.col("days_late") != 0))
            .groupBy("source", F.col("days_late").cast("int").alias("days_late"))
            .agg(F.count(F.lit(1)).alias("rows")))


def scraped_vs_tracked_reconciliation(silver: Silver) -> DataFrame:
    """Tracked raw earnings against scraped totals per source and day."""
    keys = ["marketing_source", "event_date"]
    valid = F.col("marketing_source").isNotNull() & F.col("event_date").isNotNull()
    tracked = silver.tracked_traffic.where(valid).groupBy(*keys).agg(
        F.sum(money("raw_earnings")).alias("t"))
    scraped = silver.scraped.where(valid).groupBy(*keys).agg(
        F.sum(money("total_earnings")).alias("s"))
    j = tracked.join(scraped, keys, "full")
    zero = F.lit(0).cast("decimal(18,4)")
    t, s = F.coalesce("t", zero), F.coalesce("s", zero)
    return j.select(*keys, as_double(t).alias("tracked_raw"), as_double(s).alias("scraped_total"),
                    as_double(s - t).alias("difference"))


def unmapped_operators(silver: Silver) -> DataFrame:
    """Tracked operator names matching no mapped variant or canonical name."""
    per_name = silver.tracked_traffic.groupBy("source", "operator").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(money("raw_earnings")).alias("raw"))
    names = alias_keys(silver.operator_mapping, ("variants", "operator"), [], "operator").distinct()
    return (per_name.join(names, "operator", "left_anti")
            .select("source", "operator", "rows", as_double(F.col("raw")).alias("raw_earnings")))


def click_match_coverage(silver: Silver) -> DataFrame:
    """Per day, tracked traffic rows that found clicks at their exact time."""
    mapping = silver.brand_mapping.select("voluum_brand", "marketing_source")
    matchable = (silver.clicks.select("voluum_brand", "event_time").distinct()
                 .join(mapping, "voluum_brand")
                 .select("marketing_source", "event_time").distinct()
                 .withColumn("_hit", F.lit(1)))
    t = silver.traffic.select("marketing_source", "event_time", "event_date")
    j = t.join(matchable, ["marketing_source", "event_time"], "left")
    return j.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count("_hit").alias("matched_rows"))


def source_first_seen(feeds: FeedTables) -> DataFrame:
    """Each marketing source with the delivery where it was first seen."""
    feeds_by_name = feeds.by_feed()
    rows = _union([feeds_by_name[f].select("marketing_source", "landed_at", "filename",
                                           F.lit(f).alias("feed"))
                   for f in ("routy", "manual", "scrapers")])
    first = (rows.where(F.col("marketing_source").isNotNull())
             .groupBy("marketing_source")
             .agg(F.min(F.struct("landed_at", "feed", "filename")).alias("m")))
    return first.select("marketing_source", F.col("m.landed_at").alias("first_landed_at"),
                        F.col("m.feed").alias("first_feed"),
                        F.col("m.filename").alias("first_filename"))


def source_registry_updates(feeds: FeedTables) -> DataFrame:
    """Rows that each daily run appends to the registry of marketing sources.

    A run handles one day's arrivals and appends the sources that no earlier run saw. So
    all runs follow from where each source was first seen, and the registry's size
    before a run from the number of sources per day.
    """
    seen = source_first_seen(feeds).withColumn("run_date", F.to_date("first_landed_at"))
    runs = seen.groupBy("run_date").agg(F.count(F.lit(1)).alias("added"))  # one row for each day
    before = F.sum("added").over(Window.orderBy("run_date")) - F.col("added")
    runs = runs.select("run_date", before.alias("registry_before"))
    return seen.join(runs, "run_date").select("run_date", "marketing_source", "first_landed_at", "first_feed",
                                              "first_filename", "registry_before")


def brand_daily_clicks(silver: Silver) -> DataFrame:
    """Clicks per tracking brand and day from the current click deliveries."""
    c = silver.clicks.where(F.col("voluum_brand").isNotNull() & F.col("event_date").isNotNull())
    return c.groupBy("voluum_brand", "event_date").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.hour("event_time")).cast("int").alias("active_hours"))


def source_conversion_monthly(silver: Silver) -> DataFrame:
    """Visits, signups and signup rate per source and calendar month."""
    t = silver.tracked_traffic.where(F.col("marketing_source").isNotNull())
    g = t.groupBy("marketing_source", F.year("event_date").alias("year"),
                  F.month("event_date").alias("month")).agg(
        F.sum("visits").alias("visits"), F.sum("signups").alias("signups"))
    return g.select("marketing_source", F.col("year").cast("int"), F.col("month").cast("int"),
                    "visits", "signups",
                    F.when(F.col("visits") != 0, F.col("signups") / F.col("visits"))
                    .alias("conversion"))


def approx_distinct_operators_monthly(silver: Silver) -> DataFrame:
    """Rows and distinct operators per source and calendar month.

    Counted exactly in two grouped steps: first one row per (source, month,
    operator), partially aggregated before the shuffle, then a count per
    (source, month). The intermediate grows with distinct operators, not
    with rows. (A HyperLogLog++ sketch at 1% standard error still misses a
    5% bound on groups of a handful of operators.)
    """
    t = silver.traffic.where(F.col("marketing_source").isNotNull())
    keys = ["marketing_source", "year", "month"]
    per_op = (t.groupBy("marketing_source", F.year("event_date").alias("year"),
                        F.month("event_date").alias("month"), "operator")
              .agg(F.count(F.lit(1)).alias("n")))
    g = per_op.groupBy(*keys).agg(F.sum("n").alias("rows"),
                                  F.count("operator").alias("distinct_operators"))
    return g.select("marketing_source", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("rows").cast("long"), F.col("distinct_operators").cast("double"))


def approx_operator_heavy_hitters(silver: Silver, share: float = 0.01) -> DataFrame:
    """Operators receiving at least ``share`` of a month's tracked visits.

    Per-operator monthly visits are summed exactly (partial aggregation keeps
    the shuffle to one row per operator and month per task), which meets any
    error bound; the month total comes from the same grouped rows.
    """
    t = silver.traffic.where(F.col("event_date").isNotNull())
    per_op = t.groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"),
                       "operator").agg(F.sum("visits").alias("visits"))
    totals = per_op.groupBy("year", "month").agg(F.sum("visits").alias("n"))
    j = per_op.join(totals, ["year", "month"])
    return (j.where((F.col("n") > 0) & (F.col("visits") >= F.col("n") * share))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "operator", "visits"))



def brand_hourly_clicks(silver: Silver) -> DataFrame:
    """Clicks and rows per tracking brand and clock hour (``day`` is the hour's date)."""
    c = silver.clicks.where(F.col("voluum_brand").isNotNull() & F.col("event_time").isNotNull())
    g = c.groupBy("voluum_brand", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows"))
    return g.withColumn("hour", F.col("hour").cast("timestamp_ntz")).withColumn(
        "day", F.to_date("hour"))


# ---------------------------------------------------------------------------
# SQL statements of the monitoring queries, used to check the DataFrame plans
# on DuckDB over views named after the tables (delivered column names).

# Delivered column names of the feed tables, in table order.
RAW_COLUMNS = {
    "traffic_rows": ["filename", "landed_at", "date", "marketing_source", "operator", "country",
                     "countryCode", "rawEarnings", "visits", "signups"],
    "manual_rows": ["filename", "landed_at", "date", "marketing_source", "operator",
                    "raw_earnings", "visits", "signups"],
    "scraper_rows": ["filename", "landed_at", "date", "marketing_source", "operator", "country",
                     "total_earnings", "visits"],
    "click_rows": ["filename", "landed_at", "date", "voluum_brand", "clicks"],
    "deal_terms": ["marketing_source", "deal", "comments", "filename", "landed_at"],
    "brand_map": ["voluum_brand", "marketing_source", "filename", "landed_at"],
    "operator_map": ["variants", "std_operator", "country", "filename", "landed_at"],
}
_NON_TEXT = {"landed_at", "rawEarnings", "raw_earnings", "visits", "signups", "total_earnings",
             "clicks"}
FEED_OF_TABLE = {"traffic_rows": "routy", "manual_rows": "manual", "scraper_rows": "scrapers",
                 "click_rows": "voluum", "deal_terms": "deals", "brand_map": "voluum_mapper",
                 "operator_map": "central_mapping"}
EVENT_TABLES = ["traffic_rows", "manual_rows", "scraper_rows", "click_rows"]


def _blank_sql(c: str) -> str:
    if c in _NON_TEXT:
        return "0"
    return f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))"


NULL_COUNTS_BY_FEED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST({_blank_sql(c)} AS BIGINT) AS blanks FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols)

CURRENT_DELIVERIES_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT '{FEED_OF_TABLE[t]}' AS feed, filename, landed_at, count(*) AS n FROM {t} "
    f"GROUP BY filename, landed_at" for t in RAW_COLUMNS) + """)
SELECT feed, filename, md5(feed || filename) AS source_id, count(*) AS deliveries,
       max(landed_at) AS current_landed_at, arg_max(n, landed_at) AS current_rows,
       sum(n) - arg_max(n, landed_at) AS superseded_rows
FROM d GROUP BY feed, filename"""

DUPLICATE_LINES_REPORT_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{FEED_OF_TABLE[t]}' AS feed, filename, landed_at, count(*) AS n FROM {t} "
    f"GROUP BY {', '.join(RAW_COLUMNS[t])}" for t in EVENT_TABLES) + """)
SELECT feed, filename, landed_at, sum(n) AS lines, count(*) AS distinct_lines,
       sum(n) - count(*) AS repeated_lines
FROM l GROUP BY feed, filename, landed_at HAVING sum(n) > count(*)"""

_FILE_DATE = ("CASE WHEN regexp_matches(filename, '^\\d{4}-\\d{2}-\\d{2}') "
              "THEN CAST(try_strptime(substr(filename, 1, 10), '%Y-%m-%d') AS DATE) END")

DELIVERY_LATENESS_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{FEED_OF_TABLE[t]}' AS feed, filename, min(landed_at) AS first_landed_at, "
    f"count(DISTINCT landed_at) AS deliveries FROM {t} GROUP BY filename" for t in EVENT_TABLES) + f""")
SELECT feed, filename, file_date, first_landed_at,
       date_diff('microsecond', CAST(file_date + 1 AS TIMESTAMP), first_landed_at) / 3600000000.0
         AS lag_hours, deliveries
FROM (SELECT *, {_FILE_DATE} AS file_date FROM f) WHERE file_date IS NOT NULL"""

COUNTRY_CODE_MISMATCH_SQL = f"""
SELECT country, countryCode AS country_code, count(*) AS rows
FROM {cleaned.sql_current('traffic_rows')}
WHERE country IS NOT NULL AND countryCode IS NOT NULL AND country <> countryCode
GROUP BY country, countryCode"""

_MONEY = "CAST(sum(CAST({c} AS DECIMAL(18,4))) AS DOUBLE)"

DEAL_COVERAGE_GAPS_SQL = f"""WITH {STAR_SQL}
SELECT marketing_source, count(*) AS rows, {_MONEY.format(c='raw_earnings')} AS raw_earnings
FROM (SELECT * FROM clean_traffic UNION ALL SELECT * FROM clean_manual) t
WHERE marketing_source IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_deals d WHERE d.marketing_source = t.marketing_source)
GROUP BY marketing_source"""

BRAND_MAPPING_CONFLICTS_SQL = f"""WITH {STAR_SQL}
SELECT voluum_brand, list_sort(list(DISTINCT marketing_source)) AS sources,
       count(DISTINCT marketing_source) AS n_sources
FROM clean_brand_mapping WHERE voluum_brand IS NOT NULL AND marketing_source IS NOT NULL
GROUP BY voluum_brand HAVING count(DISTINCT marketing_source) >= 2"""

OPERATOR_VARIANT_CONFLICTS_SQL = f"""WITH {STAR_SQL}
SELECT variants, count(*) AS pairs,
       list_sort(list(DISTINCT operator) FILTER (WHERE operator IS NOT NULL)) AS operators,
       list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)) AS countries
FROM (SELECT DISTINCT variants, operator, country_code FROM clean_operator_mapping
      WHERE variants IS NOT NULL)
GROUP BY variants HAVING count(*) >= 2"""

FEED_DAILY_VOLUME_SQL = f"""WITH {STAR_SQL}
SELECT source, event_date, count(*) AS rows, sum(visits) AS visits, sum(signups) AS signups,
       {_MONEY.format(c='raw_earnings')} AS raw_earnings,
       {_MONEY.format(c='total_earnings')} AS total_earnings, sum(clicks) AS clicks
FROM (SELECT source, event_date, visits, signups, raw_earnings, total_earnings, 0.0 AS clicks
      FROM all_traffic
      UNION ALL SELECT source, event_date, 0.0, 0.0, 0.0, 0.0, clicks FROM clean_clicks)
WHERE event_date IS NOT NULL GROUP BY source, event_date"""

LATE_EVENT_ROWS_SQL = f"""WITH {STAR_SQL}
SELECT source, CAST(days_late AS INTEGER) AS days_late, count(*) AS rows
FROM (SELECT source, {_FILE_DATE} - event_date AS days_late
      FROM (SELECT source, filename, event_date FROM all_traffic
            UNION ALL SELECT source, filename, event_date FROM clean_clicks)
      WHERE event_date IS NOT NULL)
WHERE days_late IS NOT NULL AND days_late <> 0 GROUP BY source, days_late"""

SCRAPED_VS_TRACKED_RECONCILIATION_SQL = f"""WITH {STAR_SQL},
t AS (SELECT marketing_source, event_date, sum(CAST(raw_earnings AS DECIMAL(18,4))) AS v
      FROM (SELECT * FROM clean_traffic UNION ALL SELECT * FROM clean_manual)
      WHERE marketing_source IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT marketing_source, event_date, sum(CAST(total_earnings AS DECIMAL(18,4))) AS v
      FROM clean_scraped WHERE marketing_source IS NOT NULL AND event_date IS NOT NULL
      GROUP BY 1, 2)
SELECT coalesce(t.marketing_source, s.marketing_source) AS marketing_source,
       coalesce(t.event_date, s.event_date) AS event_date,
       CAST(coalesce(t.v, 0) AS DOUBLE) AS tracked_raw, CAST(coalesce(s.v, 0) AS DOUBLE) AS scraped_total,
       CAST(coalesce(s.v, 0) - coalesce(t.v, 0) AS DOUBLE) AS difference
FROM t FULL JOIN s ON t.marketing_source = s.marketing_source AND t.event_date = s.event_date"""

UNMAPPED_OPERATORS_SQL = f"""WITH {STAR_SQL}
SELECT source, operator, count(*) AS rows, {_MONEY.format(c='raw_earnings')} AS raw_earnings
FROM (SELECT * FROM clean_traffic UNION ALL SELECT * FROM clean_manual) t
WHERE NOT EXISTS (SELECT 1 FROM clean_operator_mapping m
                  WHERE m.variants = t.operator OR m.operator = t.operator)
GROUP BY source, operator"""

CLICK_MATCH_COVERAGE_SQL = f"""WITH {STAR_SQL}
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM clean_clicks c JOIN clean_brand_mapping b ON c.voluum_brand = b.voluum_brand
         WHERE b.marketing_source = t.marketing_source AND c.event_time = t.event_time))
         AS matched_rows
FROM clean_traffic t GROUP BY event_date"""

SOURCE_FIRST_SEEN_SQL = """
SELECT marketing_source, min(landed_at) AS first_landed_at,
       arg_min(feed, (landed_at, feed, filename)) AS first_feed,
       arg_min(filename, (landed_at, feed, filename)) AS first_filename
FROM (SELECT marketing_source, landed_at, 'routy' AS feed, filename FROM traffic_rows
      UNION ALL SELECT marketing_source, landed_at, 'manual', filename FROM manual_rows
      UNION ALL SELECT marketing_source, landed_at, 'scrapers', filename FROM scraper_rows)
WHERE marketing_source IS NOT NULL GROUP BY marketing_source"""

SOURCE_REGISTRY_UPDATES_SQL = f"""WITH seen AS ({SOURCE_FIRST_SEEN_SQL})
SELECT CAST(first_landed_at AS DATE) AS run_date, marketing_source, first_landed_at, first_feed, first_filename,
       (SELECT count(*) FROM seen e WHERE CAST(e.first_landed_at AS DATE) < CAST(s.first_landed_at AS DATE))
         AS registry_before
FROM seen s"""

BRAND_DAILY_CLICKS_SQL = f"""WITH {STAR_SQL}
SELECT voluum_brand, event_date, sum(clicks) AS clicks, count(*) AS rows,
       CAST(count(DISTINCT hour(event_time)) AS INTEGER) AS active_hours
FROM clean_clicks WHERE voluum_brand IS NOT NULL AND event_date IS NOT NULL
GROUP BY voluum_brand, event_date"""

SOURCE_CONVERSION_MONTHLY_SQL = f"""WITH {STAR_SQL}
SELECT marketing_source, CAST(year(event_date) AS INTEGER) AS year,
       CAST(month(event_date) AS INTEGER) AS month, sum(visits) AS visits,
       sum(signups) AS signups,
       CASE WHEN sum(visits) <> 0 THEN sum(signups) / sum(visits) END AS conversion
FROM (SELECT * FROM clean_traffic UNION ALL SELECT * FROM clean_manual)
WHERE marketing_source IS NOT NULL GROUP BY 1, 2, 3"""

APPROX_DISTINCT_OPERATORS_MONTHLY_SQL = f"""WITH {STAR_SQL}
SELECT marketing_source, CAST(year(event_date) AS INTEGER) AS year,
       CAST(month(event_date) AS INTEGER) AS month, count(*) AS rows,
       CAST(count(DISTINCT operator) AS DOUBLE) AS distinct_operators
FROM clean_traffic WHERE marketing_source IS NOT NULL GROUP BY 1, 2, 3"""

BRAND_HOURLY_CLICKS_SQL = f"""WITH {STAR_SQL}
SELECT voluum_brand, date_trunc('hour', event_time) AS hour, sum(clicks) AS clicks, count(*) AS rows,
       CAST(date_trunc('hour', event_time) AS DATE) AS day
FROM clean_clicks WHERE voluum_brand IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2"""

APPROX_OPERATOR_HEAVY_HITTERS_SQL = f"""WITH {STAR_SQL},
per_op AS (SELECT year(event_date) AS y, month(event_date) AS m, operator, sum(visits) AS visits
           FROM clean_traffic WHERE event_date IS NOT NULL GROUP BY 1, 2, 3),
tot AS (SELECT y, m, sum(visits) AS n FROM per_op GROUP BY 1, 2)
SELECT CAST(p.y AS INTEGER) AS year, CAST(p.m AS INTEGER) AS month, p.operator, p.visits
FROM per_op p JOIN tot t ON p.y = t.y AND p.m = t.m
WHERE t.n > 0 AND p.visits >= t.n * 0.01"""
