"""Cleaned tables: one per feed, from the current deliveries.

Each function takes a feed's delivered-lines table (snake-case columns) and
returns the cleaned rows. Only current rows count (the latest delivery of each
file name, repeated lines kept). Event feeds get an event time parsed from
text, falling back to midnight of the date the file name starts with, plus
lineage columns: ``source`` (feed name), ``filename``,
``ingestion_timestamp`` (arrival time) and ``source_id`` (delivery id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.feeds import MANUAL, ROUTY, SCRAPERS, VOLUUM
from commission_engine.functions.dates import event_time_of_lines, parse_event_time
from commission_engine.functions.deals import deal_add_amount, deal_click_rate, deal_has_clicks
from commission_engine.functions.keys import delivery_id, row_fingerprint
from commission_engine.operators.alias_join import match_alias
from commission_engine.operators.deliveries import current_rows

TRAFFIC_COLUMNS = ["event_time", "event_date", "marketing_source", "operator", "country_code",
                   "raw_earnings", "total_earnings", "visits", "signups", "source", "filename",
                   "ingestion_timestamp", "source_id"]
CLICK_COLUMNS = ["event_time", "event_date", "voluum_brand", "clicks", "source", "filename",
                 "ingestion_timestamp", "source_id"]


def _zero_null(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def _event_time(df: DataFrame) -> DataFrame:
    return (df.withColumn("event_time", event_time_of_lines())
            .withColumn("event_date", F.to_date("event_time")))


def _lineage(feed: str) -> list:
    return [F.lit(feed).alias("source"), F.col("filename"),
            F.col("landed_at").alias("ingestion_timestamp"),
            delivery_id(feed, F.col("filename")).alias("source_id")]


def clean_traffic(traffic: DataFrame, current: bool = True) -> DataFrame:
    """Tracked traffic: country code falls back to country; rows without an
    event time, country code or operator are dropped; measures NULL -> 0."""
    rows = current_rows(traffic) if current else traffic
    return (_event_time(rows)
            .select("event_time", "event_date", "marketing_source", "operator",
                    F.coalesce("country_code", "country").alias("country_code"),
                    _zero_null("raw_earnings").alias("raw_earnings"),
                    F.lit(0.0).alias("total_earnings"),
                    _zero_null("visits").alias("visits"),
                    _zero_null("signups").alias("signups"),
                    *_lineage(ROUTY.name))
            .where(F.col("event_time").isNotNull() & F.col("country_code").isNotNull()
                   & F.col("operator").isNotNull()))


def clean_operator_mapping(operator_map: DataFrame) -> DataFrame:
    """Operator mapping: the literal ``LOL`` in canonical names becomes a space."""
    return (current_rows(operator_map)
            .select("variants",
                    F.replace(F.col("std_operator"), F.lit("LOL"), F.lit(" ")).alias("operator"),
                    F.col("country").alias("country_code"), "filename",
                    F.col("landed_at").alias("ingestion_timestamp")))


def clean_manual(manual: DataFrame, operator_mapping: DataFrame, current: bool = True) -> DataFrame:
    """Manual traffic: the country comes from every mapping row whose variant or
    canonical name equals the operator (one output row per match, NULL country
    when none)."""
    rows = current_rows(manual) if current else manual
    rows = _event_time(rows).where(F.col("event_time").isNotNull() & F.col("operator").isNotNull())
    matched = match_alias(rows, "operator", operator_mapping, ("variants", "operator"),
                          keep=["country_code"], how="left")
    return matched.select("event_time", "event_date", "marketing_source", "operator",
                          "country_code",
                          _zero_null("raw_earnings").alias("raw_earnings"),
                          F.lit(0.0).alias("total_earnings"),
                          _zero_null("visits").alias("visits"),
                          _zero_null("signups").alias("signups"),
                          *_lineage(MANUAL.name))


def clean_scraped(scrapers: DataFrame, current: bool = True) -> DataFrame:
    """Scraped back-office totals in the common traffic layout; no row dropped."""
    rows = current_rows(scrapers) if current else scrapers
    return _event_time(rows).select(
        "event_time", "event_date", "marketing_source", "operator",
        F.col("country").alias("country_code"),
        F.lit(0.0).alias("raw_earnings"),
        _zero_null("total_earnings").alias("total_earnings"),
        _zero_null("visits").alias("visits"),
        F.lit(0.0).alias("signups"),
        *_lineage(SCRAPERS.name))


def clean_clicks(clicks: DataFrame, current: bool = True) -> DataFrame:
    """Hourly clicks per tracking brand; NULL clicks are 0; no row dropped."""
    rows = current_rows(clicks) if current else clicks
    return _event_time(rows).select(
        "event_time", "event_date", "voluum_brand", _zero_null("clicks").alias("clicks"),
        *_lineage(VOLUUM.name))


def deal_terms_of(comments: str = "comments") -> list:
    c = F.col(comments)
    return [deal_add_amount(c).alias("add_amount"), deal_has_clicks(c).alias("has_plus_clicks"),
            deal_click_rate(c).alias("clicks_multiplier")]


def clean_deals(deals: DataFrame, current: bool = True) -> DataFrame:
    """Deals as typed terms; a source with two deals keeps two rows."""
    rows = current_rows(deals) if current else deals
    return rows.select("marketing_source", F.col("deal").alias("deal_type"),
                       F.col("comments").alias("commision_formula"),
                       *deal_terms_of("comments"), "filename",
                       F.col("landed_at").alias("ingestion_timestamp"))


def clean_brand_mapping(brand_map: DataFrame) -> DataFrame:
    """Tracking brand to marketing source, as delivered."""
    return current_rows(brand_map).select("voluum_brand", "marketing_source", "filename",
                                          F.col("landed_at").alias("ingestion_timestamp"))


def deal_comment_terms(deals: DataFrame) -> DataFrame:
    """Every distinct deal comment (all deliveries) with its parsed terms."""
    return deals.select("comments").distinct().select("comments", *deal_terms_of("comments"))


# ---------------------------------------------------------------------------
# SQL statements of the same tables, written the plain way (OR join, whole
# tables), used to check the DataFrame plans. They run on DuckDB over views
# named after the feed tables, with the delivered column names.

def sql_parse_time(text: str) -> str:
    """SQL event time from text alone: first fitting layout, else NULL."""
    return sql_event_time(text, None)


def sql_event_time(text: str, filename: str | None) -> str:
    """SQL event time: first fitting layout, else the file-name date."""
    layouts = [
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", "%Y/%m/%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
    ]
    cases = [f"CASE WHEN regexp_full_match({text}, '{rx}') THEN try_strptime({text}, '{fmt}') END"
             for rx, fmt in layouts]
    if filename is None:
        return "coalesce(" + ", ".join(cases) + ")"
    file_day = (f"CASE WHEN regexp_matches({filename}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') "
                f"THEN try_strptime(substr({filename}, 1, 10), '%Y-%m-%d') END")
    return "coalesce(" + ", ".join(cases + [file_day]) + ")"


def sql_current(table: str) -> str:
    """Rows of the latest delivery of each file name."""
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT filename AS f_, max(landed_at) AS l_ "
            f"FROM {table} GROUP BY filename) m ON t.filename = m.f_ AND t.landed_at = m.l_)")


def sql_first(table: str) -> str:
    """Rows of the earliest delivery of each file name."""
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT filename AS f_, min(landed_at) AS l_ "
            f"FROM {table} GROUP BY filename) m ON t.filename = m.f_ AND t.landed_at = m.l_)")


def sql_previous(table: str) -> str:
    """Rows of the delivery before the latest (the only one if delivered once)."""
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT filename AS f_, "
            f"coalesce(max(landed_at) FILTER (WHERE landed_at < (SELECT max(landed_at) FROM {table} x "
            f"WHERE x.filename = y.filename)), max(landed_at)) AS l_ FROM {table} y GROUP BY filename) m "
            f"ON t.filename = m.f_ AND t.landed_at = m.l_)")


EVENT_TABLES = ["traffic_rows", "manual_rows", "scraper_rows", "click_rows"]


def sql_with_deliveries(sql: str, tables: list[str], choose) -> str:
    """The same statement reading ``tables`` through another delivery choice."""
    for t in tables:
        sql = sql.replace(sql_current(t), choose(t))
    return sql


ET = sql_event_time("date", "filename")

CLEANED_SQL = f"""
clean_traffic AS (
  SELECT event_time, CAST(event_time AS DATE) AS event_date, marketing_source, operator,
         coalesce(countryCode, country) AS country_code, coalesce(rawEarnings, 0) AS raw_earnings,
         0.0 AS total_earnings, coalesce(visits, 0) AS visits, coalesce(signups, 0) AS signups,
         'routy' AS source, filename, landed_at AS ingestion_timestamp,
         md5('routy' || filename) AS source_id
  FROM (SELECT *, {ET} AS event_time FROM {sql_current('traffic_rows')})
  WHERE event_time IS NOT NULL AND coalesce(countryCode, country) IS NOT NULL
    AND operator IS NOT NULL),
clean_operator_mapping AS (
  SELECT variants, replace(std_operator, 'LOL', ' ') AS operator, country AS country_code,
         filename, landed_at AS ingestion_timestamp
  FROM {sql_current('operator_map')}),
clean_manual AS (
  SELECT m.event_time, CAST(m.event_time AS DATE) AS event_date, m.marketing_source, m.operator,
         om.country_code, coalesce(m.raw_earnings, 0) AS raw_earnings, 0.0 AS total_earnings,
         coalesce(m.visits, 0) AS visits, coalesce(m.signups, 0) AS signups,
         'manual' AS source, m.filename, m.landed_at AS ingestion_timestamp,
         md5('manual' || m.filename) AS source_id
  FROM (SELECT *, {ET} AS event_time FROM {sql_current('manual_rows')}) m
  LEFT JOIN clean_operator_mapping om ON m.operator = om.variants OR m.operator = om.operator
  WHERE m.event_time IS NOT NULL AND m.operator IS NOT NULL),
clean_scraped AS (
  SELECT event_time, CAST(event_time AS DATE) AS event_date, marketing_source, operator,
         country AS country_code, 0.0 AS raw_earnings, coalesce(total_earnings, 0) AS total_earnings,
         coalesce(visits, 0) AS visits, 0.0 AS signups, 'scrapers' AS source, filename,
         landed_at AS ingestion_timestamp, md5('scrapers' || filename) AS source_id
  FROM (SELECT *, {ET} AS event_time FROM {sql_current('scraper_rows')})),
clean_clicks AS (
  SELECT event_time, CAST(event_time AS DATE) AS event_date, voluum_brand,
         coalesce(clicks, 0) AS clicks, 'voluum' AS source, filename,
         landed_at AS ingestion_timestamp, md5('voluum' || filename) AS source_id
  FROM (SELECT *, {ET} AS event_time FROM {sql_current('click_rows')})),
clean_deals AS (
  SELECT marketing_source, deal AS deal_type, comments AS commision_formula,
         coalesce(TRY_CAST(nullif(regexp_extract(comments, '\\+ *(\\d+)', 1), '') AS INTEGER), 0)
           AS add_amount,
         regexp_matches(comments, '\\+ *clicks') AS has_plus_clicks,
         coalesce(TRY_CAST(nullif(regexp_extract(comments, 'clicks\\*(\\d+)', 1), '') AS INTEGER), 0)
           AS clicks_multiplier,
         filename, landed_at AS ingestion_timestamp
  FROM {sql_current('deal_terms')}),
clean_brand_mapping AS (
  SELECT voluum_brand, marketing_source, filename, landed_at AS ingestion_timestamp
  FROM {sql_current('brand_map')})"""

CLEAN_TRAFFIC_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_traffic"
CLEAN_MANUAL_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_manual"
CLEAN_SCRAPED_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_scraped"
CLEAN_CLICKS_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_clicks"
CLEAN_DEALS_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_deals"
CLEAN_OPERATOR_MAPPING_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_operator_mapping"
CLEAN_BRAND_MAPPING_SQL = f"WITH {CLEANED_SQL} SELECT * FROM clean_brand_mapping"
DEAL_COMMENT_TERMS_SQL = r"""
SELECT comments,
       coalesce(TRY_CAST(nullif(regexp_extract(comments, '\+ *(\d+)', 1), '') AS INTEGER), 0) AS add_amount,
       regexp_matches(comments, '\+ *clicks') AS has_plus_clicks,
       coalesce(TRY_CAST(nullif(regexp_extract(comments, 'clicks\*(\d+)', 1), '') AS INTEGER), 0) AS clicks_multiplier
FROM (SELECT DISTINCT comments FROM deal_terms)"""


def parse_event_dates(feeds) -> DataFrame:
    """Distinct event-time texts of all event feeds (every delivery), parsed."""
    texts = (feeds.traffic.select("date").unionAll(feeds.manual.select("date"))
             .unionAll(feeds.scrapers.select("date")).unionAll(feeds.clicks.select("date")))
    return (texts.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("parsed", parse_event_time(F.col("date_text"))))


# Traffic line columns in file order, as the row fingerprint reads them.
FINGERPRINT_COLUMNS = ["date", "marketing_source", "operator", "country", "country_code",
                       "raw_earnings", "visits", "signups"]


def row_fingerprints(traffic: DataFrame) -> DataFrame:
    """Content fingerprint of every traffic line and how many lines share it
    within one delivery."""
    fp = row_fingerprint(*[F.col(c) for c in FINGERPRINT_COLUMNS])
    return (traffic.select("filename", "landed_at", fp.alias("event_id"))
            .groupBy("filename", "landed_at", "event_id").agg(F.count(F.lit(1)).alias("lines")))

PARSE_EVENT_DATES_SQL = f"""
SELECT date AS date_text, count(*) AS rows, {sql_parse_time('date')} AS parsed
FROM (SELECT date FROM traffic_rows UNION ALL SELECT date FROM manual_rows
      UNION ALL SELECT date FROM scraper_rows UNION ALL SELECT date FROM click_rows)
GROUP BY date"""
