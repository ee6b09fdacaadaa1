"""Commission reports.

Tracked commission (traffic and manual feeds) is priced per fact row under
each deal of its marketing source. Pricing is linear in a row's raw earnings
and clicks, so the reports first sum the fact per (source id, report key) and
price the sums: the fact is reduced to one row per source and key before it
meets the deal dimension, and the result equals pricing every row (decimal
arithmetic is exact). ``event_commission`` keeps the per-row form. Fact rows
that differ in their clicks only are read as one event with their number and the
sum of their clicks, and sums count them all.

Scraped commission is day over day: per key and day, today's scraped total
minus the previous calendar day's raw earnings (0 when the key has no scraped
row that day). The look-back uses the days of the report calendar between the
first and last event date of the whole fact.

Floors apply at each report's own grain, so monthly totals cannot be rolled
up from daily ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commission_engine.functions.money import (FIXED_DEAL, MONEY, MONEY_SUM, as_double, floor_at_zero, money,
                                               row_commission)
from commission_engine.operators.previous_day import with_previous_day
from commission_engine.plans.star import STAR_SQL, Silver

SCRAPED_SOURCE = "scrapers"


# ---------------------------------------------------------------- tracked

def tracked_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("source") != SCRAPED_SOURCE)


def fact_rows() -> Column:
    """Fact rows that an event stands for: one per click count."""
    return F.col("fact_rows")


def sum_over_rows(amount: str) -> Column:
    """Sum of a money column over all fact rows of the events."""
    return F.sum(money(amount) * fact_rows()).cast(MONEY_SUM)


def tracked_totals(events: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Sums of tracked fact rows per marketing source and ``keys``, read from the fact's events.

    Rows without a source id have no dimension row and are left out.
    """
    return (tracked_rows(events).where(F.col("marketing_source_id").isNotNull())
            .groupBy("marketing_source_id", "marketing_source", *keys)
            .agg(F.sum(fact_rows()).alias("n_rows"),
                 F.sum(F.when(money("raw_earnings").isNotNull(), fact_rows()).otherwise(0)).alias("n_raw"),
                 sum_over_rows("raw_earnings").alias("sum_raw"),
                 F.sum("click_sum").cast(MONEY_SUM).alias("sum_clicks")))


def price_totals(totals: DataFrame, deal_lookup: DataFrame) -> DataFrame:
    """Commission of each total under each deal row of its source.

    The same three branches as a single row, applied to sums: raw earnings
    for ``FIXED 0`` (also when the source has no deal or a NULL deal type);
    raw + rows x add amount + clicks x multiplier for plus-clicks deals;
    otherwise raw + (rows with raw earnings) x add amount. ``deal_lookup`` is
    the small deal lookup keyed by source id (``Silver.deal_lookup``).
    """
    return totals.join(deal_lookup, "marketing_source_id", "left").withColumn("commission", total_commission())


def total_commission() -> Column:
    """Commission of a row that holds a total and the terms it is priced under, null if there are none."""
    zero = F.lit(0).cast(MONEY)
    add = money("add_amount")
    deal_type = F.coalesce(F.col("deal_type"), F.lit(FIXED_DEAL))
    return (F.when(deal_type == FIXED_DEAL, F.col("sum_raw"))
            .when(F.col("has_plus_clicks"),
                  F.coalesce("sum_raw", zero) + F.col("n_rows") * F.coalesce(add, zero)
                  + F.col("sum_clicks") * F.coalesce("clicks_multiplier", F.lit(0)))
            .otherwise(F.col("sum_raw") + F.col("n_raw") * add))


def event_commission(silver: Silver) -> DataFrame:
    """Commission of each tracked fact row under each deal row of its source.

    Fact rows are many more than events, so they are never shuffled: they meet the
    small deal lookup where they are, and carry their source's name along.
    """
    rows = tracked_rows(silver.numbered_fact("marketing_source")).where(F.col("marketing_source_id").isNotNull())
    j = rows.join(F.broadcast(silver.deal_lookup), "marketing_source_id", "left").withColumn(
        "deal_type", F.coalesce("deal_type", F.lit(FIXED_DEAL)))
    c = row_commission(F.col("raw_earnings"), F.col("clicks"), F.col("deal_type"),
                       F.col("add_amount"), F.col("has_plus_clicks"), F.col("clicks_multiplier"))
    return j.select("traffic_event_id", "marketing_source", "deal_type",
                    as_double(c).alias("commission"))


def in_calendar(silver: Silver, date_col: str = "event_date") -> Column:
    return F.col(date_col).between(F.lit(silver.calendar_start), F.lit(silver.calendar_end))


def tracked_source_daily(silver: Silver) -> DataFrame:
    """Tracked commission per marketing source and day, floored at zero."""
    priced = price_totals(tracked_totals(silver.fact_events, ["event_date"]), silver.deal_lookup)
    daily = priced.groupBy("marketing_source", "event_date").agg(
        F.sum("commission").alias("total"))
    return daily.select("marketing_source", F.col("event_date").alias("date"),
                        as_double(floor_at_zero(F.col("total"))).alias("total_commission"))


def tracked_source_daily_by_country(silver: Silver) -> DataFrame:
    """Tracked commission per marketing source, country code and day, floored at zero.

    The flagship report split for regional invoicing. The fact is summed per
    (source, country id, day) and priced before the country dimension names
    the codes, so the join sees aggregated rows only. Rows without a country
    stay in a NULL country. The floor applies per country, so the rows of a
    source and day need not add up to the flagship's floored total.
    """
    keys = ["country_id", "event_date"]
    priced = price_totals(tracked_totals(silver.fact_events, keys), silver.deal_lookup)
    daily = priced.groupBy("marketing_source", *keys).agg(F.sum("commission").alias("total"))
    named = daily.join(silver.countries, "country_id", "left")
    return named.select("marketing_source", "country_code", F.col("event_date").alias("date"),
                        as_double(floor_at_zero(F.col("total"))).alias("total_commission"))


def _operator_names(silver: Silver, once: bool) -> DataFrame:
    ops = silver.operator_rows
    return ops.distinct() if once else ops


def _tracked_by_operator(silver: Silver, keys: dict[str, Column]) -> DataFrame:
    """Tracked commission per operator id and ``keys``, calendar days only."""
    events = (silver.fact_events.where(F.col("operator_id").isNotNull() & in_calendar(silver))
              .withColumns(keys))
    priced = price_totals(tracked_totals(events, ["operator_id", *keys]), silver.deal_lookup)
    return priced.groupBy("operator_id", *keys).agg(F.sum("commission").alias("total"))


def tracked_operator_monthly(silver: Silver, once: bool = False) -> DataFrame:
    """Tracked commission per operator and month number (years merged).

    With ``once`` false an operator with k dimension rows counts k times.
    """
    per_id = _tracked_by_operator(silver, {"month": F.month("event_date")})
    joined = per_id.join(_operator_names(silver, once), "operator_id")
    monthly = joined.groupBy("operator", "month").agg(F.sum("total").alias("total"))
    return monthly.select("operator", F.col("month").cast("int").alias("month"),
                          as_double(floor_at_zero(F.col("total"))).alias("total_commission"))


def tracked_operator_monthly_by_year(silver: Silver) -> DataFrame:
    """Tracked commission per operator, year and month; each operator once."""
    per_id = _tracked_by_operator(silver, {"year": F.year("event_date"),
                                           "month": F.month("event_date")})
    joined = per_id.join(_operator_names(silver, True), "operator_id")
    monthly = joined.groupBy("operator", "year", "month").agg(F.sum("total").alias("total"))
    return monthly.select("operator", F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"),
                          as_double(floor_at_zero(F.col("total"))).alias("total_commission"))


# ---------------------------------------------------------------- scraped

def scraped_daily_detail(silver: Silver, key: str) -> DataFrame:
    """Scraped totals ``t`` and raw earnings ``r`` per ``key`` id and day, with
    the previous calendar day's values (``has_prev``, ``prev_t``, ``prev_r``).

    Days are report-calendar days between the first and last event date of
    the whole fact; the previous day counts only inside that range.
    """
    span = silver.fact_date_span()
    first_day, last_day = span.getField("first_day"), span.getField("last_day")
    names = ["marketing_source"] if key == "marketing_source_id" else []
    daily = (silver.fact_events
             .where((F.col("source") == SCRAPED_SOURCE) & F.col(key).isNotNull()
                    & in_calendar(silver)
                    & F.col("event_date").between(first_day, last_day))
             .groupBy(key, *names, "event_date")
             .agg(sum_over_rows("total_earnings").alias("t"), sum_over_rows("raw_earnings").alias("r")))
    return with_previous_day(daily, key, "event_date", ["t", "r"])


def scraped_daily(silver: Silver, key: str, true_delta: bool = False) -> DataFrame:
    """Day-over-day scraped commission per ``key`` id and day (decimal).

    Commission is 0 when the id has no scraped rows on the previous day, else
    today's total minus the previous day's raw earnings (``true_delta``: minus
    the previous day's total).
    """
    baseline = "prev_t" if true_delta else "prev_r"
    commission = F.when(F.col("has_prev"), F.col("t") - F.col(baseline)).otherwise(
        F.lit(0).cast(MONEY))
    names = ["marketing_source"] if key == "marketing_source_id" else []
    return scraped_daily_detail(silver, key).select(key, *names, "event_date",
                                                    commission.alias("commission"))


def scraped_source_daily(silver: Silver, true_delta: bool = False) -> DataFrame:
    """Scraped commission per marketing source and day; one row per deal row."""
    daily = scraped_daily(silver, "marketing_source_id", true_delta)
    dims = silver.deal_lookup.select("marketing_source_id")
    return daily.join(dims, "marketing_source_id", "left").select(
        F.col("event_date").alias("date"), "marketing_source",
        as_double(F.col("commission")).alias("total_commission"))


def scraped_operator_monthly(silver: Silver, true_delta: bool = False,
                             once: bool = False) -> DataFrame:
    """Scraped commission per operator and month number (years merged)."""
    daily = scraped_daily(silver, "operator_id", true_delta)
    per_id = daily.groupBy("operator_id", F.month("event_date").alias("month")).agg(
        F.sum("commission").alias("total"))
    joined = per_id.join(_operator_names(silver, once), "operator_id")
    monthly = joined.groupBy("month", "operator").agg(F.sum("total").alias("total"))
    return monthly.select(F.col("month").cast("int").alias("month"), "operator",
                          as_double(F.col("total")).alias("total_commission"))


# ---------------------------------------------------------------- combined

def _sum_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        as_double(F.sum(money("total_commission"))).alias("total_commission"))


def combined_source_daily(silver: Silver) -> DataFrame:
    """Tracked and scraped daily rows put together, identical rows once, summed."""
    cols = ["marketing_source", "date", "total_commission"]
    rows = (tracked_source_daily(silver).select(*cols)
            .unionByName(scraped_source_daily(silver).select(*cols)).distinct())
    return _sum_rows(rows, ["marketing_source", "date"])


def combined_operator_monthly(silver: Silver) -> DataFrame:
    cols = ["operator", "month", "total_commission"]
    rows = (tracked_operator_monthly(silver).select(*cols)
            .unionByName(scraped_operator_monthly(silver).select(*cols)).distinct())
    return _sum_rows(rows, ["operator", "month"])


def scraped_source_daily_true_delta(silver: Silver) -> DataFrame:
    return scraped_source_daily(silver, true_delta=True)


def combined_source_daily_corrected(silver: Silver) -> DataFrame:
    """True scraped differences, every row kept (no collapsing of equal totals)."""
    cols = ["marketing_source", "date", "total_commission"]
    rows = (tracked_source_daily(silver).select(*cols)
            .unionByName(scraped_source_daily(silver, true_delta=True).select(*cols)))
    return _sum_rows(rows, ["marketing_source", "date"])


def combined_operator_monthly_corrected(silver: Silver) -> DataFrame:
    """Operators counted once, true scraped differences, every row kept."""
    cols = ["operator", "month", "total_commission"]
    rows = (tracked_operator_monthly(silver, once=True).select(*cols)
            .unionByName(scraped_operator_monthly(silver, true_delta=True, once=True)
                         .select(*cols)))
    return _sum_rows(rows, ["operator", "month"])


# ---------------------------------------------------------------------------
# SQL statements of the reports, written the plain way (per-row pricing,
# previous day by self-join), used to check the DataFrame plans on DuckDB.

REPORT_SQL = STAR_SQL + """,
ec AS (
  SELECT f.traffic_event_id, f.event_date, f.operator_id, f.country_id, d.marketing_source,
         d.deal_type,
         CASE WHEN d.deal_type = 'FIXED 0' THEN CAST(f.raw_earnings AS DECIMAL(18,4))
              WHEN d.has_plus_clicks THEN coalesce(CAST(f.raw_earnings AS DECIMAL(18,4)), 0)
                   + coalesce(CAST(d.add_amount AS DECIMAL(18,4)), 0)
                   + coalesce(CAST(f.clicks AS DECIMAL(18,4)), 0) * coalesce(d.clicks_multiplier, 0)
              ELSE CAST(f.raw_earnings AS DECIMAL(18,4)) + CAST(d.add_amount AS DECIMAL(18,4))
         END AS c
  FROM fact f JOIN dim_marketing_source d ON f.marketing_source_id = d.marketing_source_id
  WHERE f.source <> 'scrapers'),
g1 AS (
  SELECT marketing_source, event_date AS date,
         CAST(CASE WHEN sum(c) < 0 THEN 0 ELSE sum(c) END AS DOUBLE) AS total_commission
  FROM ec GROUP BY marketing_source, event_date),
g2 AS (
  SELECT o.operator, CAST(month(ec.event_date) AS INTEGER) AS month,
         CAST(CASE WHEN sum(ec.c) < 0 THEN 0 ELSE sum(ec.c) END AS DOUBLE) AS total_commission
  FROM ec JOIN dim_operator o ON ec.operator_id = o.operator_id
  JOIN dim_calendar cal ON ec.event_date = cal.calendar_date
  GROUP BY o.operator, month(ec.event_date)),
g2_once AS (
  SELECT o.operator, CAST(month(ec.event_date) AS INTEGER) AS month,
         CAST(CASE WHEN sum(ec.c) < 0 THEN 0 ELSE sum(ec.c) END AS DOUBLE) AS total_commission
  FROM ec JOIN (SELECT DISTINCT operator_id, operator FROM dim_operator) o
    ON ec.operator_id = o.operator_id
  JOIN dim_calendar cal ON ec.event_date = cal.calendar_date
  GROUP BY o.operator, month(ec.event_date)),
days AS (
  SELECT calendar_date FROM dim_calendar
  WHERE calendar_date BETWEEN (SELECT min(event_date) FROM fact)
                          AND (SELECT max(event_date) FROM fact)),
sd_src AS (
  SELECT marketing_source_id AS id, event_date AS d,
         sum(CAST(total_earnings AS DECIMAL(18,4))) AS t, sum(CAST(raw_earnings AS DECIMAL(18,4))) AS r
  FROM fact JOIN days ON event_date = calendar_date
  WHERE source = 'scrapers' AND marketing_source_id IS NOT NULL GROUP BY 1, 2),
sd_op AS (
  SELECT operator_id AS id, event_date AS d,
         sum(CAST(total_earnings AS DECIMAL(18,4))) AS t, sum(CAST(raw_earnings AS DECIMAL(18,4))) AS r
  FROM fact JOIN days ON event_date = calendar_date
  WHERE source = 'scrapers' AND operator_id IS NOT NULL GROUP BY 1, 2),
sc_src AS (
  SELECT a.id, a.d, CASE WHEN b.id IS NULL THEN 0 ELSE a.t - b.r END AS c,
         CASE WHEN b.id IS NULL THEN 0 ELSE a.t - b.t END AS c_true
  FROM sd_src a LEFT JOIN sd_src b ON a.id = b.id AND b.d = a.d - 1),
sc_op AS (
  SELECT a.id, a.d, CASE WHEN b.id IS NULL THEN 0 ELSE a.t - b.r END AS c,
         CASE WHEN b.id IS NULL THEN 0 ELSE a.t - b.t END AS c_true
  FROM sd_op a LEFT JOIN sd_op b ON a.id = b.id AND b.d = a.d - 1),
g3 AS (
  SELECT sc.d AS date, m.marketing_source, CAST(sc.c AS DOUBLE) AS total_commission
  FROM sc_src sc JOIN dim_marketing_source m ON sc.id = m.marketing_source_id),
g3_true AS (
  SELECT sc.d AS date, m.marketing_source, CAST(sc.c_true AS DOUBLE) AS total_commission
  FROM sc_src sc JOIN dim_marketing_source m ON sc.id = m.marketing_source_id),
g4 AS (
  SELECT CAST(month(sc.d) AS INTEGER) AS month, o.operator, CAST(sum(sc.c) AS DOUBLE) AS total_commission
  FROM sc_op sc JOIN dim_operator o ON sc.id = o.operator_id GROUP BY 1, 2),
g4_true_once AS (
  SELECT CAST(month(sc.d) AS INTEGER) AS month, o.operator,
         CAST(sum(sc.c_true) AS DOUBLE) AS total_commission
  FROM sc_op sc JOIN (SELECT DISTINCT operator_id, operator FROM dim_operator) o
    ON sc.id = o.operator_id GROUP BY 1, 2)"""

EVENT_COMMISSION_SQL = f"""WITH {REPORT_SQL}
SELECT traffic_event_id, marketing_source, deal_type, CAST(c AS DOUBLE) AS commission FROM ec"""
TRACKED_SOURCE_DAILY_SQL = f"WITH {REPORT_SQL} SELECT * FROM g1"
TRACKED_SOURCE_DAILY_BY_COUNTRY_SQL = f"""WITH {REPORT_SQL}
SELECT ec.marketing_source, c.country_code, ec.event_date AS date,
       CAST(CASE WHEN sum(ec.c) < 0 THEN 0 ELSE sum(ec.c) END AS DOUBLE) AS total_commission
FROM ec LEFT JOIN dim_country c ON ec.country_id = c.country_id
GROUP BY ec.marketing_source, c.country_code, ec.event_date"""
TRACKED_OPERATOR_MONTHLY_SQL = f"WITH {REPORT_SQL} SELECT * FROM g2"
SCRAPED_SOURCE_DAILY_SQL = f"WITH {REPORT_SQL} SELECT * FROM g3"
SCRAPED_OPERATOR_MONTHLY_SQL = f"WITH {REPORT_SQL} SELECT * FROM g4"
SCRAPED_SOURCE_DAILY_TRUE_DELTA_SQL = f"WITH {REPORT_SQL} SELECT * FROM g3_true"
COMBINED_SOURCE_DAILY_SQL = f"""WITH {REPORT_SQL}
SELECT marketing_source, date, CAST(sum(CAST(total_commission AS DECIMAL(18,4))) AS DOUBLE) AS total_commission
FROM (SELECT marketing_source, date, total_commission FROM g1
      UNION SELECT marketing_source, date, total_commission FROM g3)
GROUP BY marketing_source, date"""
COMBINED_OPERATOR_MONTHLY_SQL = f"""WITH {REPORT_SQL}
SELECT operator, month, CAST(sum(CAST(total_commission AS DECIMAL(18,4))) AS DOUBLE) AS total_commission
FROM (SELECT operator, month, total_commission FROM g2
      UNION SELECT operator, month, total_commission FROM g4)
GROUP BY operator, month"""
COMBINED_SOURCE_DAILY_CORRECTED_SQL = f"""WITH {REPORT_SQL}
SELECT marketing_source, date, CAST(sum(CAST(total_commission AS DECIMAL(18,4))) AS DOUBLE) AS total_commission
FROM (SELECT marketing_source, date, total_commission FROM g1
      UNION ALL SELECT marketing_source, date, total_commission FROM g3_true)
GROUP BY marketing_source, date"""
COMBINED_OPERATOR_MONTHLY_CORRECTED_SQL = f"""WITH {REPORT_SQL}
SELECT operator, month, CAST(sum(CAST(total_commission AS DECIMAL(18,4))) AS DOUBLE) AS total_commission
FROM (SELECT operator, month, total_commission FROM g2_once
      UNION ALL SELECT operator, month, total_commission FROM g4_true_once)
GROUP BY operator, month"""
BY_YEAR_SELECT = """
SELECT o.operator, CAST(year(ec.event_date) AS INTEGER) AS year,
       CAST(month(ec.event_date) AS INTEGER) AS month,
       CAST(CASE WHEN sum(ec.c) < 0 THEN 0 ELSE sum(ec.c) END AS DOUBLE) AS total_commission
FROM ec JOIN (SELECT DISTINCT operator_id, operator FROM dim_operator) o
  ON ec.operator_id = o.operator_id
JOIN dim_calendar cal ON ec.event_date = cal.calendar_date
GROUP BY 1, 2, 3"""
TRACKED_OPERATOR_MONTHLY_BY_YEAR_SQL = f"WITH {REPORT_SQL} {BY_YEAR_SELECT}"


# Published order of each report (ascending); combined reports are unordered.
REPORT_ORDER = {
    "tracked_source_daily": ["marketing_source", "date"],
    "scraped_source_daily": ["marketing_source", "date"],
    "tracked_operator_monthly": ["operator", "month"],
    "scraped_operator_monthly": ["month", "operator"],
}


def order_report(df: DataFrame, name: str) -> DataFrame:
    """Sort a report for publishing (a range-partitioned sort, not one task)."""
    keys = REPORT_ORDER.get(name)
    return df.orderBy(*keys) if keys else df
