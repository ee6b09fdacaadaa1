"""Analytics over the commission reports: rankings, trends, profiles, outliers.

All inputs are report rows (one per source and day, or per operator and
month), so windows here are partitioned by source or operator over at most
one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.functions.dates import FILE_DATE_PATTERN
from commission_engine.functions.calendar import day_of_week
from commission_engine.functions.money import MONEY, as_double, money
from commission_engine.plans import reports
from commission_engine.plans.star import Silver


def _day_number(c: str = "date"):
    """Days since 1970-01-01, for range windows over calendar days."""
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def top_sources_monthly(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the highest commission in each calendar month."""
    monthly = daily.groupBy("marketing_source", F.year("date").alias("year"),
                            F.month("date").alias("month")).agg(
        F.sum(money("total_commission")).alias("commission"))
    w = Window.partitionBy("year", "month").orderBy(F.col("commission").desc(),
                                                    F.col("marketing_source").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("month").cast("int"),
                         F.col("rank").cast("int"), "marketing_source",
                         as_double(F.col("commission")).alias("commission"))


def rolling_7day_commission(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days of commission per source."""
    w = (Window.partitionBy("marketing_source").orderBy(_day_number())
         .rangeBetween(-6, 0))
    return daily.select("marketing_source", "date", "total_commission",
                        as_double(F.sum(money("total_commission")).over(w)).alias("rolling_7d"))


def cumulative_source_commission(daily: DataFrame) -> DataFrame:
    """Running total of commission per source over its dates."""
    w = (Window.partitionBy("marketing_source").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("marketing_source", "date",
                        as_double(F.sum(money("total_commission")).over(w)).alias("cumulative"))


def month_over_month_operator(by_year: DataFrame) -> DataFrame:
    """Monthly operator commission with the change from the previous month."""
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = by_year.withColumn("_m", idx)
    prev = by_year.select(F.col("operator").alias("_op"), (idx + 1).alias("_pm"),
                          F.col("total_commission").alias("previous"))
    j = cur.join(prev, (F.col("operator").eqNullSafe(F.col("_op"))) & (F.col("_m") == F.col("_pm")),
                 "left")
    change = as_double(money("total_commission") - money("previous"))
    return j.select("operator", "year", "month", "total_commission", "previous",
                    change.alias("change"))


def _median(sorted_values):
    n = F.size(sorted_values)
    lo = F.element_at(sorted_values, ((n + 1) / 2).cast("int"))
    hi = F.element_at(sorted_values, (n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def _with_sorted(df: DataFrame, values, name: str) -> DataFrame:
    """Add the list ``values`` in ascending order.

    As the only entry of an exploded list it is sorted once per row. A plain column would
    be sorted again wherever it is used, for every element of the other list too.
    """
    return df.select("*", F.explode(F.array(F.sort_array(values))).alias(name))


def commission_outlier_days(daily: DataFrame, days: int = 28, min_days: int = 14,
                            threshold: float = 5.0) -> DataFrame:
    """Source-days far from the median of the source's previous four weeks.

    The baseline is the source's daily commission over the ``days`` calendar
    days before the day; a day is judged with at least ``min_days`` baseline
    values and flagged when it is more than ``threshold`` median absolute
    deviations from the baseline median. The baseline list is bounded by
    ``days`` values.
    """
    w = Window.partitionBy("marketing_source").orderBy(_day_number()).rangeBetween(-days, -1)
    listed = daily.withColumn("_b", F.collect_list("total_commission").over(w)).where(F.size("_b") >= min_days)
    base = _with_sorted(listed, F.col("_b"), "_sorted").withColumn("baseline_median", _median(F.col("_sorted")))
    deviations = F.transform("_sorted", lambda v: F.abs(v - F.col("baseline_median")))
    base = _with_sorted(base, deviations, "_dev").withColumn("mad", _median(F.col("_dev")))
    flagged = base.where((F.col("mad") > 0) & (F.abs(F.col("total_commission") - F.col("baseline_median"))
                                               > threshold * F.col("mad")))
    return flagged.select("marketing_source", "date", "total_commission", "baseline_median", "mad")


def weekday_commission_profile(daily: DataFrame, silver: Silver) -> DataFrame:
    """Average reported daily commission per source and weekday (Sunday 0)."""
    d = daily.where(F.col("date").between(F.lit(silver.calendar_start), F.lit(silver.calendar_end)))
    g = d.groupBy("marketing_source", day_of_week(F.col("date")).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(money("total_commission")).alias("avg"))
    return g.select("marketing_source", F.col("day_of_week").cast("int"), "days",
                    as_double(F.col("avg")).alias("avg_commission"))


def commission_quantiles_by_source(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily commission per source."""
    g = daily.groupBy("marketing_source").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("total_commission", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("marketing_source", "days", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def daily_commission_forecast(daily: DataFrame, traffic: DataFrame, horizon: int = 7,
                              half_life_days: int = 28) -> DataFrame:
    """Commission per source on the ``horizon`` days after the newest delivered traffic file.

    Each day gets the mean of all earlier reported days that lie whole weeks before
    it, back to the source's first one. A day counts half as much as one
    ``half_life_days`` later, and days without a report row count as zero (the
    report has no row when nothing was earned). ``basis_days`` is the number of
    report rows behind the mean. Report days after the newest file, which come
    from mistyped event dates, are left out.
    """
    file_date = F.when(F.col("filename").rlike(FILE_DATE_PATTERN),
                       F.try_to_timestamp(F.substring("filename", 1, 10), F.lit("yyyy-MM-dd")).cast("date"))
    newest = traffic.agg(F.max(file_date).alias("newest"))
    past = (daily.crossJoin(F.broadcast(newest))  # one row
            .where(F.col("date") <= F.col("newest"))
            .withColumn("age", F.datediff("newest", "date")))
    sources = past.groupBy("marketing_source", "newest").agg(F.max("age").alias("oldest"))
    days = sources.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # Day ``ahead`` shares its weekday with the days whose age is -ahead modulo 7.
    days = days.withColumn("phase", F.pmod(-F.col("ahead"), F.lit(7)))
    fade = 0.5 ** (7 / half_life_days)
    weeks_back = F.floor(F.col("age") / 7)
    sums = (past.groupBy("marketing_source", F.pmod("age", F.lit(7)).alias("phase"))
            .agg(F.sum(F.col("total_commission") * F.pow(F.lit(fade), weeks_back)).alias("s"),
                 F.count(F.lit(1)).alias("n")))
    weights = (1 - F.pow(F.lit(fade), F.floor(F.col("oldest") / 7) + 1)) / (1 - fade)
    return days.join(sums, ["marketing_source", "phase"], "left").select(
        "marketing_source", F.date_add("newest", F.col("ahead")).alias("forecast_date"),
        F.round(F.coalesce("s", F.lit(0.0)) / weights, 4).alias("forecast_commission"),
        F.coalesce("n", F.lit(0)).cast("long").alias("basis_days"))


def source_operator_daily_commission(silver: Silver) -> DataFrame:
    """Tracked commission per source, operator and day, not floored."""
    priced = reports.price_totals(
        reports.tracked_totals(silver.fact_events, ["operator_id", "event_date"]), silver.deal_lookup)
    names = silver.operator_rows.distinct()
    j = priced.join(names, "operator_id", "left")
    g = j.groupBy("marketing_source", "operator", "event_date").agg(
        F.sum("commission").alias("c"), F.sum("n_rows").alias("events"))
    return g.select("marketing_source", "operator", F.col("event_date").alias("date"),
                    as_double(F.col("c")).alias("commission"), F.col("events").cast("long"))


def operator_country_monthly(silver: Silver) -> DataFrame:
    """Tracked commission per operator, country and calendar month, not floored."""
    events = (silver.fact_events.where(F.col("operator_id").isNotNull() & F.col("event_date").isNotNull())
              .withColumns({"year": F.year("event_date"), "month": F.month("event_date")}))
    priced = reports.price_totals(
        reports.tracked_totals(events, ["operator_id", "country_id", "year", "month"]),
        silver.deal_lookup)
    names = silver.operator_rows.distinct()
    countries = silver.countries.select("country_id", "country_code")
    j = priced.join(names, "operator_id").join(countries, "country_id", "left")
    g = j.groupBy("operator", "country_code", "year", "month").agg(
        F.sum("commission").alias("c"), F.sum("n_rows").alias("events"))
    return g.select("operator", "country_code", F.col("year").cast("int"),
                    F.col("month").cast("int"), as_double(F.col("c")).alias("commission"),
                    F.col("events").cast("long"))


def scraped_missing_previous_days(silver: Silver) -> DataFrame:
    """Per source, scraped days zeroed because the previous day has no rows."""
    daily = reports.scraped_daily_detail(silver, "marketing_source_id")
    g = daily.groupBy("marketing_source_id").agg(
        F.count(F.lit(1)).alias("scraped_days"),
        F.count_if(~F.col("has_prev")).alias("zeroed_days"),
        F.sum(F.when(~F.col("has_prev"), F.col("t"))).alias("zt"))
    names = (daily.select("marketing_source_id", "marketing_source").distinct())
    return g.join(names, "marketing_source_id").select(
        "marketing_source", "scraped_days", F.col("zeroed_days").cast("long"),
        as_double(F.coalesce("zt", F.lit(0).cast(MONEY))).alias("zeroed_total"))


# ---------------------------------------------------------------------------
# SQL statements of the analytics, written the plain way (self-joins over the
# daily report), used to check the DataFrame plans on DuckDB.

_D = "CAST({} AS DECIMAL(18,4))"

TOP_SOURCES_MONTHLY_SQL = f"""WITH {reports.REPORT_SQL},
m AS (SELECT marketing_source, year(date) AS y, month(date) AS mo,
             sum({_D.format('total_commission')}) AS c FROM g1 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY y, mo ORDER BY c DESC, marketing_source) AS rk
      FROM m)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(rk AS INTEGER) AS rank,
       marketing_source, CAST(c AS DOUBLE) AS commission FROM r WHERE rk <= 10"""

ROLLING_7DAY_COMMISSION_SQL = f"""WITH {reports.REPORT_SQL}
SELECT a.marketing_source, a.date, a.total_commission,
       CAST(sum({_D.format('b.total_commission')}) AS DOUBLE) AS rolling_7d
FROM g1 a JOIN g1 b ON a.marketing_source = b.marketing_source
  AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.marketing_source, a.date, a.total_commission"""

CUMULATIVE_SOURCE_COMMISSION_SQL = f"""WITH {reports.REPORT_SQL}
SELECT a.marketing_source, a.date, CAST(sum({_D.format('b.total_commission')}) AS DOUBLE) AS cumulative
FROM g1 a JOIN g1 b ON a.marketing_source = b.marketing_source AND b.date <= a.date
GROUP BY a.marketing_source, a.date"""

MONTH_OVER_MONTH_OPERATOR_SQL = f"""WITH {reports.REPORT_SQL},
y AS ({reports.BY_YEAR_SELECT})
SELECT a.operator, a.year, a.month, a.total_commission, b.total_commission AS previous,
       CAST({_D.format('a.total_commission')} - {_D.format('b.total_commission')} AS DOUBLE) AS change
FROM y a LEFT JOIN y b ON a.operator = b.operator
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""

WEEKDAY_COMMISSION_PROFILE_SQL = f"""WITH {reports.REPORT_SQL}
SELECT marketing_source, CAST(dayofweek(date) AS INTEGER) AS day_of_week, count(*) AS days,
       CAST(avg({_D.format('total_commission')}) AS DOUBLE) AS avg_commission
FROM g1 WHERE date BETWEEN DATE '2022-01-01' AND DATE '2027-12-31' GROUP BY 1, 2"""

SOURCE_OPERATOR_DAILY_COMMISSION_SQL = f"""WITH {reports.REPORT_SQL}
SELECT ec.marketing_source, o.operator, ec.event_date AS date, CAST(sum(ec.c) AS DOUBLE) AS commission,
       count(*) AS events
FROM ec LEFT JOIN (SELECT DISTINCT operator_id, operator FROM dim_operator) o
  ON ec.operator_id = o.operator_id
GROUP BY 1, 2, 3"""

OPERATOR_COUNTRY_MONTHLY_SQL = f"""WITH {reports.REPORT_SQL}
SELECT o.operator, c.country_code, CAST(year(ec.event_date) AS INTEGER) AS year,
       CAST(month(ec.event_date) AS INTEGER) AS month, CAST(sum(ec.c) AS DOUBLE) AS commission,
       count(*) AS events
FROM ec JOIN (SELECT DISTINCT operator_id, operator FROM dim_operator) o
  ON ec.operator_id = o.operator_id
LEFT JOIN dim_country c ON ec.country_id = c.country_id
WHERE ec.event_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

SCRAPED_MISSING_PREVIOUS_DAYS_SQL = f"""WITH {reports.REPORT_SQL},
z AS (SELECT a.id, a.t, b.id IS NULL AS zeroed FROM sd_src a
      LEFT JOIN sd_src b ON a.id = b.id AND b.d = a.d - 1)
SELECT n.marketing_source, count(*) AS scraped_days, count(*) FILTER (WHERE zeroed) AS zeroed_days,
       CAST(coalesce(sum(t) FILTER (WHERE zeroed), 0) AS DOUBLE) AS zeroed_total
FROM z JOIN (SELECT DISTINCT marketing_source_id, marketing_source FROM dim_marketing_source) n
  ON z.id = n.marketing_source_id
GROUP BY n.marketing_source"""

COMMISSION_OUTLIER_DAYS_SQL = f"""WITH {reports.REPORT_SQL},
b AS (SELECT a.marketing_source, a.date, a.total_commission AS x, list(b.total_commission) AS vals
      FROM g1 a JOIN g1 b ON a.marketing_source = b.marketing_source
        AND b.date BETWEEN a.date - 28 AND a.date - 1
      GROUP BY 1, 2, 3 HAVING count(*) >= 14),
m AS (SELECT *, list_aggregate(vals, 'median') AS med FROM b),
d AS (SELECT *, list_aggregate(list_transform(vals, lambda v: abs(v - med)), 'median') AS mad FROM m)
SELECT marketing_source, date, x AS total_commission, med AS baseline_median, mad
FROM d WHERE mad > 0 AND abs(x - med) > 5 * mad"""
