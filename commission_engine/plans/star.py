"""Star schema: enriched traffic, dimensions, calendar and the traffic fact.

``Silver`` bundles the cleaned tables of one warehouse so that every report
is built from the same lazy plans; nothing is computed until a report is
written or collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.functions.calendar import date_parts
from commission_engine.functions.keys import delivery_id, surrogate_key
from commission_engine.functions.money import FIXED_DEAL, MONEY_SUM, money
from commission_engine.operators.alias_join import match_alias
from commission_engine.operators.deliveries import current_rows
from commission_engine.operators.sequence import number_expanded
from commission_engine.plans import cleaned
from commission_engine.sources.tables import FeedTables

# Report calendar bounds: events outside these days drop out of the calendar
# based reports (monthly and scraped) but stay in the daily tracked report.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)

FACT_COLUMNS = ["event_time", "event_date", "marketing_source_id", "operator_id", "country_id",
                "clicks", "visits", "signups", "raw_earnings", "total_earnings", "source_id",
                "source", "filename"]


def enrich_traffic(traffic: DataFrame, brand_mapping: DataFrame, clicks: DataFrame) -> DataFrame:
    """All cleaned traffic with clicks attached at the exact event time.

    Each traffic row pairs with every brand mapped to its marketing source,
    then with every click row of that brand at exactly its event time; each
    pairing is one output row carrying the full click count (no match: one
    row, clicks 0, NULL brand). The brand mapping is a lookup table; the click
    join is an equi-join on (brand, event time), so rows spread by hour even
    when one brand or source dominates.
    """
    mapping = brand_mapping.select(F.col("marketing_source").alias("_ms"),
                                   F.col("voluum_brand").alias("_brand"))
    with_brand = traffic.join(mapping, traffic["marketing_source"] == mapping["_ms"], "left")
    click_rows = clicks.select(F.col("voluum_brand").alias("_c_brand"),
                               F.col("event_time").alias("_c_time"),
                               F.col("clicks").alias("_c_clicks"))
    joined = with_brand.join(
        click_rows,
        (with_brand["_brand"] == click_rows["_c_brand"])
        & (with_brand["event_time"] == click_rows["_c_time"]), "left")
    return joined.select(*cleaned.TRAFFIC_COLUMNS, F.col("_c_brand").alias("voluum_brand"),
                         F.coalesce("_c_clicks", F.lit(0.0)).alias("clicks"))


def dim_country(traffic: DataFrame) -> DataFrame:
    """Distinct non-null country codes seen in traffic, with an MD5 id.

    The click join keeps every traffic row, so the codes of the cleaned union
    equal those of the enriched table; reading them before the join avoids it.
    """
    codes = traffic.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    return codes.select(surrogate_key(F.col("country_code")).alias("country_id"), "country_code")


def dim_marketing_source(traffic: DataFrame, deals: DataFrame) -> DataFrame:
    """Sources seen in traffic with their current deal terms.

    One row per deal of the source (a source with two deals has two rows under
    one id), or one row with deal type ``FIXED 0`` when it has none.
    """
    sources = traffic.select("marketing_source").distinct()
    d = deals.select(F.col("marketing_source").alias("_ms"), "deal_type", "commision_formula",
                     "add_amount", "has_plus_clicks", "clicks_multiplier")
    joined = sources.join(d, sources["marketing_source"] == d["_ms"], "left")
    return joined.select(
        surrogate_key(F.col("marketing_source")).alias("marketing_source_id"),
        "marketing_source",
        F.coalesce(F.col("deal_type"), F.lit(FIXED_DEAL)).alias("deal_type"),
        "commision_formula", "add_amount", "has_plus_clicks", "clicks_multiplier")


def dim_operator(operator_mapping: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per distinct (operator, variant, country, mapping delivery).

    ``operator_id`` is the MD5 of the canonical name, so it repeats across the
    operator's variants and countries.
    """
    m = operator_mapping.select(
        "operator", "variants", "country_code",
        delivery_id("central_mapping", F.col("filename")).alias("source_id")).distinct()
    c = countries.select(F.col("country_code").alias("_cc"), "country_id")
    joined = m.join(c, m["country_code"] == c["_cc"], "left")
    return joined.select(surrogate_key(F.col("operator")).alias("operator_id"), "operator",
                         "variants", "country_id", "source_id")


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, with date parts."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    return days.select("calendar_date", *date_parts(F.col("calendar_date")))


def click_counts(brand_mapping: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct click counts that a source's traffic meets at an event time, ascending.

    These are the counts that ``enrich_traffic`` attaches: those of each brand of the
    source, and 0 if one of its brands has no clicks then. Source and time pairs
    without any clicks are left out; their only count is 0. ``fact_rows`` is the number
    of counts and ``click_sum`` their sum, worked out here once for all traffic of the
    source at that time.
    """
    brands = brand_mapping.where(F.col("marketing_source").isNotNull()).select("marketing_source", "voluum_brand").distinct()
    brands = brands.join(brands.groupBy("marketing_source").agg(F.count(F.lit(1)).alias("brands")), "marketing_source")
    # Adding zero makes a negative zero equal to zero.
    counts = (clicks.where(F.col("event_time").isNotNull()).groupBy("voluum_brand", "event_time")
              .agg(F.collect_set(F.col("clicks") + F.lit(0.0)).alias("counts")))
    met = brands.join(counts, "voluum_brand").groupBy("marketing_source", "event_time").agg(
        F.flatten(F.collect_list("counts")).alias("counts"),
        (F.count(F.lit(1)) < F.max("brands")).alias("some_without"))
    all_counts = F.when(F.col("some_without"), F.array_append("counts", F.lit(0.0))).otherwise(F.col("counts"))
    lists = met.select("marketing_source", "event_time", F.array_sort(F.array_distinct(all_counts)).alias("click_counts"))
    no_clicks = F.lit(0).cast(MONEY_SUM)
    total = F.aggregate("click_counts", no_clicks,
                        lambda total, c: (total + F.coalesce(money(c), no_clicks)).cast(MONEY_SUM))
    return lists.select("*", F.size("click_counts").alias("fact_rows"), total.alias("click_sum"))


def with_click_counts(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored events, which hold no lists, with their click counts."""
    lists = counts.select("marketing_source", "event_time", "click_counts")
    return events.join(lists, ["marketing_source", "event_time"], "left").withColumn(
        "click_counts", F.coalesce("click_counts", F.array(F.lit(0.0))))


def map_events(traffic: DataFrame, operators: DataFrame, counts: DataFrame) -> DataFrame:
    """Traffic with dimension ids, rows equal after mapping collapsed, click counts as a list.

    ``operator_id`` comes from every distinct id whose variant or canonical
    name equals the operator (NULL if none). The country id is the MD5 of the
    code: the country dimension holds every code of the traffic. Rows equal in
    all columns collapse, so equal lines of one file merge while equal
    lines of different files (different ``source_id``) stay.

    Each row stands for one fact row per entry of ``click_counts``. The counts depend
    on source and time only, so rows are collapsed before they meet them, and the
    table grows with the traffic, not with traffic times clicks. Reports read the number
    and the sum of the counts, so that their plans leave the lists out.
    """
    names = operators.select(F.col("operator").alias("_canonical"), "operator", "variants")
    with_op = match_alias(traffic, "operator", names, ("variants", "operator"),
                          keep=["_canonical"], how="left", distinct=True)
    # Ids are hashes of single values, so they are added after the shuffle. It brings
    # together what the click counts are joined on; equal rows meet there as well.
    rows = (with_op.select("event_time", "event_date", "marketing_source", "_canonical", "country_code", "visits",
                           "signups", "raw_earnings", "total_earnings", "source", "filename")
            .repartition("marketing_source", "event_time").distinct())
    # The source name rides along; reports use it instead of a join back.
    return rows.join(counts, ["marketing_source", "event_time"], "left").select(
        "event_time", "event_date",
        surrogate_key(F.col("marketing_source")).alias("marketing_source_id"),
        surrogate_key(F.col("_canonical")).alias("operator_id"),
        surrogate_key(F.col("country_code")).alias("country_id"),
        F.coalesce("click_counts", F.array(F.lit(0.0))).alias("click_counts"),
        F.coalesce("fact_rows", F.lit(1)).alias("fact_rows"),
        F.coalesce("click_sum", F.lit(0).cast(MONEY_SUM)).alias("click_sum"),
        "visits", "signups", "raw_earnings", "total_earnings",
        delivery_id(F.col("source"), F.col("filename")).alias("source_id"), "source", "filename", "marketing_source")


def expand_events(events: DataFrame) -> DataFrame:
    """The fact: one row per event and click count."""
    return events.select(*[F.explode("click_counts").alias(c) if c == "clicks" else c for c in FACT_COLUMNS],
                         "marketing_source")


def number_fact(events: DataFrame, *more: str) -> DataFrame:
    """The fact with its rows numbered 1..n by event time, then every other fact column.

    ``more`` are further columns of the events to keep; they follow from the fact columns.
    """
    at = FACT_COLUMNS.index("clicks")
    numbered = number_expanded(events, F.date_trunc("hour", "event_time"), FACT_COLUMNS[:at], "click_counts", "clicks",
                               [*FACT_COLUMNS[at + 1:], *more], "traffic_event_id")
    return numbered.select("traffic_event_id", *FACT_COLUMNS, *more)


@dataclass
class Silver:
    """Cleaned tables and star schema of one warehouse, as lazy plans."""

    feeds: FeedTables
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    # Which delivery of each event file counts; lookups always use the latest.
    event_rows: Callable[[DataFrame], DataFrame] = current_rows
    # Which delivery of the deal file counts.
    deal_rows: Callable[[DataFrame], DataFrame] = current_rows

    @cached_property
    def operator_mapping(self) -> DataFrame:
        return cleaned.clean_operator_mapping(self.feeds.operator_map)

    @cached_property
    def brand_mapping(self) -> DataFrame:
        return cleaned.clean_brand_mapping(self.feeds.brand_map)

    @cached_property
    def deals(self) -> DataFrame:
        return cleaned.clean_deals(self.deal_rows(self.feeds.deals), current=False)

    @cached_property
    def traffic(self) -> DataFrame:
        return cleaned.clean_traffic(self.event_rows(self.feeds.traffic), current=False)

    @cached_property
    def manual(self) -> DataFrame:
        return cleaned.clean_manual(self.event_rows(self.feeds.manual), self.operator_mapping,
                                    current=False)

    @cached_property
    def scraped(self) -> DataFrame:
        return cleaned.clean_scraped(self.event_rows(self.feeds.scrapers), current=False)

    @cached_property
    def clicks(self) -> DataFrame:
        return cleaned.clean_clicks(self.event_rows(self.feeds.clicks), current=False)

    @cached_property
    def all_traffic(self) -> DataFrame:
        """Cleaned traffic, manual and scraped rows, repeats kept."""
        return (self.traffic.unionByName(self.manual).unionByName(self.scraped))

    @cached_property
    def tracked_traffic(self) -> DataFrame:
        return self.traffic.unionByName(self.manual)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_traffic(self.all_traffic, self.brand_mapping, self.clicks)

    @cached_property
    def countries(self) -> DataFrame:
        return dim_country(self.all_traffic)

    @cached_property
    def sources(self) -> DataFrame:
        return dim_marketing_source(self.all_traffic, self.deals)

    @cached_property
    def operators(self) -> DataFrame:
        return dim_operator(self.operator_mapping, self.countries)

    @cached_property
    def deal_lookup(self) -> DataFrame:
        """Deal rows keyed by source id: what a source's dimension rows add.

        Joined *left* to rows keyed by source id, a source with k deals gets k
        rows and a source without deals one row with deal type ``FIXED 0`` --
        the marketing-source dimension's rows, without rebuilding the
        dimension from all traffic.
        """
        return self.deals.select(
            surrogate_key(F.col("marketing_source")).alias("marketing_source_id"),
            "deal_type", "add_amount", "has_plus_clicks", "clicks_multiplier").where(
            F.col("marketing_source_id").isNotNull())

    @cached_property
    def operator_rows(self) -> DataFrame:
        """(operator_id, operator) once per operator dimension row.

        The dimension's rows are the distinct (operator, variant, country,
        delivery) of the mapping; the country id does not change that count,
        so the rows are read from the mapping alone.
        """
        return (self.operator_mapping
                .select("operator", "variants", "country_code",
                        delivery_id("central_mapping", F.col("filename")).alias("source_id"))
                .distinct()
                .select(surrogate_key(F.col("operator")).alias("operator_id"), "operator"))

    @cached_property
    def calendar(self) -> DataFrame:
        spark = self.feeds.traffic.sparkSession
        return dim_calendar(spark, self.calendar_start, self.calendar_end)

    @cached_property
    def operator_names(self) -> DataFrame:
        """(operator, variants) of the operator dimension's rows.

        Read from the mapping alone: the dimension's country id plays no part
        in matching a traffic name to an operator id.
        """
        return self.operator_mapping.select("operator", "variants")

    @cached_property
    def fact_events(self) -> DataFrame:
        """Traffic fact with the click counts of equal rows as a list (what every report reads)."""
        return map_events(self.all_traffic, self.operator_names, click_counts(self.brand_mapping, self.clicks))

    @cached_property
    def listed_events(self) -> DataFrame:
        """The fact's events with their lists of click counts, which stored events come without."""
        if "click_counts" in self.fact_events.columns:
            return self.fact_events
        return with_click_counts(self.fact_events, click_counts(self.brand_mapping, self.clicks))

    @cached_property
    def fact(self) -> DataFrame:
        """Traffic fact without row numbers."""
        return expand_events(self.listed_events)

    def numbered_fact(self, *more: str) -> DataFrame:
        return number_fact(self.listed_events, *more)

    def fact_date_range(self) -> DataFrame:
        """One row: least and greatest event date of all fact rows.

        Mapping and de-duplication keep every event date of the cleaned union,
        so the range is read from the cleaned rows.
        """
        return self.all_traffic.agg(F.min("event_date").alias("first_day"),
                                    F.max("event_date").alias("last_day"))

    def fact_date_span(self):
        """The fact's first and last event date as one scalar subquery (a struct)."""
        span = self.fact_date_range()
        return span.select(F.struct("first_day", "last_day")).scalar()


# ---------------------------------------------------------------------------
# SQL statements of the star schema, written the plain way (OR joins, a
# global row_number), used to check the DataFrame plans on DuckDB.

STAR_SQL = cleaned.CLEANED_SQL + """,
all_traffic AS (
  SELECT * FROM clean_traffic UNION ALL SELECT * FROM clean_manual
  UNION ALL SELECT * FROM clean_scraped),
enriched AS (
  SELECT t.*, c.voluum_brand, coalesce(c.clicks, 0) AS clicks
  FROM all_traffic t
  LEFT JOIN clean_brand_mapping b ON t.marketing_source = b.marketing_source
  LEFT JOIN clean_clicks c ON c.voluum_brand = b.voluum_brand AND c.event_time = t.event_time),
dim_country AS (
  SELECT DISTINCT md5(country_code) AS country_id, country_code FROM enriched
  WHERE country_code IS NOT NULL),
dim_marketing_source AS (
  SELECT md5(s.marketing_source) AS marketing_source_id, s.marketing_source,
         coalesce(d.deal_type, 'FIXED 0') AS deal_type, d.commision_formula, d.add_amount,
         d.has_plus_clicks, d.clicks_multiplier
  FROM (SELECT DISTINCT marketing_source FROM enriched) s
  LEFT JOIN clean_deals d ON s.marketing_source = d.marketing_source),
dim_operator AS (
  SELECT md5(m.operator) AS operator_id, m.operator, m.variants, c.country_id, m.source_id
  FROM (SELECT DISTINCT operator, variants, country_code,
               md5('central_mapping' || filename) AS source_id
        FROM clean_operator_mapping) m
  LEFT JOIN dim_country c ON m.country_code = c.country_code),
fact_rows AS (
  SELECT DISTINCT e.event_time, e.event_date, md5(e.marketing_source) AS marketing_source_id,
         o.operator_id, dc.country_id, e.clicks, e.visits, e.signups, e.raw_earnings,
         e.total_earnings, e.source_id, e.source, e.filename
  FROM enriched e
  LEFT JOIN dim_operator o ON e.operator = o.variants OR e.operator = o.operator
  LEFT JOIN dim_country dc ON e.country_code = dc.country_code),
fact AS (
  SELECT row_number() OVER (ORDER BY event_time NULLS LAST, event_date NULLS LAST,
           marketing_source_id NULLS LAST, operator_id NULLS LAST, country_id NULLS LAST,
           clicks NULLS LAST, visits NULLS LAST, signups NULLS LAST, raw_earnings NULLS LAST,
           total_earnings NULLS LAST, source_id NULLS LAST, source NULLS LAST,
           filename NULLS LAST) AS traffic_event_id, *
  FROM fact_rows),
dim_calendar AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) t(d))"""

ENRICH_TRAFFIC_SQL = f"WITH {STAR_SQL} SELECT * FROM enriched"
DIM_COUNTRY_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_country"
DIM_MARKETING_SOURCE_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_marketing_source"
DIM_OPERATOR_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_operator"
FACT_TRAFFIC_SQL = f"WITH {STAR_SQL} SELECT * FROM fact"
