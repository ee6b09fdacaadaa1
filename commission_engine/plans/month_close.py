"""What changed in a month's commission after the month was closed.

Late files, corrected files and new deal terms keep changing past months. A month is
closed some days into the next one, with what had arrived by then; the difference to
today's figures is what accounts still have to settle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.functions.dates import event_time_of_lines
from commission_engine.functions.money import MONEY, as_double, money
from commission_engine.plans.reports import tracked_source_daily
from commission_engine.plans.star import Silver
from commission_engine.sources.tables import FeedTables

CLOSING_DAY = 5
# Names carry the month whose closed state they belong to, as yyyy-MM and a space.
LABEL = 8


def closing_time(month: Column, closing_day: int) -> Column:
    """The midnight that ends the closing day of the month after ``month`` (its first day)."""
    return F.to_timestamp_ntz(F.date_add(F.add_months(month, 1), closing_day))


def _closed_events(rows: DataFrame, names: list[str], last_month: Column, closing_day: int) -> DataFrame:
    """Event rows as each one's own month saw them at its close, with labelled names.

    A row counts if its delivery had arrived by then and the next one of its file had
    not, also if the next one has no row in that month.
    """
    order = Window.partitionBy("filename").orderBy("landed_at")
    next_at = rows.select("filename", "landed_at").distinct().withColumn("next_at", F.lead("landed_at").over(order))
    month = F.to_date(F.date_trunc("month", event_time_of_lines()))
    # As the only entry of an exploded list, the month is read from the texts once per row.
    # A plain column would be read again in every condition and name below.
    dated = rows.select("*", F.explode(F.array(month)).alias("month"))
    counted = (dated.join(next_at, ["filename", "landed_at"])
               .withColumn("closed_at", closing_time(F.col("month"), closing_day))
               .where((F.col("landed_at") < F.col("closed_at"))
                      & (F.col("next_at").isNull() | (F.col("next_at") >= F.col("closed_at")))))
    return _label(counted, names, F.least("month", last_month)).select(*rows.columns)


def _closed_lookup(rows: DataFrame, names: list[str], last_month: Column, closing_day: int) -> DataFrame:
    """Lookup rows once for every month that had them at its close, with labelled names.

    File names are labelled too, so that each month keeps the latest delivery of its own.
    """
    first = F.to_date(F.date_trunc("month", F.add_months(F.to_date("landed_at"), -2)))
    months = rows.withColumn("month", F.explode(F.sequence(first, last_month, F.expr("interval 1 month"))))
    held = months.where(F.col("landed_at") < closing_time(F.col("month"), closing_day))
    return _label(held, [*names, "filename"], F.col("month")).select(*rows.columns)


def _label(rows: DataFrame, names: list[str], month: Column) -> DataFrame:
    return rows.withColumns({n: F.concat(F.date_format(month, "yyyy-MM "), F.col(n)) for n in names})


def closed_commission(feeds: FeedTables, closing_day: int = CLOSING_DAY) -> DataFrame:
    """The tracked daily report of every month as it was when the month was closed.

    All months are computed at once: as sources, operators and brands carry their
    month's label, rows only meet the deals and mappings of the same closed state.
    """
    # From the last arrival of any lookup file on, all months see the same deals and mappings.
    arrivals = (feeds.deals.select("landed_at").unionByName(feeds.brand_map.select("landed_at"))
                .unionByName(feeds.operator_map.select("landed_at")))
    last_month = F.coalesce(arrivals.agg(F.to_date(F.date_trunc("month", F.max("landed_at")))).scalar(),
                            F.to_date(F.lit("1900-01-01")))
    closed = FeedTables(
        traffic=_closed_events(feeds.traffic, ["marketing_source", "operator"], last_month, closing_day),
        manual=_closed_events(feeds.manual, ["marketing_source", "operator"], last_month, closing_day),
        clicks=_closed_events(feeds.clicks, ["voluum_brand"], last_month, closing_day),
        scrapers=feeds.scrapers.where(F.lit(False)),  # no part of tracked commission
        deals=_closed_lookup(feeds.deals, ["marketing_source"], last_month, closing_day),
        brand_map=_closed_lookup(feeds.brand_map, ["marketing_source", "voluum_brand"], last_month, closing_day),
        operator_map=_closed_lookup(feeds.operator_map, ["variants", "std_operator"], last_month, closing_day))
    report = tracked_source_daily(Silver(closed, event_rows=lambda rows: rows))
    return report.withColumn("marketing_source", F.expr(f"substring(marketing_source, {LABEL + 1})"))


def month_close_adjustments(feeds: FeedTables, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Tracked commission per source and month: at the month's close, now, and the difference."""
    def monthly(report: DataFrame, side: str) -> DataFrame:
        amounts = {c: money("total_commission") if c == side else F.lit(None).cast(MONEY) for c in ("closed", "current")}
        return report.select("marketing_source", F.year("date").alias("year"), F.month("date").alias("month"),
                             *[amount.alias(c) for c, amount in amounts.items()])

    rows = monthly(closed_commission(feeds, closing_day), "closed").unionByName(
        monthly(tracked_source_daily(Silver(feeds)), "current"))
    zero = F.lit(0).cast(MONEY)
    sums = rows.groupBy("marketing_source", "year", "month").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("closed", "current")])
    return sums.select("marketing_source", "year", "month", as_double(F.col("closed")).alias("closed_commission"),
                       as_double(F.col("current")).alias("current_commission"),
                       as_double(F.col("current") - F.col("closed")).alias("adjustment"))
