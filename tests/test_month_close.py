"""Closed months, deal periods, registry runs and review rows; all files are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commission_engine.feeds import ALL_FEEDS, DEALS, ROUTY
from commission_engine.functions.dates import EVENT_TIME_LAYOUTS
from commission_engine.plans import lookup_history, month_close, quarantine
from commission_engine.plans.monitoring import source_registry_updates
from commission_engine.plans.reports import tracked_source_daily
from commission_engine.plans.star import Silver
from commission_engine.sources import sinks
from commission_engine.sources.tables import FIELD_OF_FEED, FeedTables, load_feeds
from compare import data_dir


def _at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def _feeds(spark, **rows):
    return FeedTables(**{FIELD_OF_FEED[f.name]: spark.createDataFrame(rows.get(FIELD_OF_FEED[f.name], []), f.table_schema())
                         for f in ALL_FEEDS})


def _traffic(name, landed_at, date, source, raw):
    return (name, landed_at, date, source, "acme", None, "GB", float(raw), 1.0, 0.0)


def test_late_correction_and_new_terms(spark):
    feeds = _feeds(
        spark,
        traffic=[_traffic("2024-01-10.csv", _at(1, 11), "2024-01-10", "a", 10),
                 _traffic("2024-01-31.csv", _at(2, 5, 23), "2024-01-31", "a", 5),     # in time
                 _traffic("2024-01-30.csv", _at(2, 6), "2024-01-30", "a", 3),         # too late by an instant
                 _traffic("2024-01-12.csv", _at(1, 13), "2024-01-12", "b", 7),
                 _traffic("2024-01-12.csv", _at(2, 1), "2024-02-02", "b", 8),         # moved to another month in time
                 _traffic("2024-02-10.csv", _at(2, 11), "2024-02-10", "a", 20),
                 _traffic("2024-02-10.csv", _at(4, 1), "2024-02-10", "a", 25)],       # corrected after the close
        deals=[("deals.csv", _at(1, 1), "a", "FLAT", "raw + 1"), ("deals.csv", _at(2, 20), "a", "FLAT", "raw + 2")])
    got = {(r.marketing_source, r.month): tuple(r)[3:] for r in month_close.month_close_adjustments(feeds).collect()}
    assert got == {("a", 1): (17.0, 24.0, 7.0), ("a", 2): (22.0, 27.0, 5.0), ("b", 2): (8.0, 8.0, 0.0)}


def test_month_is_read_once_per_row(spark):
    rows = _feeds(spark, traffic=[_traffic("2024-01-10.csv", _at(1, 11), "2024-01-10", "a", 10)]).traffic
    closed = month_close._closed_events(rows, ["marketing_source", "operator"], F.lit(dt.date(2024, 5, 1)), 5)
    plan = closed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(EVENT_TIME_LAYOUTS[0][1]) == 1
    assert [r.marketing_source for r in closed.collect()] == ["2024-01 a"]


def test_closed_months_equal_reports_over_reduced_tables(spark):
    feeds = load_feeds(spark, data_dir("odd"))
    closed = month_close.closed_commission(feeds).groupBy("marketing_source", F.trunc("date", "month").alias("month")).agg(
        F.sum("total_commission").alias("total"))
    closed = {(r.marketing_source, r.month): r.total for r in closed.collect()}
    for month in (dt.date(2024, 1, 1), dt.date(2024, 11, 1), dt.date(2025, 6, 1)):
        end = month_close.closing_time(F.lit(month), month_close.CLOSING_DAY)
        then = FeedTables(**{field: getattr(feeds, field).where(F.col("landed_at") < end) for field in FIELD_OF_FEED.values()})
        daily = tracked_source_daily(Silver(then)).where(F.trunc("date", "month") == F.lit(month))
        want = {r[0]: r[1] for r in daily.groupBy("marketing_source").agg(F.sum("total_commission")).collect()}
        assert {s: t for (s, m), t in closed.items() if m == month} == pytest.approx(want)


def test_deal_periods(spark):
    feeds = _feeds(spark, deals=[
        ("d.csv", _at(1, 1), "a", "FLAT", None), ("d.csv", _at(1, 1), "a", "FLAT", None), ("d.csv", _at(2, 1), "a", "FLAT", None),
        ("d.csv", _at(3, 1), "b", None, "raw"), ("d.csv", _at(5, 1), "a", "FLAT", None),
        ("more.csv", _at(2, 15), "b", None, "raw"), ("more.csv", _at(6, 1), None, None, None)])
    got = {tuple(r) for r in lookup_history.deal_terms_history(feeds).collect()}
    assert got == {("a", "FLAT", None, _at(1, 1), _at(3, 1)), ("a", "FLAT", None, _at(5, 1), None),
                   ("b", None, "raw", _at(2, 15), _at(6, 1)), (None, None, None, _at(6, 1), None)}


def test_lookup_without_a_column_keeps_stored_rows(spark, tmp_path):
    path = str(tmp_path / "deals")
    rows = _feeds(spark, deals=[("d.csv", _at(1, 1), "a", "FLAT", "raw"), ("e.csv", _at(1, 1), "b", "CPA", "raw")]).deals
    assert lookup_history.store_lookup(rows, DEALS, path)
    assert not lookup_history.store_lookup(rows.drop("comments"), DEALS, path)
    assert lookup_history.store_lookup(_feeds(spark, deals=[("d.csv", _at(2, 1), "c", "FLAT", "raw")]).deals, DEALS, path)
    assert {(r.filename, r.marketing_source) for r in spark.read.parquet(path).collect()} == {("d.csv", "c"), ("e.csv", "b")}


def test_review_rows_are_replaced_also_by_nothing(spark, tmp_path):
    path = str(tmp_path / "review")
    bad = _feeds(spark, traffic=[("x.csv", _at(1, 1), "junk", None, "op", None, None, 1.0, 1.0, 0.0),
                                 _traffic("2024-01-02.csv", _at(1, 2), "junk", None, 1)]).traffic
    reasons = {r.filename: r.reasons for r in quarantine.store_failed_rows(bad, ROUTY, path).collect()}
    assert reasons == {"x.csv": ["country_code", "event_time", "marketing_source"], "2024-01-02.csv": ["marketing_source"]}
    good = _feeds(spark, traffic=[_traffic("x.csv", _at(2, 1), "2024-01-01", "a", 1)]).traffic
    assert quarantine.store_failed_rows(good, ROUTY, path).count() == 0
    assert [r.filename for r in sinks.read_rows(spark, path).collect()] == ["2024-01-02.csv"]
