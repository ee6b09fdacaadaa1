"""Physical plan shape: no Python, no nested loops, pushed filters, pruned scans."""

import datetime as dt

import pytest

from commission_engine import queries as q
from commission_engine.operators.deliveries import current_rows, first_rows, previous_rows
from commission_engine.plans.warehouse import Warehouse
from commission_engine.sources import sinks
from commission_engine.sources.tables import TABLE_FIELDS, FeedTables
from compare import data_dir

QUERIES = ["tracked_source_daily", "tracked_source_daily_by_country", "tracked_operator_monthly",
           "scraped_source_daily", "combined_operator_monthly", "enrich_traffic", "clean_manual",
           "unmapped_operators"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_nested_loops(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def _scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan" in line]


def test_scans_push_filters_and_prune_columns(spark):
    clicks = _scans(q.brand_daily_clicks(spark, data_dir("sf0.001")))
    assert any("PushedFilters: [IsNotNull(voluum_brand)" in s and
               "ReadSchema: struct<filename:string,landed_at:timestamp_ntz,date:string,"
               "voluum_brand:string,clicks:double>" in s for s in clicks)
    mismatch = _scans(q.country_code_mismatch(spark, data_dir("sf0.001")))
    assert any("IsNotNull(country), IsNotNull(countryCode)" in s for s in mismatch)
    assert all("rawEarnings" not in s and "marketing_source" not in s for s in mismatch)


@pytest.mark.parametrize("choose", [current_rows, first_rows, previous_rows])
def test_large_feeds_are_not_shuffled_to_choose_deliveries(spark, choose):
    lines = spark.range(10**12).selectExpr("'a.csv' AS filename", "timestamp_seconds(id % 2) AS landed_at", "id AS line")
    plan = _plan(choose(lines))
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_stored_events_of_some_days_are_not_shuffled(spark, tmp_path):
    tables = FeedTables(**{name: spark.createDataFrame([], feed.table_schema()) for name, feed in TABLE_FIELDS.items()})
    warehouse = Warehouse(spark, tables, str(tmp_path), "2024-01-03 00:00:00")
    days = spark.createDataFrame([(dt.date(2024, 1, 2),)], "event_day date")
    clicks = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 2), 2.0)],
                                   "source_id string, event_date date, clicks double")
    sinks.replace_keys(clicks, clicks, warehouse.path("silver", "clean_clicks"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        chosen = warehouse._cleaned(days).clicks
        assert "hashpartitioning" not in _plan(chosen)
        assert [r.clicks for r in chosen.collect()] == [2.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
