"""The fact is kept as events with their click counts apart, so that it grows with the traffic."""

import datetime as dt

from commission_engine.feeds import ALL_FEEDS
from commission_engine.plans import reports
from commission_engine.plans.file_audit import trace_file_earnings
from commission_engine.plans.star import FACT_COLUMNS, Silver
from commission_engine.plans.warehouse import Warehouse
from commission_engine.sources.tables import FIELD_OF_FEED, FeedTables

NOON = "2024-10-26 12:00:00"
FILE = ("2024-10-26.csv", dt.datetime(2024, 10, 27))


def _silver(spark, events: int, clicks: int) -> Silver:
    """Made-up feeds: one source with two brands, one of which has ``clicks`` counts at noon."""
    lines = {"routy": [(NOON, "src", "op", None, "DE", float(i), 1.0, 0.0) for i in range(events)],
             "voluum": [(NOON, "a", float(i + 1)) for i in range(clicks)],
             "voluum_mapper": [("a", "src"), ("b", "src")],
             "deals": [("src", "HYBRID", "raw + 5 + clicks*2")]}
    return Silver(FeedTables(**{FIELD_OF_FEED[f.name]: spark.createDataFrame(
        [(*FILE, *line) for line in lines.get(f.name, [])], f.table_schema()) for f in ALL_FEEDS}))


def test_events_do_not_multiply_with_clicks(spark):
    silver = _silver(spark, 20, 30)
    assert silver.fact_events.count() == 20
    assert silver.fact.count() == 20 * 31  # 30 counts of one brand and the zero of the other
    # Each event is priced once for every count.
    total = 31 * sum(range(20)) + 20 * 31 * 5 + 20 * 2 * sum(range(31))
    assert [r.total_commission for r in reports.tracked_source_daily(silver).collect()] == [total]


def test_numbers_follow_the_order_of_all_fact_rows(spark):
    silver = _silver(spark, 5, 3)
    numbered = silver.numbered_fact().orderBy("traffic_event_id").collect()
    assert [r.traffic_event_id for r in numbered] == list(range(1, 21))
    assert [tuple(r)[1:] for r in numbered] == [tuple(r) for r in silver.fact.select(*FACT_COLUMNS).orderBy(*FACT_COLUMNS).collect()]


def test_enriched_rows_are_counted(spark):
    silver = _silver(spark, 4, 3)
    stages = {r.stage: (r.rows, r.raw_earnings) for r in trace_file_earnings(silver).collect()}
    assert stages["enriched"] == (silver.enriched.count(), 6.0 * 4) == (16, 24.0)
    assert stages["fact"] == (16, 24.0)


def test_fact_rows_are_priced_without_a_shuffle(spark):
    priced = reports.event_commission(_silver(spark, 4, 3))
    # Raw earnings plus 5 plus twice the clicks, which are 0 to 3.
    assert sorted((r.marketing_source, r.commission) for r in priced.collect()) == sorted(
        ("src", float(i + 5 + 2 * clicks)) for i in range(4) for clicks in range(4))
    plan = priced._jdf.queryExecution().executedPlan().toString()
    # The plan prints each step before what feeds it.
    assert "Exchange" in plan and "posexplode" in plan
    above = plan.split("Generate posexplode")[0]
    assert "Exchange hashpartitioning" not in above and "SortMergeJoin" not in above


def test_reports_leave_lists_of_clicks_out(spark):
    totals = reports.tracked_totals(_silver(spark, 4, 3).fact_events, ["event_date"])
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    # The plan prints each step before what feeds it; this join brings the counts to the events.
    above, found, _ = plan.partition("Join LeftOuter, ((marketing_source")
    assert found and "click_sum" in above and "click_counts" not in above


def test_stored_events_hold_no_lists_of_clicks(spark, tmp_path):
    silver = _silver(spark, 4, 3)
    stored = Warehouse(spark, silver.feeds, str(tmp_path), "2024-10-30 08:00:00").refresh(tuple(f.name for f in ALL_FEEDS[:4]))
    assert "click_counts" not in stored.fact_events.columns and stored.fact_events.count() == 4
    for of in (lambda s: s.fact.select(*FACT_COLUMNS), lambda s: s.numbered_fact(), reports.tracked_source_daily):
        assert sorted(map(str, of(stored).collect())) == sorted(map(str, of(silver).collect()))
