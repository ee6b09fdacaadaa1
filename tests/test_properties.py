"""Properties and tolerance checks of queries that have no exact SQL form."""

import collections
import math

from pyspark.sql import functions as F

from commission_engine import queries as q
from commission_engine.plans import analytics
from commission_engine.operators.sequence import number_rows
from compare import data_dir


def test_global_numbering_is_dense_and_ordered(spark):
    # Rows made up for the test, with ties broken by the second key and NULLs last.
    rows = [(i % 7 if i % 5 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    got = [(r.a, r.b, r.n) for r in number_rows(df, order, "n", partitions=4).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted(got, key=lambda r: r[2]) == [(a, b, i + 1) for i, (a, b) in enumerate(expected)]


def test_approx_distinct_within_bound(spark):
    root = data_dir("sf0.01")
    s = q.silver_of(spark, root)
    exact = {(r.marketing_source, r.year, r.month): (r.rows, r.n) for r in
             s.traffic.where(F.col("marketing_source").isNotNull())
             .groupBy("marketing_source", F.year("event_date").alias("year"),
                      F.month("event_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("operator").alias("n")).collect()}
    got = {(r.marketing_source, r.year, r.month): (r.rows, r.distinct_operators)
           for r in q.approx_distinct_operators_monthly(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    values = collections.defaultdict(list)
    for r in q.tracked_source_daily(spark, root).collect():
        values[r.marketing_source].append(r.total_commission)
    for r in q.commission_quantiles_by_source(spark, root).collect():
        s = sorted(values[r.marketing_source])
        n = len(s)
        assert r.days == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= math.ceil(0.01 * n)


def test_heavy_hitters_within_bound(spark):
    root = data_dir("sf0.01")
    t = q.silver_of(spark, root).traffic.where(F.col("event_date").isNotNull())
    per = collections.defaultdict(float)
    totals = collections.defaultdict(float)
    for r in t.select(F.year("event_date").alias("y"), F.month("event_date").alias("m"),
                      "operator", "visits").collect():
        per[(r.y, r.m, r.operator)] += r.visits
        totals[(r.y, r.m)] += r.visits
    got = {(r.year, r.month, r.operator): r.visits
           for r in q.approx_operator_heavy_hitters(spark, root).collect()}
    for (y, m, op), v in per.items():
        n = totals[(y, m)]
        if n > 0 and v >= 0.01 * n:
            assert abs(got[(y, m, op)] - v) <= 0.005 * n
    for (y, m, op) in got:
        assert per[(y, m, op)] >= 0.005 * totals[(y, m)]


def test_tracked_totals_never_negative(spark):
    df = q.tracked_source_daily(spark, data_dir("odd"))
    assert df.where(F.col("total_commission") < 0).count() == 0


def test_report_independent_of_partitioning(spark):
    root = data_dir("sf0.001")
    a = sorted(map(tuple, q.tracked_source_daily(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, q.tracked_source_daily(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_forecast_of_hand_worked_history(spark):
    daily = spark.createDataFrame(
        [("a", "2025-01-01", 8.0), ("a", "2025-01-08", 4.0), ("a", "2025-01-09", 6.0), ("a", "2028-01-01", 99.0)],
        "marketing_source string, date string, total_commission double").withColumn("date", F.col("date").cast("date"))
    files = spark.createDataFrame([("2025-01-09_x1.csv",), ("resend_1.csv",)], "filename string")
    got = {str(r.forecast_date): (r.forecast_commission, r.basis_days)
           for r in analytics.daily_commission_forecast(daily, files, half_life_days=7).collect()}
    assert sorted(got) == [f"2025-01-{d}" for d in range(10, 17)]
    assert got["2025-01-15"] == (round((4 + 8 / 2) / 1.5, 4), 2)  # Wednesdays, the older one counting half
    assert got["2025-01-16"] == (round(6 / 1.5, 4), 1)
    assert got["2025-01-10"] == (0.0, 0)