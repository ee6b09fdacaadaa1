"""Days far from a source's usual commission."""

import datetime as dt

from commission_engine.plans.analytics import commission_outlier_days


def test_lists_are_sorted_once_per_day(spark):
    # Made-up commission: 10 and 12 in turn, and a single high day.
    rows = [("src", dt.date(2024, 1, 1) + dt.timedelta(i), 500.0 if i == 40 else 10.0 + i % 2 * 2) for i in range(60)]
    found = commission_outlier_days(spark.createDataFrame(rows, "marketing_source string, date date, total_commission double"))
    assert [tuple(r) for r in found.collect()] == [("src", dt.date(2024, 2, 10), 500.0, 11.0, 1.0)]
    # One sort of the values and one of their deviations, not one wherever a median is used.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2
