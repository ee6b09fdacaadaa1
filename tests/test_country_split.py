"""The country split of the daily tracked report against the report itself."""

import pytest
from pyspark.sql import functions as F

from commission_engine import queries as q
from compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_country_split_covers_daily_report(spark, folder):
    root = data_dir(folder)
    daily = q.tracked_source_daily(spark, root)
    split = (q.tracked_source_daily_by_country(spark, root)
             .groupBy("marketing_source", "date")
             .agg(F.sum("total_commission").alias("split_total"),
                  F.count(F.lit(1)).alias("countries")))
    joined = daily.join(split, ["marketing_source", "date"], "full_outer")
    rows = joined.collect()
    assert rows
    # Same (source, day) keys on both sides.
    assert all(r["total_commission"] is not None and r["split_total"] is not None for r in rows)
    # Flooring per country never lowers the total: sum of max(0, x) >= max(0, sum of x).
    assert all(r["split_total"] >= r["total_commission"] - 1e-6 for r in rows)
    # A key with a single country row carries exactly the flagship's total.
    assert all(abs(r["split_total"] - r["total_commission"]) < 1e-6
               for r in rows if r["countries"] == 1)
