"""Input that is damaged or incomplete fails or is rejected; it never just disappears.

All files here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from commission_engine.feeds import MANUAL, ROUTY
from commission_engine.functions.dates import parse_event_time
from commission_engine.sources.tables import read_feed

HEADER = "date,voluum_brand,clicks"


def _landing(spark, *bodies):
    rows = [(i, f"landing/voluum/{i}.csv", "voluum", dt.datetime(2026, 1, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, path string, feed string, landed_at timestamp, body string")


def test_required_feed_without_a_column_is_an_error(spark, tmp_path):
    columns = [c for c in ROUTY.columns if c != ROUTY.measures[0]]
    spark.createDataFrame([tuple("1" for _ in columns)], columns).write.parquet(str(tmp_path / f"{ROUTY.table}.parquet"))
    with pytest.raises(ValueError, match=ROUTY.measures[0]):
        read_feed(spark, str(tmp_path), ROUTY)


def test_only_a_missing_optional_feed_is_empty(spark, tmp_path):
    assert read_feed(spark, str(tmp_path), MANUAL).count() == 0
    (tmp_path / f"{MANUAL.table}.parquet").mkdir()  # there, but unreadable
    with pytest.raises(AnalysisException):
        read_feed(spark, str(tmp_path), MANUAL)


def test_event_time_must_fit_to_the_end(spark):
    texts = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("2024-01-05\r",)], "t string")
    assert [r[0] is None for r in texts.select(parse_event_time(F.col("t"))).collect()] == [False, True, True]
