"""Sinks: replacement by delivery, insert-new-keys registry, CSV landing folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from commission_engine.sources import sinks


def _rows(spark, rows):
    return spark.createDataFrame(rows, "source_id string, v long")


def test_replace_by_key_touches_only_its_delivery(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    sinks.replace_by_key(_rows(spark, [("a", 1), ("a", 2), ("b", 3)]), path)
    sinks.replace_by_key(_rows(spark, [("a", 9)]), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("source_id", "v").collect())
    assert got == [("a", 9), ("b", 3)]
    sinks.replace_by_key(_rows(spark, []), path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(Exception, match="NULL source_id"):
        sinks.replace_by_key(_rows(spark, [(None, 1)]), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("source_id", "v").collect()) == [
        ("a", 9), ("b", 3)]


def test_insert_new_keys_only_appends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "reg")
    first = spark.createDataFrame([("s1", 1), ("s2", 2)], "k string, v long")
    sinks.insert_new_keys(spark, first, path, "k")
    again = spark.createDataFrame([("s1", 100), ("s3", 3)], "k string, v long")
    added = sinks.insert_new_keys(spark, again, path, "k")
    assert [tuple(r) for r in added.collect()] == [("s3", 3)]
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("s1", 1), ("s2", 2), ("s3", 3)]
    with pytest.raises(ValueError):
        sinks.insert_new_keys(spark, spark.createDataFrame([("s4", 1), ("s4", 2)], "k string, v long"),
                              path, "k")
