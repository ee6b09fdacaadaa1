"""The three daily runs on one warehouse, with the hand-checked files made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from commission_engine.feeds import ALL_FEEDS
from commission_engine.plans.warehouse import Warehouse
from commission_engine.sources import sinks
from commission_engine.sources.tables import FIELD_OF_FEED, FeedTables
from golden import  FILES, landing_frame

RUN_TS = "2024-10-30 08:00:00"
DAY = ["marketing_source", "date"]
STORED = ["clean_traffic", "clean_manual", "clean_scraped", "clean_clicks", "clean_deals",
          "clean_brand_mapping", "clean_operator_mapping", "fact_traffic"]


def _contents(spark, folder):
    tables = {t: sinks.read_rows(spark, f"{folder}/silver/{t}") for t in STORED}
    tables |= {f.table: spark.read.parquet(f"{folder}/bronze/{f.table}") for f in ALL_FEEDS}
    tables |= {t: spark.read.parquet(f"{folder}/silver/{t}") for t in ("dim_country", "dim_marketing_source", "dim_operator")}
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def _fact_files(folder):
    return set(glob.glob(os.path.join(folder, "silver", "fact_traffic", "*", "*.parquet")))


def _all_files(folder):
    return {(f, os.path.getmtime(f)) for f in glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)}


def test_broken_off_run_is_completed(spark, tmp_path):
    nothing = FeedTables(**{FIELD_OF_FEED[f.name]: spark.createDataFrame([], f.table_schema()) for f in ALL_FEEDS})
    warehouse = Warehouse(spark, nothing, str(tmp_path), RUN_TS)
    warehouse.ingest(landing_frame(spark, FILES), ("routy",))
    warehouse.store_feed("routy")  # and no further
    assert warehouse.refresh(("manual",)).fact.count() == 6
