"""Delivered-lines tables of the seven feeds.

Each feed table holds one row per data line of a delivered file, tagged with
the file's base name (``filename``) and arrival time (``landed_at``). Column
names are normalised to snake case on read, as the loader binds them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.feeds import (CENTRAL_MAPPING, DEALS, MANUAL, ROUTY, SCRAPERS, VOLUUM,
                                     VOLUUM_MAPPER, Feed)
from commission_engine.functions.naming import snake_case_columns
from commission_engine.functions.standardise import widen_integers


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Scan one feed table under ``root``; columns in snake case, integers as doubles.

    The event time stays text here: cleaning reads it with a file-name fallback.

    A missing optional feed gives a typed empty frame. A missing required feed,
    or one without all of its columns, is an error, as is any other failed read.
    """
    path = os.path.join(root, f"{feed.table}.parquet")
    try:
        df = widen_integers(snake_case_columns(spark.read.parquet(path)))
    except AnalysisException as error:
        if feed.optional and is_missing_path(error):
            return spark.createDataFrame([], feed.table_schema())
        raise
    absent = [c for c in feed.columns if c not in df.columns]
    if absent and not feed.optional:
        raise ValueError(f"{feed.table} lacks the columns {', '.join(absent)}")
    # Bind by name; columns that an optional feed lacks are NULL.
    df = df.select(*[c if c in df.columns else _null_of(field)
                     for c, field in ((f.name, f) for f in feed.table_schema().fields)])
    return df


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is there, not because it can't be read."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _null_of(field):
    return F.lit(None).cast(field.dataType).alias(field.name)


# Attribute names of the seven tables and the feed each holds.
TABLE_FIELDS = {"traffic": ROUTY, "manual": MANUAL, "scrapers": SCRAPERS, "clicks": VOLUUM,
                "deals": DEALS, "brand_map": VOLUUM_MAPPER, "operator_map": CENTRAL_MAPPING}
FIELD_OF_FEED = {feed.name: field for field, feed in TABLE_FIELDS.items()}


class FeedTables:
    """The seven delivered-lines tables of one warehouse.

    Tables are given as DataFrames or read on first use through ``loader``, so
    a query scans (and infers the schema of) only the tables it needs.
    """

    def __init__(self, loader: Callable[[Feed], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_FIELDS)
        if unknown:
            raise TypeError(f"unknown feed tables: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_FIELDS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"no {name} table given")
            frames[name] = loader(TABLE_FIELDS[name])
        return frames[name]

    def by_feed(self) -> Mapping[str, DataFrame]:
        """The tables keyed by feed name (read on first use)."""
        return _ByFeed(self)

    def replace(self, **frames: DataFrame) -> "FeedTables":
        return FeedTables(self._loader, **{**self._frames, **frames})


class _ByFeed(Mapping):
    def __init__(self, tables: FeedTables):
        self._tables = tables

    def __getitem__(self, feed: str) -> DataFrame:
        return getattr(self._tables, FIELD_OF_FEED[feed])

    def __iter__(self):
        return iter(FIELD_OF_FEED)

    def __len__(self) -> int:
        return len(FIELD_OF_FEED)


def load_feeds(spark: SparkSession, root: str) -> FeedTables:
    """All seven feed tables under ``root`` (``<table>.parquet`` each), read on first use."""
    return FeedTables(loader=lambda feed: read_feed(spark, root, feed))
