"""Hashed keys: surrogate keys, delivery ids and row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for a missing value inside a row fingerprint.
NULL_TOKEN = "nan"


def surrogate_key(natural_key: Column) -> Column:
    """Lower-case hex MD5 of a natural key; NULL stays NULL."""
    return F.md5(natural_key)


def delivery_id(feed: str | Column, filename: Column) -> Column:
    """``source_id``: MD5 of the feed name followed by the file's base name.

    It identifies one delivered file; a corrected file with the same name gets
    the same id and replaces the earlier rows.
    """
    feed_col = F.lit(feed) if isinstance(feed, str) else feed
    return F.md5(F.concat(feed_col, filename))


def row_fingerprint(*cols: Column) -> Column:
    """MD5 of the row's values as text, concatenated without separator.

    Numbers use Spark's text form of a double (shortest round-trip digits,
    ``.0`` for whole numbers, E notation from 1e7 and below 1e-3); NULL is
    ``nan``.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat(*parts))
