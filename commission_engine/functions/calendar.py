"""Calendar date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """0-6 with Sunday as 0 (Spark's ``dayofweek`` gives Sunday as 1)."""
    return F.dayofweek(d) - 1


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(0, 6)


def date_parts(d: Column) -> list[Column]:
    return [F.year(d).alias("year"), F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"), day_of_week(d).alias("day_of_week"),
            is_weekend(d).alias("is_weekend")]
