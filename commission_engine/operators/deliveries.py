"""Deliveries: which rows of a feed currently count.

A file delivered again under the same name replaces its earlier delivery, but
the earlier rows stay in the delivered-lines table. "Current" rows are, for
each file name, the rows of its latest ``landed_at``.

The arrival that counts is found with a grouped aggregate (one row per file
name, partially aggregated before the shuffle) and applied with a broadcast
left-semi join, so the wide event rows are never shuffled by file name. The
broadcast is asked for: the planner takes the per-file table to be as large as
the rows it comes from, and would shuffle all rows of a large feed before it
learned better. A million file names take about 100 MB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rows_of(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of the given deliveries (file name and arrival, at most one per file name)."""
    return df.join(F.broadcast(deliveries), deliveries.columns, "left_semi")


def current_rows(df: DataFrame, file_col: str = "filename", time_col: str = "landed_at") -> DataFrame:
    """Rows of the latest delivery of each file name; repeated lines kept."""
    latest = df.groupBy(file_col).agg(F.max(time_col).alias(time_col))
    return _rows_of(df, latest)


def first_rows(df: DataFrame, file_col: str = "filename", time_col: str = "landed_at") -> DataFrame:
    """Rows of the earliest delivery of each file name."""
    earliest = df.groupBy(file_col).agg(F.min(time_col).alias(time_col))
    return _rows_of(df, earliest)


def previous_rows(df: DataFrame, file_col: str = "filename", time_col: str = "landed_at") -> DataFrame:
    """Rows as they stood before each file's latest delivery.

    A file delivered several times counts by the delivery just before its
    latest; a file delivered once counts as it is.
    """
    ranked = (df.select(file_col, time_col).distinct()
              .withColumn("_rank", F.dense_rank().over(
                  Window.partitionBy(file_col).orderBy(F.col(time_col).desc()))))
    n = ranked.groupBy(file_col).agg(F.max("_rank").alias("_n"))
    chosen = (ranked.join(n, file_col)
              .where((F.col("_rank") == 2) | ((F.col("_n") == 1) & (F.col("_rank") == 1)))
              .select(file_col, time_col))
    return _rows_of(df, chosen)


def delivery_sizes(df: DataFrame, amount: str | None, file_col: str = "filename",
                   time_col: str = "landed_at") -> DataFrame:
    """One row per delivery (file name, arrival): line count and amount sum."""
    amount_sum = (F.sum(F.coalesce(F.col(amount), F.lit(0))) if amount
                  else F.lit(None).cast("double"))
    return df.groupBy(file_col, time_col).agg(F.count(F.lit(1)).alias("rows"),
                                              amount_sum.alias("amount"))
