"""Global row numbering: 1..n over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned and sorted on the full ordering key
(Spark samples the key to balance the ranges), each row takes its position
inside its partition, and a partition's offset is the number of rows in all
earlier partitions. Only the per-partition counts (one row per partition)
are combined, and they are broadcast; the row data is never gathered.

The sorted, position-tagged rows are checkpointed to the cluster's shared
checkpoint folder before the counts are taken, so a re-executed task cannot
see a different range split than the one the counts came from.

``number_expanded`` numbers rows that are still packed as lists, so that only the
packed rows are shuffled and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.session import durable_dir


def number_rows(df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (a list of sort columns).

    ``order`` should identify rows uniquely (e.g. after ``distinct``) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    durable_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    staged = staged.checkpoint(eager=True)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + local + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def number_expanded(df: DataFrame, part: Column, before: list[str], values: str, value_col: str, after: list[str],
                    id_col: str) -> DataFrame:
    """Replace the list ``values`` by one row per entry and number all rows 1..n in ``id_col``.

    The order is ``before``, the entry (as ``value_col``), then ``after``, ascending with
    nulls last. Rows equal in ``before`` must hold the same sorted list. ``part`` must
    not fall as rows go on in this order, and should have few rows per value, as each
    value is numbered in one task; only the row counts per value are ordered globally.
    """
    def order(columns: list[str]) -> list[Column]:
        return [F.col(c).asc_nulls_last() for c in columns]

    n = F.size(values).cast("long")
    df = df.withColumn("_part", part)
    parts = df.groupBy("_part").agg(F.sum(n).alias("_rows"))
    # One row per part: a bounded table, safe to order globally and broadcast.
    earlier = Window.orderBy(F.col("_part").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("_part").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    rows = Window.partitionBy("_part").orderBy(*order([*before, *after]))
    groups = Window.partitionBy("_part").orderBy(*order(before))  # up to the last row of the group
    placed = df.select("*", F.row_number().over(rows).alias("_row"), F.rank().over(groups).alias("_first"),
                       F.count(F.lit(1)).over(groups).alias("_last"), F.sum(n).over(groups).alias("_upto"))
    # Each entry of a group's list comes with all rows of the group before the next entry does.
    size = F.col("_last") - F.col("_first") + 1
    start = F.col("_offset") + F.col("_upto") - size * n + F.col("_row") - F.col("_first") + 1
    placed = placed.join(F.broadcast(offsets), F.col("_part").eqNullSafe(F.col("_of")))
    return placed.select(*before, *after, start.alias("_start"), size.alias("_size"),
                         F.posexplode(values).alias("_entry", value_col)).select(
        *before, value_col, *after, (F.col("_start") + F.col("_entry") * F.col("_size")).cast("long").alias(id_col))
