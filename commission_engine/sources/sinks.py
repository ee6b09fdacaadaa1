"""Table sinks: append, replace by delivery, insert new keys, publish views.

Tables are Parquet folders. Cleaned, enriched and fact tables are partitioned
by ``source_id`` (one delivered file) and written with dynamic partition
overwrite: writing a file's rows replaces exactly that file's partition and
leaves every other file untouched, and an empty input deletes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.session import durable_dir
from commission_engine.sources.tables import is_missing_path

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` to the Parquet table at ``path``; ``mode`` is append, replace or fail."""
    df.write.mode(WRITE_MODES[mode]).parquet(path)


def replace_by_key(df: DataFrame, path: str, key: str = "source_id") -> None:
    """Delete the target rows of every key present in ``df``, then insert ``df``.

    The key names a group of rows (a delivered file), not a row. Rows with a
    NULL key fail the write: a NULL partition would replace all other NULL
    rows. Rows are rebalanced by key before writing: adaptive execution
    splits a very large delivery over several writers and packs small ones
    together, so partitions get few files and no task holds a hot delivery.
    """
    # Checked while writing (the job fails), not by a separate pass over the data.
    guarded = df.withColumn(key, F.when(F.col(key).isNull(), F.raise_error(
        F.lit(f"rows with NULL {key} cannot replace a delivery"))).otherwise(F.col(key)))
    (guarded.hint("rebalance", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def replace_keys(df: DataFrame, keys: DataFrame, path: str, key: str = "source_id") -> None:
    """Replace the target rows of every key in ``keys`` by those in ``df``, if any.

    Each key is stored with one marker row, so that a key which has no rows any
    more is emptied as well. ``read_rows`` leaves the markers out.
    """
    markers = keys.select(key).distinct().withColumn("is_row", F.lit(False))
    replace_by_key(df.withColumn("is_row", F.lit(True)).unionByName(markers, allowMissingColumns=True), path, key)


def read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table written by ``replace_keys``, or None when it does not exist yet."""
    table = read_table(spark, path)
    return None if table is None else table.where("is_row").drop("is_row")


# Partitions of a table whose rows are replaced by key.
KEY_PARTS = 16


def merge_by_key(spark: SparkSession, df: DataFrame, path: str, key: str) -> None:
    """Replace the rows of every key in ``df`` and keep those of other keys.

    For small tables such as dimensions. Keys are spread over partitions by hash, and
    only partitions of keys in ``df`` are written; their new files are complete before
    they take the place of the old ones. The rows come from a checkpoint in the shared
    checkpoint folder.
    """
    durable_dir(spark)
    df = df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")).checkpoint(eager=True)
    stored = read_table(spark, path, df.schema)
    if stored is not None:
        keys = df.select(F.col(key).alias("_key")).distinct()
        kept = (stored.join(df.select("part").distinct(), "part", "left_semi")
                .join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti"))
        df = df.unionByName(kept).checkpoint(eager=True)
    (df.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def insert_new_keys(spark: SparkSession, incoming: DataFrame, path: str, key: str) -> DataFrame:
    """Append only rows whose ``key`` the table does not hold yet.

    Existing rows never change. The key must be non-null and unique among the
    new rows. The new rows are checkpointed (in the shared checkpoint folder)
    before the append and returned, so the result still shows what this call
    added after the table has grown.
    """
    durable_dir(spark)
    existing = read_table(spark, path, incoming.schema)
    new = incoming if existing is None else incoming.join(existing.select(key), key, "left_anti")
    new = new.checkpoint(eager=True)
    problems = new.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    if problems.limit(1).count():
        raise ValueError(f"{key} must be unique and not null")
    if existing is None or not new.isEmpty():
        new.write.mode("append").parquet(path)
    return new


def publish_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Make each frame queryable in SQL under its name (computed on read)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
