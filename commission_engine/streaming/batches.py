"""Per-batch folders: idempotent micro-batch output and reading it back."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from commission_engine.sources.tables import is_missing_path

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: str | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``root`` (replacing it).

    ``partition_by`` adds a second partition level inside the batch folder so
    that readers filtering on it (e.g. by event day) skip other partitions.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(root, f"{BATCH_COL}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None, upto: int | None = None) -> DataFrame:
    """All batches of the table at ``root`` (optionally only ids < ``before`` or <= ``upto``).

    ``schema`` is the table's schema without the batch column. A table with no
    batch yet is empty.
    """
    full = T.StructType([f for f in schema.fields if f.name != BATCH_COL]
                        + [T.StructField(BATCH_COL, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], full)
        raise
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    if upto is not None:
        df = df.where(F.col(BATCH_COL) <= upto)
    return df


def file_stream(spark: SparkSession, path: str, schema: T.StructType | str,
                files_per_batch: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (any depth), oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(path)
