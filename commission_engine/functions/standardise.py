"""One number type for every measure of a delivered table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast every integer column to double, in one projection."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name)
                       if isinstance(f.dataType, INTEGER_TYPES) else F.col(f.name)
                       for f in df.schema.fields])
