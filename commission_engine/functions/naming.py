"""Snake-case normalisation of column names.

Feeds arrive with CamelCase or snake_case headers; the loader binds columns by
their normalised name: an underscore goes before every upper-case letter that
is not the first character, then everything is lower-cased. Nothing is
trimmed and repeated underscores are kept (``ID`` -> ``i_d``,
``Raw_Earnings`` -> ``raw__earnings``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Position before an upper-case ASCII letter, except at the start of the name.
_BEFORE_UPPER = r"(?<!^)(?=[A-Z])"


def snake_case(name: str) -> str:
    """Normalise one column name (schema-level, runs on the driver)."""
    return re.sub(_BEFORE_UPPER, "_", name).lower()


def snake_case_col(name: Column) -> Column:
    """The same normalisation as a column expression over header text."""
    return F.lower(F.regexp_replace(name, _BEFORE_UPPER, "_"))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its snake-case form."""
    return df.toDF(*[snake_case(c) for c in df.columns])
