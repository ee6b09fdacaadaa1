"""Alias matching: a name matches a mapping row through either of two columns.

The mapping says "``variants`` is a regional name of ``operator``". A traffic
name matches a mapping row when it equals the variant *or* the canonical
name. An OR condition cannot be hashed, so Spark would run it as a nested
loop. Instead each mapping row is exploded into its distinct names and the
match becomes an equi-join on one key, which returns the same pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_keys(mapping: DataFrame, name_cols: tuple[str, str], keep: list[str],
               key: str = "_alias") -> DataFrame:
    """One row per mapping row and distinct non-null name in ``name_cols``."""
    names = F.array_distinct(F.array(*[F.col(c) for c in name_cols]))
    return (mapping.select(F.explode(names).alias(key), *keep)
            .where(F.col(key).isNotNull()))


def match_alias(left: DataFrame, left_col: str, mapping: DataFrame,
                name_cols: tuple[str, str], keep: list[str], how: str = "left",
                distinct: bool = False) -> DataFrame:
    """Join each left row to every mapping row one of whose names equals it.

    ``keep`` are the mapping columns added to the output. With ``distinct``
    the candidates are reduced to distinct ``keep`` values per name first.
    """
    key = "_alias"
    keys = alias_keys(mapping, name_cols, keep, key)
    if distinct:
        keys = keys.distinct()
    joined = left.join(keys, left[left_col] == keys[key], how)
    return joined.drop(key)
