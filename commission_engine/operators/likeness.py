"""Joining names that are almost the same.

Two names are alike if few single-character edits (insertions, deletions,
replacements) turn one into the other, relative to their length. Comparing
every name with every other would be a cross join. Instead, the join rests on
this: if ``d`` edits are allowed and one name is cut into ``d + 1`` segments,
at least one segment occurs unchanged in the other name, close to its old
place. So names only meet on equal segments, and the exact distance is computed
for the pairs that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_form(name: Column) -> Column:
    """The name in lower case, letters and decimal digits only."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _segment_keys(names: DataFrame, per_edit: int) -> DataFrame:
    """Each name's segments, for every number of edits that a partner may allow.

    The partner's length decides as well: it is at most ``length + edits``.
    """
    edits = (names.withColumn("len", F.length("right"))
             .withColumn("edits", F.expr(f"explode(sequence(len div {per_edit}, len div {per_edit - 1}))"))
             .withColumn("segment", F.expr("explode(sequence(0, edits))")))
    start = "(segment * len) div (edits + 1)"
    text = F.expr(f"substring(right, {start} + 1, ((segment + 1) * len) div (edits + 1) - {start})")
    return edits.select("right", "len", "edits", "segment", text.alias("text"))


def _lookup_keys(names: DataFrame, per_edit: int) -> DataFrame:
    """Where a partner's segments may occur in each name, for every length of the partner.

    A segment moves by at most the edits in front of it, and what lies behind it
    must make up for the difference in length; this leaves few places.
    """
    sized = (names.withColumn("own", F.length("left"))
             .withColumn("len", F.expr(f"explode(sequence(own - own div {per_edit}, own + own div {per_edit - 1}))"))
             .withColumn("edits", F.expr(f"greatest(own, len) div {per_edit}"))
             .where("len > 0 and abs(own - len) <= edits")
             .withColumn("segment", F.expr("explode(sequence(0, edits))"))
             .withColumn("start", F.expr("(segment * len) div (edits + 1)"))
             .withColumn("size", F.expr("((segment + 1) * len) div (edits + 1) - start"))
             .withColumn("low", F.expr("greatest(0, start - segment, start + own - len - (edits - segment))"))
             .withColumn("high", F.expr("least(own - size, start + segment, start + own - len + (edits - segment))"))
             .where("low <= high")
             .withColumn("at", F.expr("explode(sequence(low, high))")))
    return sized.select("left", "len", "edits", "segment", F.expr("substring(left, at + 1, size)").alias("text")).distinct()


def alike_names(left: DataFrame, right: DataFrame, per_edit: int = 5) -> DataFrame:
    """``(left, right, distance)`` of all pairs of alike names.

    ``left`` and ``right`` hold one column each, of that name. One edit is
    allowed for every ``per_edit`` characters (2 at least) of the longer name.
    Null and empty names are like nothing.
    """
    left, right = (df.where(F.length(c) > 0).distinct() for df, c in ((left, "left"), (right, "right")))
    met = (_lookup_keys(left, per_edit).join(_segment_keys(right, per_edit), ["len", "edits", "segment", "text"])
           .select("left", "right", "edits").distinct())
    return (met.withColumn("distance", F.levenshtein("left", "right"))
            .where("distance <= edits").select("left", "right", "distance"))
