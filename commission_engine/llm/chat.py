"""Chat formatting of logged conversations, without their earlier snapshots.

Chat services log a conversation again after every turn, so a log holds many
conversations that are merely the beginning of a longer one. Each turn gets a
rolling hash of all turns up to it. A conversation whose last hash equals the
hash of an inner turn of another one is a snapshot and is dropped by an anti-join;
of conversations that are equal throughout, the smallest id stays. What is left
is rendered with role markers.

A conversation of any length is worked on in parts of ``PART_TURNS`` turn numbers:
hashes are combined per part first, and so is the text. Only the finished text of a
conversation is in one place, as a single value of at most 2 GB.

Everything is DataFrame functions.

Odd input: rows without a conversation id or turn number belong nowhere and are
left out; a null role or text is rendered as an empty one but differs from it
when conversations are compared; a row that repeats another one counts once;
different rows with the same turn number count as one turn, rendered in the order
of their roles and texts; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 256


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, p1, p2)``: two 64-bit hashes of all turns up to each one."""
    # A hash treats null like nothing at all, so whether a value is there is hashed as well.
    content = [F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = (turns.where("conv_id is not null and turn is not null")
              .select("conv_id", "turn", F.expr(f"turn div {PART_TURNS}").alias("part"),
                      F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content).alias("h2"))
              .distinct())
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(b)
                                              for x, b in (("x1", "b1"), ("x2", "b2"))])
    inside = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    rolled = hashed.select("conv_id", "part", "turn", F.bit_xor("h1").over(inside).alias("r1"),
                           F.bit_xor("h2").over(inside).alias("r2")).distinct()
    return rolled.join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", F.col("r1").bitwiseXOR(F.col("b1")).alias("p1"),
        F.col("r2").bitwiseXOR(F.col("b2")).alias("p2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id)`` of the conversations that no other one begins with."""
    prefixes = turn_prefixes(turns)
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("turn", "p1", "p2")).alias("last"))
    same = whole.groupBy("last.turn", "last.p1", "last.p2").agg(F.min("conv_id").alias("conv_id"))
    inner = (prefixes.join(whole, "conv_id").where(F.col("turn") < F.col("last.turn"))
             .select("turn", "p1", "p2").distinct())
    return same.join(inner, ["turn", "p1", "p2"], "left_anti").select("conv_id")


def render_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, chat)`` of every maximal conversation.

    Each turn becomes ``<|im_start|>role``, a line break, the text and
    ``<|im_end|>``.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("turn is not null").distinct()
    kept = rows.join(maximal_conversations(turns), "conv_id", "left_semi")
    one = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("")), F.lit("\n"),
                   F.coalesce("text", F.lit("")), F.lit("<|im_end|>"))
    parts = (kept.groupBy("conv_id", F.expr(f"turn div {PART_TURNS}").cast("long").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", one.alias("one")))).alias("turns"))
             .select("conv_id", F.size("turns").alias("n"), F.struct("part", F.array_join("turns.one", "\n").alias("text")).alias("part")))
    return parts.groupBy("conv_id").agg(
        F.sum("n").cast("int").alias("n_turns"),
        F.array_join(F.array_sort(F.collect_list("part"))["text"], "\n").alias("chat"))
