"""Connected components of a large edge table, in a number of rounds that grows with its logarithm.

Rounds of two kinds alternate until nothing changes. In a *large* round every
node links its larger neighbours to the smallest node it knows; in a *small*
round it does so with its smaller neighbours. Chains shrink by about half each
time, and in the end each node is linked to the smallest node of its group.

A round is two grouped minimums and a join, so a node with very many
neighbours is never gathered in one place. Edges are written to the shared
checkpoint folder each round; the driver only reads one number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.session import durable_dir


def _round(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges(a, b)`` with a > b -> the same groups with shorter chains."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both if larger else edges
    least = known.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    moved = known.where("b > a") if larger else known
    linked = moved.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        linked = linked.unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def group_nodes(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(node, root)`` for every node that isn't itself the smallest of its group.

    Direction, repeats, self-links and nulls in ``edges`` don't matter: nulls
    and self-links are ignored. Nodes may be of any type that can be ordered.
    """
    durable_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_use"))
             .where("_use").drop("_use").distinct().checkpoint(eager=True))
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"))
    before = edges.agg(mark).first()
    while before[0]["n"]:
        edges = _round(_round(edges, larger=True), larger=False).checkpoint(eager=True)
        after = edges.agg(mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)``, the smallest node name of its component.

    A node without links is a component of its own.
    """
    roots = group_nodes(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))
