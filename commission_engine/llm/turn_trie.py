"""A trie of conversations: one node for each different beginning that they have.

Conversations that share their first turns share those nodes, so the trie shows how
much of a log is repeated and where conversations part.

The trie is a burst trie. Each turn gets an id (a digest of its role and text), and a
conversation becomes the string of its turns' ids. Equal conversations are put
together first. Containers hold the conversations below a trie head, at first all of
them below the root. A container with too many turns bursts: its conversations are
dealt to new containers by the id of the next turn in which they differ. Once all
containers are small, Spark spreads them over tasks, and each task sorts a container
and sweeps it in order, closing a node as soon as a conversation leaves it. The nodes
above the containers are summed up from them.

Memory: a task holds the nodes of one container, at most ``most_turns`` of them, or one
conversation's if that is longer. A conversation repeated any number of times counts
as one; the ids of its copies are hashed as they pass by.

Odd input: a null role or text is an empty one; turns with the same number count each,
in the order of their ids; a row without a turn number adds no turn but makes its
conversation known, and one without any turn ends at the root; rows without a
conversation id are left out; an empty table gives no node, not even a root; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from commission_engine.session import durable_dir

# A turn's id: 16 bytes of digest, then the length of its text in bytes as 4 bytes.
ID_BYTES = 20
MOST_TURNS = 50_000
_NO_IDS = hashlib.sha256().hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
COLUMNS = [column.split()[0] for column in _NODE.split(", ")]


def turn_id() -> Column:
    """Id of a turn as hexadecimal digits; equal roles and texts have equal ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(content.cast("binary")), F.lpad(F.lower(F.hex(F.octet_length(text))), 8, "0"))


def turn_strings(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the ids of all turns of a conversation, one after the other."""
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.when(F.col("turn").isNotNull(), F.struct("turn", turn_id().alias("id"))).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))  # which leaves nulls out
    return known.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["id"], "")).alias("turns"))


def _distinct_strings(strings: DataFrame) -> DataFrame:
    """``(turns, part, convs, first_id, ids)``: conversations put together if they are equal.

    ``ids`` joins the ids of those from one range of ids; ranges follow each other by
    ``part``. However many copies a conversation has, no task gathers more than a range.
    """
    ranged = strings.repartitionByRange("conv_id").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    return ranged.groupBy("turns", "part").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("first_id"),
                                               ids.alias("ids"))


@pandas_udf(IntegerType())
def shared_bytes(left: pd.Series, right: pd.Series) -> pd.Series:
    """Length in bytes of the turns that two conversations share at their beginning."""
    return pd.Series([_shared(a, b) * ID_BYTES for a, b in zip(left, right)], dtype="int32")


def _shared(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b)) // ID_BYTES
    if a[:most * ID_BYTES] == b[:most * ID_BYTES]:
        return most
    low, high = 0, most  # the first ``low`` turns are shared, the first ``high`` aren't
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * ID_BYTES:middle * ID_BYTES] == b[low * ID_BYTES:middle * ID_BYTES]:
            low = middle
        else:
            high = middle
    return low


def _head(length: str = "head_bytes") -> Column:
    """Turns that a container's conversations share: its head."""
    return F.substring("turns", F.lit(1), F.col(length))


def burst(strings: DataFrame, most_turns: int) -> DataFrame:
    """Add ``head_bytes``, the length of the head whose container holds the conversation.

    Conversations that end above all containers get a length beyond their own.
    """
    settled, open_ = None, strings.withColumn("head_bytes", F.lit(0))
    while True:
        inside = open_.where(F.length("turns") >= F.col("head_bytes"))
        sizes = (inside.groupBy(_head().alias("head"))
                 .agg(F.sum(F.length("turns") / ID_BYTES + 1).alias("size"), F.min("turns").alias("low"),
                      F.max("turns").alias("high"))
                 .where((F.col("size") > most_turns) & (F.col("low") != F.col("high")))
                 .select("head", (shared_bytes("low", "high") + ID_BYTES).alias("burst_to")).checkpoint(eager=True))
        if sizes.isEmpty():
            return open_ if settled is None else settled.unionByName(open_)
        marked = open_.join(sizes, _head() == sizes["head"], "left")
        whole = marked.where("burst_to is null").drop("head", "burst_to")
        settled = whole if settled is None else settled.unionByName(whole)
        open_ = (marked.where("burst_to is not null").withColumn("head_bytes", F.col("burst_to"))
                 .drop("head", "burst_to").checkpoint(eager=True))


class _Node:
    __slots__ = ("conv_id", "convs", "children", "leaves", "saved", "ends", "below")

    def __init__(self):
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.below = None, []


class _Sweep:
    """Nodes of one container, from its conversations in sorted order."""

    def __init__(self, head_bytes: int):
        self.top = head_bytes // ID_BYTES
        self.turns, self.path, self.rows = b"", [_Node()], []

    def add(self, turns: bytes, convs: int, first_id: int, ids: str) -> None:
        self._close(max(_shared(self.turns, turns), self.top))
        self.turns = turns
        while self.top + len(self.path) <= len(turns) // ID_BYTES:
            self.path.append(_Node())
        node = self.path[-1]
        node.ends = node.ends or hashlib.sha256()
        node.ends.update((("," if node.convs else "") + ids).encode())
        node.convs += convs
        node.conv_id = first_id if node.conv_id is None else min(node.conv_id, first_id)

    def _close(self, depth: int) -> None:
        """Close all nodes deeper than ``depth``."""
        while self.top + len(self.path) - 1 > depth:
            node, at = self.path.pop(), self.top + len(self.path)
            self._sum_up(node, at)
            above = self.path[-1]
            above.convs += node.convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.children, above.leaves, above.saved = (above.children + 1, above.leaves + node.leaves,
                                                         above.saved + node.saved)
            above.below.append(self._row(node, at))

    def _sum_up(self, node: _Node, depth: int) -> None:
        node.leaves = node.leaves or 1
        if depth:
            size = int.from_bytes(self.turns[depth * ID_BYTES - 4:depth * ID_BYTES], "big")
            node.saved += (node.convs - 1) * size
        for row in node.below:
            row[2] = node.conv_id
        self.rows += node.below
        node.below = []

    @staticmethod
    def _row(node: _Node, depth: int) -> list:
        return [node.conv_id, depth, None, node.convs, node.children, node.leaves, node.saved,
                node.ends.hexdigest() if node.ends else _NO_IDS, None]

    def finish(self) -> list[list]:
        """Rows of all nodes; the top one comes last, with its turns."""
        self._close(self.top)
        self._sum_up(self.path[0], self.top)
        top = self._row(self.path[0], self.top)
        top[-1] = self.turns[:self.top * ID_BYTES]
        return [*self.rows, top]


def _sweep_containers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary()]

    def rows() -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*sweep.finish()), kinds)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([container[1]] * len(columns[0]))],
                                          names=[*COLUMNS, "top", "ended"])

    sweep, container = None, None
    for batch in batches:
        for turns, convs, first_id, ids, head_bytes, ended in zip(*(c.to_pylist() for c in batch.columns)):
            if container != (turns[:head_bytes], ended):
                if sweep is not None:
                    yield rows()
                sweep, container = _Sweep(head_bytes), (turns[:head_bytes], ended)
            sweep.add(turns, convs, first_id, ids)
    if sweep is not None:
        yield rows()


def _with_ancestors(nodes: DataFrame, column: str) -> DataFrame:
    """Repeat each row for the beginnings ``above`` of its turns, from the root to all but itself."""
    lengths = F.sequence(F.lit(0), F.length(column) - ID_BYTES, F.lit(ID_BYTES))
    return (nodes.where(F.length(column) > 0).withColumn("length", F.explode(lengths))
            .withColumn("above", F.substring(column, F.lit(1), F.col("length"))))


def _nodes_above(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes above all containers, with their turns as ``top``.

    ``tops`` are the containers' top nodes, ``ended`` those of conversations that end above.
    """
    sums = [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens")]
    finals = ended.select(F.col("top").alias("turns"), "n_convs", "conv_id", F.lit(0).alias("n_leaves"),
                          F.lit(0).alias("saved_tokens"), "ends_sha256")
    columns = ["n_convs", "conv_id", "n_leaves", "saved_tokens"]
    # Each container or final turn counts for all nodes above it; a final turn for its own as well.
    above = _with_ancestors(tops, "top").select("above", F.substring("top", F.lit(1), F.col("length") + ID_BYTES).alias("child"), *columns)
    above = above.unionByName(_with_ancestors(finals, "turns").select(
        "above", F.substring("turns", F.lit(1), F.col("length") + ID_BYTES).alias("child"), *columns))
    above = above.unionByName(finals.select(F.col("turns").alias("above"), F.lit(None).cast("binary").alias("child"), *columns))
    nodes = (above.groupBy("above", "child").agg(*sums).groupBy("above")
             .agg(*sums, F.count("child").alias("n_children")))
    nodes = nodes.join(finals.select(F.col("turns").alias("above"), "ends_sha256"), "above", "left")
    size = F.when(F.length("above") > 0, F.conv(F.hex(F.substring("above", -4, 4)), 16, 10).cast("long")).otherwise(0)
    nodes = nodes.withColumn("own", (F.col("n_convs") - 1) * size).checkpoint(eager=True)
    inner = _with_ancestors(nodes.select(F.col("above").alias("node"), "own"), "node").select("above", "own")
    saved = inner.groupBy("above").agg(F.sum("own").alias("inner"))
    return nodes.join(saved, "above", "left").select(
        "conv_id", (F.length("above") / ID_BYTES).cast("long").alias("depth"), "n_convs", "n_children", "n_leaves",
        (F.col("saved_tokens") + F.col("own") + F.coalesce("inner", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"), F.col("above").alias("top"))


def build_trie(turns: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, turn, role, text)``.

    * ``conv_id``         smallest id of the conversations that pass the node
    * ``depth``           number of turns up to it; the root has none
    * ``parent_conv_id``  ``conv_id`` of the node above; null for the root
    * ``n_convs``, ``n_children``  conversations that pass it, nodes right below it
    * ``n_leaves``        nodes without children at or below it
    * ``saved_tokens``    bytes of text that sharing saves at and below it
    * ``ends_sha256``     SHA-256 of the ids of the conversations that end at it,
      ascending and joined by commas
    """
    durable_dir(turns.sparkSession)
    strings = burst(_distinct_strings(turn_strings(turns)).checkpoint(eager=True), most_turns)
    # Conversations that end above all containers are swept as containers of their own.
    ended = F.length("turns") < F.col("head_bytes")
    swept = (strings.withColumn("ended", ended).withColumn("head_bytes", F.least("head_bytes", F.length("turns")))
             .repartition(_head()).sortWithinPartitions("turns", "part")
             .select("turns", "convs", "first_id", "ids", "head_bytes", "ended")
             .mapInArrow(_sweep_containers, _NODE + ", top binary, ended boolean").checkpoint(eager=True))
    tops = swept.where("top is not null and not ended").drop("ended")
    above = _nodes_above(tops, swept.where("ended")).checkpoint(eager=True)
    heads = tops.drop("parent_conv_id").unionByName(above)
    parents = above.select(F.col("top").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    up = F.when(F.length("top") > 0, F.substring("top", F.lit(1), F.length("top") - ID_BYTES))
    return (swept.where("top is null").select(*COLUMNS)
            .unionByName(heads.join(parents, up == F.col("parent"), "left").select(*COLUMNS)))
