"""The trie of conversations: which openings they share, and what sharing them would save.

Each distinct sequence of first turns is a node. Its members, its parent and its own numbers come from
grouping; only sums over subtrees need the order of the tree. They are found by time-forward
processing: nodes are sorted by depth, deepest first, and each sends the total of its subtree to its
parent through a priority queue, from which the parent takes it when its turn comes. The queue
keeps a bounded number of messages in memory and the rest in sorted files.

The tree is cut where a subtree holds at most a small share of all turns. Each such subtree is a
shard that one task processes. Their roots' totals, added up per parent, then feed the same process
over the few nodes above them. Nodes with a single member have known sums and never enter a queue.

A node is known by two 64-bit hashes of all turns that lead to it. They combine so that a long
conversation can be hashed in parts by several tasks.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import stored
from wearwatch.operators.ranges import ranged_row_number


@dataclass(frozen=True)
class TrieConfig:
    """Subtrees with at most one part in `shards` of all turns form shards; a task hashes at most
    `segment` turns of a conversation, and a queue holds `queue_items` messages in memory."""

    shards: int = 256
    segment: int = 100_000
    queue_items: int = 500_000


class SpillingQueue:
    """A priority queue of tuples that writes sorted files once it holds more than `limit` items."""

    def __init__(self, limit: int):
        self._limit = limit
        self._heap: list[tuple] = []
        self._heads: list[tuple] = []  # (smallest item left, number of the file, the file's other items)
        self._files = 0

    def push(self, item: tuple) -> None:
        heappush(self._heap, item)
        if len(self._heap) > self._limit:
            self._spill()

    def _spill(self) -> None:
        # the folder in which Spark lets this executor spill; the file vanishes with the task
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        file = tempfile.TemporaryFile(dir=folder)
        self._heap.sort()
        for k in range(0, len(self._heap), 10_000):
            pickle.dump(self._heap[k:k + 10_000], file)
        self._heap = []
        file.seek(0)
        self._files += 1
        self._advance(self._files, self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, number: int, items: Iterator[tuple]) -> None:
        if (item := next(items, None)) is not None:
            heappush(self._heads, (item, number, items))

    def smallest(self) -> tuple | None:
        return min((q[0] for q in (self._heap, [h[0] for h in self._heads[:1]]) if q), default=None)

    def pop(self) -> tuple:
        if self._heads and (not self._heap or self._heads[0][0] <= self._heap[0]):
            item, number, items = heappop(self._heads)
            self._advance(number, items)
            return item
        return heappop(self._heap)


def _pass_totals(limit: int):
    """Nodes arrive deepest first; each leaves with the sums over its subtree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(limit)
        for batch in batches:
            leaves, saved = [], []
            for depth, a, b, up_a, up_b, n, s, top in zip(*(c.to_pylist() for c in batch.columns)):
                while (message := queue.smallest()) is not None and message[:3] == (-depth, a, b):
                    queue.pop()
                    n, s = n + message[3], s + message[4]
                leaves.append(n)
                saved.append(s)
                if not top:
                    queue.push((1 - depth, up_a, up_b, n, s))
            yield pa.record_batch([*(batch.column(c) for c in ("a", "b", "up_a", "up_b", "top")),
                                   pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                                  ["a", "b", "up_a", "up_b", "top", "n_leaves", "saved_tokens"])
    return run


def _subtree_sums(nodes: DataFrame, config: TrieConfig) -> DataFrame:
    """Time-forward processing within each partition of `nodes`, which whole shards share."""
    return (nodes.select("depth", "a", "b", "up_a", "up_b", "leaves", "saved", "top")
            .sortWithinPartitions(F.desc("depth"), "a", "b")
            .mapInArrow(_pass_totals(config.queue_items),
                        "a long, b long, up_a long, up_b long, top boolean, n_leaves long, saved_tokens long"))


def _paths(turns: DataFrame, config: TrieConfig) -> DataFrame:
    """Every turn with its place (depth), the hashes of its node and its parent, and its conversation's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("t1"),
        F.xxhash64(F.lit(1), text, role).alias("t2"), F.octet_length(text).cast("long").alias("n_bytes"))
    steps = ranged_row_number(stored(slim), "conv_id", ["turn", "t1", "t2"], "depth").select(
        "conv_id", "depth", "n_bytes", F.xxhash64("depth", "t1", "t2").alias("s1"), F.xxhash64("t2", "t1", "depth").alias("s2"),
        F.floor((F.col("depth") - 1) / config.segment).alias("segment"))
    steps = stored(steps)
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    long = steps.where(F.col("depth") == config.segment + 1).select("conv_id")
    earlier = (steps.join(long, "conv_id", "left_semi").groupBy("conv_id", "segment")
               .agg(F.bit_xor("s1").alias("s1"), F.bit_xor("s2").alias("s2"))
               .select("conv_id", "segment", F.bit_xor("s1").over(before).alias("e1"), F.bit_xor("s2").over(before).alias("e2")))
    inside = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    run = (steps.withColumns({"r1": F.bit_xor("s1").over(inside), "r2": F.bit_xor("s2").over(inside)})
           .join(earlier, ["conv_id", "segment"], "left").join(lengths, "conv_id"))
    a = F.col("r1").bitwiseXOR(F.coalesce("e1", F.lit(0)))
    b = F.col("r2").bitwiseXOR(F.coalesce("e2", F.lit(0)))
    return stored(run.select("conv_id", "depth", "length", "n_bytes", a.alias("a"), b.alias("b"),
                             a.bitwiseXOR(F.col("s1")).alias("up_a"), b.bitwiseXOR(F.col("s2")).alias("up_b")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node: checksum of the ids that end there. Ids are joined by ranges of 4,096 first, so that
    a node at which very many conversations end costs its task few rows."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("a", "b", F.shiftright("conv_id", 12).alias("range")).agg(ids.alias("ids"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "range")
            .mapInArrow(_digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, config: TrieConfig = TrieConfig()) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, turn, role, text).

    conv_id: smallest member; depth: number of turns; parent_conv_id: the parent's conv_id (null for
    the root); n_convs: conversations that start so; n_children; n_leaves: childless nodes in the subtree;
    saved_tokens: bytes of text that its members repeat, summed over the subtree; ends_sha256: checksum
    of the ids of conversations that end there.

    Turns are taken in the order of `turn`, nulls first, and ties in an order fixed by their content. Null
    roles and texts are empty ones; turns without a conversation are left out; repeated rows are turns
    of their own. `conversations` (conv_id) may name conversations without turns, which end at the
    root. Without any conversation there is no node.
    """
    ship_package(turns.sparkSession)
    paths = _paths(turns, config)
    members = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        members = members.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
    members = stored(members)
    none = F.lit(0).cast("long")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("a"), none.alias("b"), none.alias("depth"), "n_convs", "conv_id", F.lit(None).cast("long").alias("up_a"),
        F.lit(None).cast("long").alias("up_b"), none.alias("n_bytes"), F.lit(2**62).alias("turns"))
    nodes = stored(paths.groupBy("a", "b").agg(
        F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("up_a").alias("up_a"),
        F.max("up_b").alias("up_b"), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns"),
    ).union(root))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    known = stored(nodes.join(children, ["a", "b"], "left").withColumns({
        "n_children": F.coalesce("n_children", none),
        "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(F.col("single")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}).drop("single"))

    most = paths.count() / config.shards
    shared = known.where("n_convs > 1 OR depth = 0")
    above, below = shared.where(F.col("turns") > most), shared.where(F.col("turns") <= most)
    flagged = paths.join(above.select("a", "b", F.lit(True).alias("above")), ["a", "b"], "left")
    shard = flagged.groupBy("conv_id").agg(F.min(F.when(F.col("above").isNull(), F.struct("depth", "a"))).alias("shard"))
    dealt = (below.join(shard, "conv_id").withColumn("top", F.col("depth") == F.col("shard.depth"))
             .repartition("shard"))
    sums = stored(_subtree_sums(dealt, config))
    hung = sums.where("top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    crown = above.join(hung, ["a", "b"], "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("more_leaves", none), "saved": F.col("saved") + F.coalesce("more_saved", none),
        "top": F.col("depth") == 0})
    sums = sums.union(_subtree_sums(crown.repartition(1), config)).select("a", "b", "n_leaves", "saved_tokens")

    ends = paths.where("depth = length").select("a", "b", "conv_id").union(
        members.join(paths.select("conv_id"), "conv_id", "left_anti").select(none, none, "conv_id"))
    parents = known.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(sums, ["a", "b"], "left").join(_end_digests(ends), ["a", "b"], "left")
            .join(parents, ["up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", none).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
