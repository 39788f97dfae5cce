"""Trie of conversations: which prefixes they share, and how many tokens one shared computation saves.

Every distinct sequence of first turns is a node. Each conversation is a path of
nodes; a running hash over its turns names them, so equal prefixes get equal
names without comparing texts.

Totals over subtrees are found by time-forward processing. Conversations are
dealt out to shards with their whole paths. A shard sorts its nodes by reverse
level order, so that children come before parents, and reads them once: each
node's totals travel to its parent through a priority queue that spills to
disk. A node's own values are entered in one shard only, so the totals that the
shards found for a shared prefix add up to those of the whole trie.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.lineage import Scratch

WORD = r"[^\x20\x09-\x0D]+"

# Messages that a queue holds in memory.
QUEUED = 500_000

# Ids that are joined to one text at once.
JOINED = 100_000

# A node's name: its depth and two hashes of the turns up to it.
NODE = ["depth", "a", "b"]


class SpillingQueue:
    """Priority queue of tuples that keeps at most ``limit`` in memory.

    When it is full, it writes all in order to a temporary file of the task, from
    which they are read back one by one; the file goes with the queue.
    """

    def __init__(self, limit: int = QUEUED):
        self._limit, self._heap, self._runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            file = tempfile.TemporaryFile()
            for spilled in sorted(self._heap):
                pickle.dump(spilled, file)
            file.seek(0)
            self._heap = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Remove and return all items that begin with ``key`` or anything smaller, in order."""
        n = len(key)
        while True:
            spilled = self._runs and (not self._heap or self._runs[0][0] < self._heap[0])
            if not spilled and not self._heap:
                return
            if (self._runs[0][0] if spilled else self._heap[0])[:n] > key:
                return
            if spilled:
                item, _, file = heapq.heappop(self._runs)
                self._advance(file)
                yield item
            else:
                yield heapq.heappop(self._heap)


def shared_heads(turns: DataFrame, group: int = 20, max_head: int = 4) -> DataFrame:
    """Conversations whose first turns are those of the first conversation of their group.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversation c takes the
    first h original turns of conversation c - c % ``group``, with h = crc32(c) % ``max_head``,
    in place of its own first h. Returns ``conv_id``, ``place`` (from 1), ``role`` and
    ``text``; a conversation left without turns keeps one row whose place is null.

    Turns go by their number, nulls first, ties by role, then text. A null role or
    text counts as empty. Rows without ``conv_id`` belong to no conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = (turns.filter("conv_id is not null")
                .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
                .withColumn("place", F.row_number().over(order)).drop("turn"))
    head = F.crc32(F.col("conv_id").cast("string")) % max_head
    numbered = Scratch(turns.sparkSession).write(numbered, "turns")
    first = numbered.filter((F.col("conv_id") % group == 0) & (F.col("place") < max_head))
    convs = numbered.filter("place = 1").select(
        "conv_id", (F.col("conv_id") - F.col("conv_id") % group).alias("base"), head.alias("head"))
    heads = (convs.join(first.withColumnRenamed("conv_id", "base"), "base", "left")
             .withColumn("kept", F.coalesce(F.col("place") <= F.col("head"), F.lit(False))))
    taken = heads.select("conv_id", F.when(F.col("kept"), F.struct("place", "role", "text")).alias("turn"))
    own = numbered.filter(F.col("place") > head).select("conv_id", F.struct("place", "role", "text").alias("turn"))
    return taken.unionByName(own).select("conv_id", "turn.*")


def _paths(turns: DataFrame) -> DataFrame:
    """One row for each node on each conversation's path, the root first: its name, its
    parent's (``up_a``, ``up_b``), the words of its last text and whether the path ends there."""
    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    roots = turns.select("conv_id").distinct().select("conv_id", F.lit(0).alias("place"))
    content = turns.filter("place is not null").select(
        "conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(F.lit(1), "role", "text").alias("h1"), F.xxhash64(F.lit(2), "role", "text").alias("h2"))
    rows = (content.unionByName(roots, allowMissingColumns=True)
            .withColumn("depth", (F.row_number().over(by_place) - 1).cast("long")))
    # Each turn's hash depends on its place, so the order of turns counts.
    for name, seed in (("a", 3), ("b", 4)):
        here = F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "h1", "h2")).otherwise(0)
        rows = rows.withColumn(f"here_{name}", here)
    return (rows.withColumns({n: F.bit_xor(f"here_{n}").over(so_far) for n in "ab"})
            .withColumn("ends", F.lead("depth").over(by_place).isNull())
            .select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("here_a")).alias("up_a"),
                    F.col("b").bitwiseXOR(F.col("here_b")).alias("up_b"), F.coalesce("words", F.lit(0)).alias("words"),
                    "ends"))


def _send_totals_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of a shard's nodes, which come in reverse level order, equal ones together."""
    queue, node, parent, own = SpillingQueue(), None, None, None
    done = []

    def finish() -> None:
        children, leaves, saved = 0, own[1], own[2]
        for message in queue.pop_until(node):
            children, leaves, saved = children + message[3], leaves + message[4], saved + message[5]
        done.append((-node[0], node[1], node[2], children, leaves, saved))
        if node[0] < 0:
            queue.push((node[0] + 1, *parent, own[0], leaves, saved))

    def result() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)],
                                           [*NODE, "n_children", "n_leaves", "saved_tokens"])
        done.clear()
        return batch

    for batch in batches:
        for level, a, b, up_a, up_b, *values in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (level, a, b):
                own = [x + y for x, y in zip(own, values)]
                continue
            if node:
                finish()
            node, parent, own = (level, a, b), (up_a, up_b), values
        if done:
            yield result()
    if node:
        finish()
        yield result()


def _subtree_totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of every node."""
    # Every node enters its values once, in the shard of its smallest member; other rows only pass totals on.
    entered = nodes.select("conv_id", *NODE, "up_a", "up_b", F.lit(1).cast("long").alias("entered"),
                           (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    passing = paths.select("conv_id", *NODE, "up_a", "up_b",
                           *(F.lit(0).cast("long").alias(c) for c in ("entered", "leaf", "saved")))
    columns = ["level", "a", "b", "up_a", "up_b", "entered", "leaf", "saved"]
    shards = (entered.unionByName(passing).repartitionByRange("conv_id").withColumn("level", -F.col("depth"))
              .select(columns).sortWithinPartitions("level", "a", "b"))
    sums = shards.mapInArrow(_send_totals_up, ", ".join(f"{c} long" for c in (*NODE, "n_children", "n_leaves", "saved_tokens")))
    return sums.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node in a sorted partition, in texts of at most ``JOINED`` ids."""
    node, ids, done = None, [], []
    for batch in batches:
        for *name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (name != node or len(ids) == JOINED):
                done.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = name
            ids.append(conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "first", "ids"])
            done = []
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, ids[0], ",".join(map(str, ids)))],
                                         [*NODE, "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose texts follow each other in order."""
    node, digest = None, None

    def result(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *name, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if name == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield result(done)
    if node:
        yield result([(*node, digest.hexdigest())])


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node. A node where very
    many end is joined in several tasks, and one task hashes the joined texts as a stream."""
    ends = paths.filter("ends").select(*NODE, "conv_id")
    joined = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(_join_ids, "depth long, a long, b long, first long, ids string"))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(_digest_ids, "depth long, a long, b long, ends_sha256 string"))


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns among conversations, from the empty one (depth 0).

    ``turns`` has ``conv_id``, ``place``, ``role`` and ``text`` without nulls; a row with a
    null place stands for a conversation that may have no turns. A node's members are the
    conversations that begin with it. Returns ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in its subtree), ``saved_tokens`` (words that members after the
    first repeat, over its subtree) and ``ends_sha256`` (hash of the sorted ids of
    conversations that end there). Without conversations there are no nodes.
    """
    scratch = Scratch(turns.sparkSession)
    paths = scratch.write(_paths(turns), "paths")
    nodes = scratch.write(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        *(F.min(c).alias(c) for c in ("up_a", "up_b", "words"))), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_totals(paths, nodes), NODE).join(_end_digests(paths), NODE, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
