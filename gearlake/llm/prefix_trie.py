"""The trie of shared conversation openings, summed up by time-forward processing.

A node stands for a sequence of first turns; conversations that begin with the same turns share it. A server that
caches prefixes computes a node once for all of them, so its words times the other members are saved.

Totals of subtrees run from the leaves to the root. Nodes are sorted in reverse level order, and each sends its
totals forward in time, through a priority queue that spills to disk, to the place where its parent's turn comes.
Subtrees are dealt to shards. Where a subtree is too large for one shard (an opening that a third of all
conversations share), the nodes at its top wait for the next pass, which works on the roots of the finished shards.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import sys
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

SHARD = 1000  # turns below a node from which on its subtree is too large for one shard
FACTOR = 100  # how much larger the subtrees of each further pass may be
QUEUE = 500_000  # totals that a queue holds in memory
IDS = 65536  # conversation ids that are joined to one text

WORD = r"[^\x20\x09-\x0D]+"


class SpillingQueue:
    """A priority queue of tuples. Beyond ``limit`` items it writes them, sorted, to an unnamed temporary file."""

    def __init__(self, limit: int):
        self.limit, self.items, self.heads, self.runs = limit, [], [], itertools.count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for item in sorted(self.items):
            pickle.dump(item, run)
        run.seek(0)
        self.items = []
        self._next(run, next(self.runs))

    def _next(self, run, number: int) -> None:
        try:
            heapq.heappush(self.heads, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def pop_upto(self, key: tuple) -> Iterator[tuple]:
        """Take out all items that are not behind ``key``, which is compared with their first parts."""
        while True:
            spilled = bool(self.heads) and (not self.items or self.heads[0][0] < self.items[0])
            if not spilled and not self.items:
                return
            least = self.heads[0][0] if spilled else self.items[0]
            if least[:len(key)] > key:
                return
            if spilled:
                item, number, run = heapq.heappop(self.heads)
                self._next(run, number)
            else:
                item = heapq.heappop(self.items)
            yield item


def _totals(batches: Iterator[pd.DataFrame], limit: int = QUEUE) -> Iterator[pd.DataFrame]:
    """Add up subtrees over nodes in reverse level order. The totals of a shard's root stay with its row."""
    queue, sums = SpillingQueue(limit), ["n_children", "n_leaves", "saved_tokens"]
    for df in batches:
        rows = []
        for depth, a, b, up_a, up_b, is_top, children, leaves, tokens in zip(
                *(df[c].tolist() for c in ["depth", "a", "b", "up_a", "up_b", "is_top", *sums])):
            for *_, more_leaves, more_tokens in queue.pop_upto((-depth, a, b)):
                children, leaves, tokens = children + 1, leaves + more_leaves, tokens + more_tokens
            leaves = leaves or 1
            rows.append((children, leaves, tokens))
            if not is_top:
                queue.push((1 - depth, up_a, up_b, leaves, tokens))
        df[sums] = pd.DataFrame(rows, columns=sums, index=df.index, dtype="int64")
        yield df


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node on its path, with the number of nodes from there on.

    A node's id is the exclusive or of hashes of (place, role, text) over its turns, 128 bits in all; the root has
    zero. So a running aggregate makes the ids, and a node knows its parent's without a look at another row.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    back = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    placed = turns.where("conv_id is not null") \
        .select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))) \
        .select("conv_id", F.row_number().over(in_order).cast("long").alias("depth"), "role", "text") \
        .select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
                *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(c) for c, seed in (("turn_a", 1), ("turn_b", 2))))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    below = placed.select("*", F.bit_xor("turn_a").over(so_far).alias("a"), F.bit_xor("turn_b").over(so_far).alias("b")) \
        .select("conv_id", "depth", "words", "a", "b", F.expr("a ^ turn_a").alias("up_a"), F.expr("b ^ turn_b").alias("up_b"),
                F.row_number().over(back).cast("long").alias("onward"))
    root = below.where("depth = 1").select("conv_id", "onward") \
        .unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("onward"))) \
        .groupBy("conv_id").agg((F.max("onward") + 1).alias("onward"))
    zeros = (F.lit(0).cast("long").alias(c) for c in ("depth", "words", "a", "b", "up_a", "up_b"))
    return below.unionByName(root.select("conv_id", "onward", *zeros))


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per node, with the pass in which it is summed up and the root of its shard there.

    The pass follows from the number of turns below a node, which never grows on the way down. So the nodes of one
    pass below the same topmost one form a subtree, and that is a shard.
    """
    size = F.sum("onward")
    large = saved(paths.groupBy("a", "b").agg(size.alias("size")).where(F.col("size") > SHARD)
                  .select("a", "b", F.ceil(F.log(F.col("size") / SHARD) / F.log(F.lit(FACTOR))).cast("int").alias("pass")),
                  "large-subtrees")
    same_pass = Window.partitionBy("conv_id", "pass").orderBy("depth")
    return paths.join(large, ["a", "b"], "left").fillna(0, ["pass"]) \
        .withColumn("shard", F.first(F.struct("a", "b")).over(same_pass)) \
        .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("shard").alias("shard"),
                               *(F.max(c).alias(c) for c in ("depth", "up_a", "up_b", "words", "pass")))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 per node over its texts in order, joined by commas. A node's rows may span batches."""
    node, digest = None, None
    for df in batches:
        done = []
        for a, b, ids in zip(df["a"].tolist(), df["b"].tolist(), df["ids"]):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node; large groups are joined piece by piece."""
    block = F.floor(F.col("conv_id") / IDS).alias("block")
    return paths.where("onward = 1").groupBy("a", "b", block) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")) \
        .repartition("a", "b").sortWithinPartitions("a", "b", "block") \
        .mapInPandas(_digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, with the totals of its subtree.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns are ordered by ``turn``, NULL
    first, then by role and text; repeated rows are repeated turns. A NULL role or text counts as empty; rows without
    ``conv_id`` belong to no conversation. ``conversations`` (``conv_id``) may name conversations without turns, which
    count at the root. Without any conversation there is no row.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_tokens`` (words of the subtree's nodes, each times its members but one)
    and ``ends_sha256``, the digest of the comma-joined ids of conversations that end there.
    """
    paths = saved(_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations), "trie-paths")
    nodes, zero = saved(_nodes(paths), "trie-nodes"), F.lit(0).cast("long")
    finished = None
    for level in range((nodes.agg(F.max("pass")).first()[0] or 0) + 1):
        waiting = nodes.where(F.col("pass") == level).select(
            "*", F.col("shard").eqNullSafe(F.struct("a", "b")).alias("is_top"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("own_tokens"))
        if finished is None:
            ready = waiting.select("*", zero.alias("n_children"), zero.alias("n_leaves"), F.col("own_tokens").alias("saved_tokens"))
        else:
            sent = finished.where("is_top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent_tokens"))
            ready = waiting.join(sent, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves", "sent_tokens"]) \
                .withColumn("saved_tokens", F.col("own_tokens") + F.col("sent_tokens")).drop("sent_tokens")
        ready = ready.drop("own_tokens", "words", "pass")
        summed = saved(ready.repartition("shard").sortWithinPartitions(F.desc("depth"), "a", "b")
                       .mapInPandas(_totals, ready.schema), "trie-totals")
        finished = summed if finished is None else finished.unionByName(summed)
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return finished.join(parents, ["up_a", "up_b"], "left").join(_ends(paths), ["a", "b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
