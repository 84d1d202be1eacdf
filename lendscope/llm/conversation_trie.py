"""Which openings conversations share, and what it would save to process each only once.

Every distinct sequence of first turns is a node of a trie.  Subtree totals are found by
time-forward processing: nodes are sorted from the deepest level up, and each sends its
totals to its parent through a priority queue that spills to disk, so memory stays bounded.

Nodes that many conversations share form the top of the trie; everything below them is cut
into shards that tasks process side by side.  What the shards' roots report is added up and
passed through the top in the same way.  With R turns in all, a node is in the top if more
conversations than the square root of R share it, so the top has at most that many nodes.

A conversation is read by one task, like a text.  Turns of equal number are ordered by role
and text, a null turn comes first, and null roles and texts are empty ones.  Turns without a
conv_id belong to no conversation and are left out; an empty table has no nodes.
"""

from __future__ import annotations

import heapq
import struct
import tempfile
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from math import isqrt
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import materialise

_RECORD = struct.Struct("<5q")
_KEY = ["key1", "key2"]
_PARENT = ["parent1", "parent2"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]
QUEUE_LIMIT = 500_000  # messages of a task that are held in memory


class SpillingQueue:
    """A priority queue of records of five integers; beyond *limit* of them, sorted runs wait on disk."""

    def __init__(self, limit: int = QUEUE_LIMIT):
        self._limit, self._heap, self._fronts, self._runs = limit, [], [], 0

    def push(self, record: tuple) -> None:
        heapq.heappush(self._heap, record)
        if len(self._heap) > self._limit:
            file = tempfile.TemporaryFile()
            file.writelines(_RECORD.pack(*r) for r in sorted(self._heap))
            self._heap = []
            self._runs += 1
            run = self._read(file)
            heapq.heappush(self._fronts, (next(run), self._runs, run))

    @staticmethod
    def _read(file: IO[bytes]) -> Iterator[tuple]:
        with file:
            file.seek(0)
            while block := file.read(_RECORD.size * 4096):
                yield from _RECORD.iter_unpack(block)

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and give the records that start with *address*, if these are the smallest."""
        while True:
            front = self._fronts[0][0] if self._fronts else None
            if self._heap and (front is None or self._heap[0] <= front):
                if self._heap[0][:3] != address:
                    return
                yield heapq.heappop(self._heap)
            elif front is not None and front[:3] == address:
                _, n, run = self._fronts[0]
                if following := next(run, None):
                    heapq.heapreplace(self._fronts, (following, n, run))
                else:
                    heapq.heappop(self._fronts)
                yield front
            else:
                return


def _pass_totals_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the totals of nodes that come from the deepest level up.

    A node's parent is told, unless the node is *topmost*: its parent is elsewhere.
    """
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        for depth, key1, key2, parent1, parent2, topmost, children, leaves, saved in zip(
                *(batch[c].tolist() for c in ["depth", *_KEY, *_PARENT, "topmost", *_TOTALS])):
            for *_, more_leaves, more_saved in queue.take((-depth, key1, key2)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if not topmost:
                queue.push((1 - depth, parent1, parent2, leaves, saved))
        batch[_TOTALS] = totals
        yield batch


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), *_KEY).mapInPandas(_pass_totals_up, nodes.schema)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: its depth, the 128-bit key of the turns up to it, and of those before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(order).cast("long").alias("depth"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
        F.xxhash64("role", "text").alias("turn1"), F.xxhash64("text", F.lit(1), "role").alias("turn2"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # The key is the exclusive or of one hash for each turn and its place.
    own = [F.xxhash64("depth", "turn1", "turn2"), F.xxhash64("turn2", "turn1", "depth")]
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    keyed = placed.select("conv_id", "depth", "last", "words", own[0].alias("own1"), own[1].alias("own2"))
    keyed = keyed.select("*", *(F.bit_xor(f"own{n}").over(so_far).alias(f"key{n}") for n in (1, 2)))
    return keyed.select("conv_id", "depth", "last", "words", *_KEY,
                        *(F.col(f"key{n}").bitwiseXOR(F.col(f"own{n}")).alias(f"parent{n}") for n in (1, 2)))


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest = None, sha256()
    for batch in batches:
        done = []
        for *next_key, ids in zip(*(batch[c].tolist() for c in [*_KEY, "ids"])):
            if next_key == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = next_key, sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*_KEY, "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*_KEY, "ends_sha256"])


def _ends(ended: DataFrame) -> DataFrame:
    """For each key, the digest of the ids of the conversations that end there, ascending, joined by commas.

    Ids are joined in pieces of bounded size first; a task then reads a node's pieces in order.
    """
    piece = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy(*_KEY, F.shiftright("conv_id", 16).alias("piece")).agg(piece.alias("ids"))
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece").select(*_KEY, "ids").mapInPandas(
        _hashed_ids, "key1 long, key2 long, ends_sha256 string")


def _equal(left: DataFrame, right: DataFrame, columns: list[str], others: list[str]) -> Column:
    return reduce(Column.__and__, (left[a] == right[b] for a, b in zip(columns, others)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (depth 0) included.

    *turns* has conv_id, turn, role and text; *conversations* names all conv_ids if some may
    have no turns.  Conversations that start with the sequence are members of the node.

    conv_id is the smallest member, parent_conv_id that of the node one turn up (null for
    the root), n_convs counts members, n_children and n_leaves the nodes right below and the
    childless nodes of the subtree.  saved_tokens sums, over the subtree, the words of each
    node's last text times its members but one.  ends_sha256 digests the conv_ids that end here.
    """
    rows = materialise(_prefixes(turns), "prefixes")
    ids = (conversations if conversations is not None else rows).select("conv_id").where("conv_id is not null").distinct()
    limit = isqrt(rows.count())
    saved = (F.col("n_convs") - 1) * F.col("words")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in ["depth", *_KEY, *_PARENT]], "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    counted = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")]
    shared = materialise(rows.groupBy("depth", *_KEY, *_PARENT).agg(*counted).where(F.col("n_convs") > limit).union(root), "top")

    # Below the shared nodes, a conversation belongs to the shard of its first turn that few share.
    marked = rows.join(F.broadcast(shared.select(*_KEY, F.lit(True).alias("shared"))), _KEY, "left").where("shared is null")
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sharded = marked.select("*", F.first(F.struct(*_KEY)).over(path).alias("shard"))
    nodes = sharded.groupBy("depth", *_KEY, *_PARENT).agg(*counted, F.max("shard").alias("shard"))
    none = [F.lit(0).cast("long").alias(c) for c in _TOTALS[:2]]
    columns = ["depth", *_KEY, *_PARENT, "conv_id", "n_convs"]
    below = materialise(_subtree_totals(nodes.repartition("shard").select(
        *columns, (F.col("shard") == F.struct(*_KEY)).alias("topmost"), *none, saved.alias("saved_tokens"))), "shards")

    sent = below.where("topmost").groupBy(*_PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("more")
    ).toDF(*_KEY, "n_children", "n_leaves", "more")
    received = shared.join(sent, _KEY, "left").select(
        *columns, (F.col("depth") == 0).alias("topmost"), *(F.coalesce(c, F.lit(0)).alias(c) for c in _TOTALS[:2]),
        (saved + F.coalesce("more", F.lit(0))).alias("saved_tokens"))
    top = materialise(_subtree_totals(received.repartition(1)), "top")

    def with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
        named = parents.select(F.col("key1").alias("of1"), F.col("key2").alias("of2"), F.col("conv_id").alias("parent_conv_id"))
        return children.join(named, _equal(children, named, _PARENT, ["of1", "of2"]) & (children["depth"] > 0), "left")

    # Only nodes of the top can have very many children, and these nodes are few.
    found = with_parents(top.union(below.where("topmost")), F.broadcast(top)).union(
        with_parents(below.where("not topmost"), below))
    turnless = ids.join(rows.select("conv_id"), "conv_id", "left_anti")
    ended = rows.where("last").select("conv_id", *_KEY).union(
        turnless.select("conv_id", *(F.lit(0).cast("long") for _ in _KEY)))
    return found.join(_ends(ended), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
