"""Near duplicates by SimHash, searched with tables of distances to pivots.

A text's fingerprint takes from every three-word shingle its XXH64; a bit is set
if more than half of the hashes have it.  Fingerprints within three bits link.

Pivots are fixed reference fingerprints.  Two fingerprints cannot be closer than
the largest difference of their distances to any pivot, so the table of distances
discards most pairs and only survivors are compared.  Distances to pivots crowd
around 32 bits and cannot spread the work by themselves; fingerprints are therefore
dealt out by blocks of bits first.  With up to three differing bits, one of four
blocks agrees, so no link is lost.  A group that is too large for one task is dealt
out again by the bits on which its members need not agree yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.storage import documents, materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_PIVOTS = np.random.default_rng(64).integers(0, 2 ** 64, 12, dtype=np.uint64)
_SMALL, _LARGE = 32, 4_000  # members of a group


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; 0 for one without words.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer words
    than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[n:] for n in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts.fillna("")], np.uint64)
        return pd.Series(prints.view(np.int64))

    return simhash(text)


def _blocks(agreed: int, parts: int) -> list[int]:
    """Masks that add one of *parts* runs of the remaining bits to *agreed*."""
    open_bits = [bit for bit in range(64) if not agreed >> bit & 1]
    return [agreed | sum(1 << int(bit) for bit in run) for run in np.array_split(open_bits, parts)]


def _signed(mask: int) -> int:
    return mask - 2 ** 64 if mask >> 63 else mask


def _within(prints: np.ndarray, table: np.ndarray, a, b: np.ndarray, distance: int) -> np.ndarray:
    """Which of the pairs a-b are within *distance* bits (a may be one member)."""
    left = np.arange(len(b))
    for column in table.T:
        at = a if np.isscalar(a) else a[left]
        left = left[np.abs(column[at] - column[b[left]]) <= distance]
    at = a if np.isscalar(a) else a[left]
    return left[np.bitwise_count(prints[at] ^ prints[b[left]]) <= distance]


def _search(distance: int):
    """Link the members of each group (mask, block), which arrive in order.

    Gives (a, b, null) for a link and (a, null, mask) for a member of a group that is
    too large.  Links are as many as it takes to connect the members, not all pairs.
    Such a group is given back batch by batch and never held as a whole.
    """
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = too_large = None
        for batch in batches:
            if too_large is not None:
                more = int((batch[["mask", "block"]].to_numpy() == too_large).all(axis=1).sum())
                yield unsolved(batch.iloc[:more])
                batch = batch.iloc[more:]
                if batch.empty:
                    continue
                too_large = None
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            keys = rows[["mask", "block"]].to_numpy()
            last = int(np.argmax((keys == keys[-1]).all(axis=1)))
            tail = rows.iloc[last:]
            yield from solve(rows.iloc[:last])
            if len(tail) > _LARGE and ~int(keys[-1][0]):
                yield unsolved(tail)
                tail, too_large = None, keys[-1]
        if tail is not None:
            yield from solve(tail)

    def solve(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        masks, blocks = rows["mask"].to_numpy(), rows["block"].to_numpy()
        prints = rows["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (blocks[1:] != blocks[:-1])])
        sizes = np.diff(np.r_[starts, len(rows)])
        size_of = np.repeat(sizes, sizes)
        table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
        group = np.repeat(starts, sizes)

        small = np.flatnonzero(size_of <= _SMALL)
        for step in range(1, _SMALL):
            a = small[small + step < len(rows)]
            a = a[group[a] == group[a + step]]
            if not len(a):
                break
            near = _within(prints, table, a, a + step, distance)
            yield frame(prints[a[near]], prints[a[near] + step])
        for start, size in zip(starts.tolist(), sizes.tolist()):
            if _SMALL < size <= _LARGE or size > _SMALL and not ~int(masks[start]):
                yield span(prints, table, np.arange(start, start + size))
            elif size > _LARGE:
                yield unsolved(rows.iloc[start:start + size])

    def unsolved(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": rows["print"].to_numpy(), "b": None, "mask": rows["mask"].to_numpy()})

    def span(prints: np.ndarray, table: np.ndarray, left: np.ndarray) -> pd.DataFrame:
        """Links that connect a larger group: each member looks only at those not reached yet."""
        found_a, found_b, reached = [], [], []
        while len(left):
            if not reached:
                reached.append(int(left[0]))
                left = left[1:]
            member = reached.pop()
            near = _within(prints, table, member, left, distance)
            found_a += [member] * len(near)
            found_b += (hits := left[near].tolist())
            reached += hits
            left = np.delete(left, near)
        return frame(prints[found_a], prints[found_b])

    def frame(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "mask": None})

    return links


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct values of *print* within *distance* bits."""
    found = None
    open_groups = prints.select("print", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    while masks:
        finer = {m: [_signed(x) for x in _blocks(m % 2 ** 64, distance + 1)] for m in masks}
        next_masks = F.create_map(*[F.lit(x) for m, new in finer.items() for x in (m, new)])
        dealt = open_groups.select("print", F.explode(next_masks[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("block", F.col("print").bitwiseAND(F.col("mask")))
        result = materialise(
            dealt.repartition("mask", "block").sortWithinPartitions("mask", "block", "print")
            .mapInPandas(_search(distance), "a long, b long, mask long"), "near")
        links = result.where("b is not null").select("a", "b")
        found = links if found is None else found.union(links)
        open_groups = result.where("b is null").select(F.col("a").alias("print"), "mask").distinct()
        masks = [r["mask"] for r in open_groups.select("mask").distinct().collect()]
    return found


def _labelled(docs: DataFrame, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Documents as (doc_id, content, print), and prints with their component."""
    keys = materialise(docs.select("doc_id", F.xxhash64("text").alias("content"),
                                   fingerprint(docs["text"], shingle_words).alias("print")), "fingerprints")
    prints = materialise(keys.groupBy("print").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"), "content")).alias("first"),
        F.count("*").alias("docs")), "prints")
    roots = connected_components(near_links(prints, distance)).withColumnRenamed("node", "print")
    placed = prints.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"), F.sum("docs").alias("docs"))
    groups = placed.select("print", "component").join(firsts.where("docs > 1"), "component")
    return keys, materialise(groups.select("print", "first", "docs"), "components")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id.

    component_id is the smallest doc_id that links reach; null if none of them has an id.
    """
    keys, groups = _labelled(docs, shingle_words, distance)
    return keys.join(groups, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("first").isNull(), F.col("doc_id"))
        .otherwise(F.nullif("first.doc_id", F.lit(2 ** 63 - 1))).alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one of each component: that of the smallest doc_id.

    Rows equal in text and doc_id count as one document and stay or go together.
    """
    keys, groups = _labelled(docs, shingle_words, distance)
    grouped = keys.withColumn("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1))).join(groups, "print")
    dropped = grouped.where(F.struct("doc_id", "content") != F.col("first")).select(
        F.col("doc_id").alias("dropped_id"), F.col("content").alias("dropped_content")).distinct()
    match = (F.coalesce(docs["doc_id"], F.lit(2 ** 63 - 1)) == F.col("dropped_id")) & (
        F.xxhash64(docs["text"]) == F.col("dropped_content"))
    return docs.join(dropped, match, "left_anti")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(documents(spark, folder))
