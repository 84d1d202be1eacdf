"""Exact duplicates of texts, found with a cuckoo-filter index of live digests.

Texts are equal when they are identical after lower-casing A-Z.  An index holds a
short fingerprint of every live digest in a cuckoo filter, which also supports
deletion, and the digests themselves as stored content.  A filter hit is verified
against that content; a filter that overflows is rebuilt larger from it.

Copies are first merged within each input partition, so a text that makes up a
third of all rows reaches its shuffle partition as one row per input partition.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import documents, materialise

_SLOTS = 4
_MAX_KICKS = 200


def content_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text in UTF-8 with A-Z lower-cased; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


class DigestIndex:
    """Live digests with a value each; digests must be at least ten bytes of a good hash."""

    def __init__(self, buckets: int = 1024):
        self.content: dict[bytes, object] = {}
        self._resize(buckets)

    def __len__(self) -> int:
        return len(self.content)

    def get(self, digest: bytes) -> object | None:
        """The value of a live digest; the filter answers most misses by itself."""
        mark, first = self._mark(digest), self._bucket(digest)
        if mark in self._slots(first) or mark in self._slots(self._other(first, mark)):
            return self.content.get(digest)  # verifies the hit
        return None

    def put(self, digest: bytes, value: object) -> None:
        if self.get(digest) is None and not self._place(digest):
            self.content[digest] = value
            self._resize(2 * (self._mask + 1))
        self.content[digest] = value

    def discard(self, digest: bytes) -> None:
        if self.get(digest) is None:
            return
        mark, first = self._mark(digest), self._bucket(digest)
        bucket = first if mark in self._slots(first) else self._other(first, mark)
        self._table[bucket * _SLOTS + self._slots(bucket).index(mark)] = 0
        del self.content[digest]

    @staticmethod
    def _mark(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1  # 0 marks a free slot

    def _bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[2:10], "little") & self._mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slots(self, bucket: int) -> array:
        return self._table[bucket * _SLOTS:(bucket + 1) * _SLOTS]

    def _place(self, digest: bytes) -> bool:
        """Put a digest's mark in the filter; False if there was no room."""
        mark = self._mark(digest)
        bucket = self._bucket(digest)
        for kick in range(_MAX_KICKS):
            for candidate in (bucket, self._other(bucket, mark)):
                slots = self._slots(candidate)
                if 0 in slots:
                    self._table[candidate * _SLOTS + slots.index(0)] = mark
                    return True
            moved = self._other(bucket, mark) * _SLOTS + kick % _SLOTS
            mark, self._table[moved] = self._table[moved], mark
            bucket = moved // _SLOTS
        return False

    def _resize(self, buckets: int) -> None:
        """A new filter for all stored digests, doubled until they fit."""
        while True:
            self._mask, self._table = buckets - 1, array("H", bytes(2 * _SLOTS * buckets))
            if all(map(self._place, self.content)):
                return
            buckets *= 2


_GROUPS = "digest binary, keep_id long, keep_row long, copies long"


def _merge_copies(max_live: int | None):
    """Merge rows of equal digest; of a group the largest (keep_id, keep_row) stays.

    Beyond *max_live* digests the older half leaves the index, so that memory is
    bounded; a later merge brings the parts of their groups together.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = DigestIndex()
        for batch in batches:
            for digest, *keep, copies in batch.itertuples(index=False, name=None):
                digest, keep = bytes(digest), (*keep, copies)
                if known := index.get(digest):
                    keep = (*max(known[:2], keep[:2]), known[2] + copies)
                index.put(digest, keep)
            if max_live and len(index) > max_live:
                older = list(index.content)[:max_live // 2]
                yield frame([(d, *index.content[d]) for d in older])
                for digest in older:
                    index.discard(digest)
        yield frame([(d, *value) for d, value in index.content.items()])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["digest", "keep_id", "keep_row", "copies"])

    return merge


_NO_ID = -(2 ** 63)  # a null id, which any other outranks


def repeated_texts(keys: DataFrame, max_live: int = 200_000) -> DataFrame:
    """Groups of two or more rows of equal digest: digest, keep_id, keep_row, copies.

    *keys* has digest, doc_id and a row number; of equal ids the larger row stays.
    """
    rows = keys.select("digest", F.coalesce("doc_id", F.lit(_NO_ID)).alias("keep_id"),
                       F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    partial = rows.mapInPandas(_merge_copies(max_live), _GROUPS)
    groups = partial.repartition("digest").mapInPandas(_merge_copies(None), _GROUPS)
    return groups.where("copies > 1")


def _keys(docs: DataFrame) -> DataFrame:
    return materialise(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                   content_digest(docs["text"]).alias("digest")), "digests")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document, with its group of equal texts.

    keep_id is the doc_id of the row that stays: the largest, with null below all
    others.  Of rows that share that id too, exactly one has kept = true.
    """
    keys = _keys(docs)
    groups = repeated_texts(keys)
    single = F.col("copies").isNull()
    return keys.join(groups, "digest", "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.nullif("keep_id", F.lit(_NO_ID))).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, the one of the largest doc_id.

    Rows equal in text and doc_id are the same document; one of them stays.
    """
    keys = _keys(docs)
    groups = materialise(repeated_texts(keys), "repeated").select("digest", "keep_id")
    lost_id = F.coalesce(docs["doc_id"], F.lit(_NO_ID))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), content_digest(docs["text"]).alias("digest"),
                         lost_id.alias("id")).join(groups, "digest", "left")
    stays = marked.where(F.col("keep_id").isNull() | (F.col("id") == F.col("keep_id")))
    tied = (keys.join(groups, "digest").where(F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("keep_id"))
            .groupBy("digest").count().where("count > 1").select("digest"))
    tied = materialise(tied, "tied")
    if tied.isEmpty():
        return stays.select("doc.*")
    once = stays.join(tied, "digest", "left_anti")
    first = stays.join(tied, "digest", "left_semi").groupBy("digest").agg(F.first("doc").alias("doc"))
    return once.select("doc.*").unionByName(first.select("doc.*"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(documents(spark, folder))
