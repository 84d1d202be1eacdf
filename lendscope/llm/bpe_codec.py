"""Byte-level BPE encoding and decoding by replaying merges over many words.

The distinct words of a group of texts are laid end to end.  An inverted index
leads from each mergeable pair to the places where it stands; merges are applied
in rank order, each to all its places at once, and only the pairs on either side
of a merge are looked up again.  Decoding joins the bytes of each token.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.pretokens import StretchCache
from lendscope.llm.storage import documents

RANKS_FILE = "byte_bpe_50k.tiktoken"
_WORD_END = -1
_MERGED_AWAY = -2


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class BytePairCodec:
    """Encodes and decodes with the contents of a rank file.

    Each line of the file holds a token in base64 and its rank, which is also
    its id.  Special tokens are not known: their strings are ordinary text.
    """

    def __init__(self, ranks: bytes, kept_words: int = 800_000):
        lines = map(bytes.split, ranks.splitlines())
        self._ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tokens = {rank: token for token, rank in self._ids.items()}
        self._base = max(self._tokens) + 2  # ids and word ends never add up to another pair
        self._first_ids = [self._ids[bytes([b])] for b in range(256)]
        self._merges = {
            left * self._base + right: rank
            for token, rank in self._ids.items()
            for cut in range(1, len(token))
            if (left := self._ids.get(token[:cut])) is not None
            and (right := self._ids.get(token[cut:])) is not None}
        self._stretches = StretchCache(self.replay, b"".join, limit=kept_words)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return map(b"".join, self._stretches.results(texts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def replay(self, words: list[str]) -> list[bytes]:
        """Ids of each word, applying every merge, in rank order, to all words together."""
        base, rank_of = self._base, self._merges.get
        symbols, starts = [_WORD_END], []
        for word in words:
            starts.append(len(symbols))
            symbols.extend(map(self._first_ids.__getitem__, word.encode()))
            symbols.append(_WORD_END)
        following = list(range(1, len(symbols) + 1))
        previous = list(range(-1, len(symbols) - 1))
        # pair_rank[i]: the merge that the symbols at i and after it allow now.
        pair_rank = [rank_of(a * base + b) for a, b in zip(symbols, symbols[1:])]
        pair_rank.append(None)
        places: dict[int, list[int]] = {}
        for i, rank in enumerate(pair_rank):
            if rank is not None:
                places.setdefault(rank, []).append(i)
        waiting = list(places)
        heapify(waiting)
        out_of_order = []

        while waiting:
            rank = heappop(waiting)
            for i in sorted(places.pop(rank)):
                if pair_rank[i] != rank:
                    continue  # a neighbour has taken one of the two symbols
                taken, before = following[i], previous[i]
                after = following[taken]
                symbols[i], symbols[taken] = rank, _MERGED_AWAY
                following[i], previous[after] = after, i
                pair_rank[taken] = None
                for at, pair in ((before, symbols[before] * base + rank), (i, rank * base + symbols[after])):
                    found = pair_rank[at] = rank_of(pair)
                    if found is not None:
                        if found in places:
                            places[found].append(at)
                        else:
                            places[found] = [at]
                            heappush(waiting, found)
                            if found < rank:
                                out_of_order.append(i)

        flat = np.array(symbols, dtype=np.int64)
        flat = flat[flat != _MERGED_AWAY]
        ends = np.flatnonzero(flat == _WORD_END)
        data = flat.astype("<u4").tobytes()
        encoded = [data[4 * a + 4:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        # Where a merge made room for an earlier one, the order of places within
        # the word matters too, so that word is merged again pair by pair.
        for n in {bisect_right(starts, i) - 1 for i in out_of_order}:
            encoded[n] = self._lowest_first(words[n].encode())
        return encoded

    def _lowest_first(self, word: bytes) -> bytes:
        """One word, always merging the leftmost pair of lowest rank."""
        ids = [self._first_ids[b] for b in word]
        while True:
            ranks = [(rank, i) for i, (a, b) in enumerate(zip(ids, ids[1:]))
                     if (rank := self._merges.get(a * self._base + b)) is not None]
            if not ranks:
                return np.array(ids, "<u4").tobytes()
            rank, i = min(ranks)
            ids[i:i + 2] = [rank]


@lru_cache(maxsize=1)
def _codec(ranks: bytes, **options: int) -> BytePairCodec:
    return BytePairCodec(ranks, **options)  # kept for the later tasks of a worker process


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, ranks_file: str | None = None) -> Column:
    """Token ids of a text column (array<int>); a null or empty text has none."""
    ranks = _read(ranks_file or default_ranks_file())

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks)
        for texts in batches:
            yield pd.Series([np.frombuffer(x, "<i4") for x in codec.encode(texts.fillna(""))])

    return ids(text)


def decode(ids: Column, ranks_file: str | None = None) -> Column:
    """The text of a column of token ids; a null array gives an empty text."""
    ranks = _read(ranks_file or default_ranks_file())

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks)
        for rows in batches:
            yield pd.Series([
                codec.decode(np.asarray([] if x is None else x, "<u4").tobytes()).decode(errors="replace")
                for x in rows], dtype=object)

    return texts(ids)


def _digests(codec: BytePairCodec, ids: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids)).hexdigest()


def round_trip(text: Column, ranks_file: str | None = None) -> Column:
    """Encode a text, decode the ids, and return the digests of both.

    Gives a struct of n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256.  Only digests leave the task.
    """
    ranks = _read(ranks_file or default_ranks_file())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks)
        for texts in batches:
            yield pd.DataFrame([_digests(codec, ids) for ids in codec.encode(texts.fillna(""))],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encoded_documents(docs: DataFrame, ranks_file: str | None = None, kept_words: int = 400_000) -> DataFrame:
    """One row per document: its token ids, and the digests of ids and decoded bytes.

    *kept_words* results stay in each Python worker: more save time and take memory.
    """
    ranks = _read(ranks_file or default_ranks_file())
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]

    def encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks, kept_words=kept_words)
        for batch in batches:
            for start in range(0, len(batch), 500):  # token ids take more room than their text
                part = batch.iloc[start:start + 500]
                rows = [(*_digests(codec, ids), np.frombuffer(ids, "<i4")) for ids in codec.encode(part["text"].fillna(""))]
                found = pd.DataFrame(rows, columns=columns[1:])
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found

    # As text, ids stay exact where some are null.
    encoded = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encode_rows, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its number of tokens and the digests of ids and decoded bytes."""
    docs = documents(spark, folder)
    return docs.select("doc_id", round_trip(docs["text"]).alias("codec")).select("doc_id", "codec.*")
