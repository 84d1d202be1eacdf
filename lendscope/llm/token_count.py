"""Counting byte-pair tokens without producing their ids.

A heap holds the adjacent pairs of a word by merge rank and place; a linked list
holds its symbols.  The pair of lowest rank is merged until none is left.  The
token count is the number of symbols at the start minus the number of merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.pretokens import StretchCache, split_words
from lendscope.llm.storage import documents

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the byte-level BPE tokenizer of a tokenizer JSON file would.

    Added tokens found in a text count as one token each; none are added to it.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self._base = max(vocab.values()) + 1
        self._first_ids = [vocab[letter] for letter in _byte_letters()]
        self._ranks, self._results = {}, []
        for left, right in spec["model"]["merges"]:
            self._ranks[vocab[left] * self._base + vocab[right]] = len(self._results)
            self._results.append(vocab[left + right])
        self._single = {t["content"] for t in spec["added_tokens"]}
        self._added = re.compile(f"({'|'.join(map(re.escape, self._single))})") if self._single else None
        self._stretches = StretchCache(self._count_words, sum, self._split)

    def counts(self, texts: list[str]) -> Iterator[int]:
        return map(sum, self._stretches.results(texts))

    def _split(self, stretch: str) -> list[str]:
        if not self._added or not self._added.search(stretch):
            return split_words(stretch)
        parts = self._added.split(stretch)  # added tokens have the odd places
        return [w for n, part in enumerate(parts) for w in ([part] if n % 2 else split_words(part))]

    def _count_words(self, words: list[str]) -> Iterator[int]:
        for word in words:
            data = word.encode()
            yield 1 if word in self._single else len(data) - self.merges(data)

    def merges(self, word: bytes) -> int:
        """How many merges the word allows."""
        base, rank_of, results = self._base, self._ranks.get, self._results
        symbols = [self._first_ids[b] for b in word]
        end = len(symbols)
        following = list(range(1, end + 1))
        previous = list(range(-1, end))
        # Heap entries order by rank, then by place.
        heap = [rank * end + i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(pair[0] * base + pair[1])) is not None]
        heapify(heap)
        merged = 0
        while heap:
            rank, i = divmod(heappop(heap), end)
            taken = following[i]
            if symbols[i] is None or taken >= end or rank_of(symbols[i] * base + symbols[taken]) != rank:
                continue  # one of the two symbols is part of another merge
            merged += 1
            symbol = symbols[i] = results[rank]
            symbols[taken] = None
            after, before = following[taken], previous[i]
            following[i], previous[after] = after, i
            if after < end and (rank := rank_of(symbol * base + symbols[after])) is not None:
                heappush(heap, rank * end + i)
            if before >= 0 and (rank := rank_of(symbols[before] * base + symbol)) is not None:
                heappush(heap, rank * end + before)
        return merged


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)  # kept for the later tasks of a worker process


def count_tokens(text: Column, tokenizer_file: str | None = None) -> Column:
    """Number of tokens of a text column; 0 for a null or empty text."""
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json)
        for texts in batches:
            yield pd.Series(list(counter.counts(texts.fillna(""))), dtype="int64")

    return counts(text)


def token_budget(docs: DataFrame, limit: int = 512, tokenizer_file: str | None = None) -> DataFrame:
    """One row per document: size in bytes and tokens, and whether it exceeds *limit* tokens."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(docs["text"], tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_budget(documents(spark, folder))
