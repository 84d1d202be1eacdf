"""Encoding, decoding and counting agree with the public tokenizer libraries."""

import base64
import random

import numpy as np
import tiktoken
import tokenizers
from samples import ODD_TEXTS, docs, no_docs, rows, sha

from lendscope.llm import bpe_codec, token_count
from lendscope.llm.pretokens import SPLIT_PATTERN, StretchCache, split_words

PIECES = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "'s", "é", "the", "ing", "12", "٣", "!!",
          "<|endoftext|>", "中文", "🙂", " \n", "abab", " ", "Ⅷ", "'"]


def odd_mixtures(n=3000):
    draw = random.Random(3)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 40))) for _ in range(n)]


def library_codec():
    with open(bpe_codec.default_ranks_file(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip_match_the_library():
    texts = [t or "" for t in ODD_TEXTS] + odd_mixtures()
    with open(bpe_codec.default_ranks_file(), "rb") as file:
        codec = bpe_codec.BytePairCodec(file.read())
    library = library_codec()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_counts_match_the_library():
    texts = [t or "" for t in ODD_TEXTS] + odd_mixtures()
    with open(token_count.default_tokenizer_file(), encoding="utf-8") as file:
        counter = token_count.TokenCounter(file.read())
    library = tokenizers.Tokenizer.from_file(token_count.default_tokenizer_file())
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(counter.counts(texts)) == want


def test_a_full_cache_changes_nothing():
    texts = odd_mixtures(300)
    small = StretchCache(lambda words: map(len, words), sum, limit=5)
    got = [sum(r) for r in small.results(texts, group_chars=50)]
    assert got == [sum(map(len, split_words(t))) for t in texts]


def test_columns(spark, docs, no_docs):
    library = library_codec()
    want = []
    for r in docs.collect():
        ids = library.encode_ordinary(r["text"] or "")
        want.append((r["doc_id"], len(ids), sha(np.array(ids, "<u4").tobytes()), sha(r["text"] or "")))
    encoded = bpe_codec.encoded_documents(docs)
    assert rows(encoded.drop("token_ids")) == sorted(want, key=str)
    decoded = docs.select("text", bpe_codec.decode(bpe_codec.encode(docs["text"])).alias("back")).collect()
    assert all((r["text"] or "") == r["back"] for r in decoded)
    budget = token_count.token_budget(docs, limit=5)
    assert all(r["over_limit"] == (r["n_tokens"] > 5) for r in budget.collect())
    assert bpe_codec.encoded_documents(no_docs).count() == token_count.token_budget(no_docs).count() == 0
