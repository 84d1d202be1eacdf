"""Exact, near and passage duplicates against brute force on small tables."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from samples import ascii_lower, docs, no_docs, rows, sha

from lendscope.llm import exact_dedup, simhash_dedup
from lendscope.llm.components import connected_components


def test_cuckoo_index_supports_growth_and_deletion():
    index, live, draw = exact_dedup.DigestIndex(buckets=2), {}, random.Random(1)
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for step in range(12_000):
        digest = draw.choice(digests)
        if draw.random() < 0.6:
            index.put(digest, step)
            live[digest] = step
        else:
            index.discard(digest)
            live.pop(digest, None)
    assert len(index) == len(live) and all(index.get(d) == live.get(d) for d in digests)


@pytest.mark.parametrize("max_live", [2, 200_000])
def test_exact_groups(docs, max_live, monkeypatch):
    monkeypatch.setattr(exact_dedup.repeated_texts, "__defaults__", (max_live,))
    groups = {}
    for r in docs.collect():
        groups.setdefault(sha(ascii_lower(r["text"])), []).append(r["doc_id"])
    got = exact_dedup.duplicate_groups(docs)
    best = lambda ids: max((i for i in ids if i is not None), default=None)
    want = sorted(((i, best(ids), len(ids), s) for s, ids in groups.items() for i in ids), key=str)
    assert rows(got.drop("kept")) == want
    assert got.where("kept").count() == len(groups)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], sha(ascii_lower(r["text"]))) for r in kept.collect()) == sorted(
        (best(ids), s) for s, ids in groups.items())


def test_simhash_components(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "_SMALL", 4)
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    prints = set(base)
    for centre in base[:3] * 60:  # crowds that chain beyond three bits
        for _ in range(draw.randint(1, 3)):
            centre ^= 1 << draw.randrange(20)
        prints.add(centre)
    prints = np.array(sorted(prints), np.uint64)
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if int(np.bitwise_count(prints[i] ^ prints[j])) <= 3:
                root[find(i)] = find(j)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    for large in (10, 4_000):  # 10: groups are dealt out again and again
        monkeypatch.setattr(simhash_dedup, "_LARGE", large)
        found = connected_components(simhash_dedup.near_links(frame))
        component = {r["node"] % 2 ** 64: r["component"] for r in found.collect()}
        for i, p in enumerate(prints.tolist()):
            for j, q in enumerate(prints.tolist()[:i]):
                assert (find(i) == find(j)) == (component.get(p, p) == component.get(q, q))


def test_a_large_group_is_given_back_as_it_arrives(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "_LARGE", 40)
    table = pd.DataFrame({"print": range(1000, 1300), "mask": 1 << 40, "block": [0] * 255 + [1 << 40] * 45})
    table.loc[299, "block"] = 2 << 40  # a group of one after two large ones
    given = []

    def batches():
        for start in range(0, 300, 30):
            assert start - len(given) <= 40 + 30  # rows held
            yield table.iloc[start:start + 30].reset_index(drop=True)

    for part in simhash_dedup._search(3)(batches()):
        given += part.loc[part["b"].isna(), "a"].tolist()
    assert given == list(range(1000, 1299))


def test_near_duplicates_of_odd_texts(docs, no_docs):
    got = simhash_dedup.near_duplicates(docs)
    assert got.count() == docs.count()
    by_text = {}
    for r in docs.collect():
        by_text.setdefault(simhash_dedup.text_fingerprint(r["text"] or ""), set()).add(r["doc_id"])
    for r in got.collect():
        same = by_text[int(r["fingerprint"], 16)] - {None}
        assert r["component_id"] <= min(same)
    assert simhash_dedup.text_fingerprint(" \n") == 0
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert simhash_dedup.near_duplicates(no_docs).count() == 0
    assert exact_dedup.without_copies(no_docs).count() == 0
