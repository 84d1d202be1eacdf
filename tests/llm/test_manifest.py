"""The manifest against a plain tree built in Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from samples import sha

from lendscope.llm import merkle_manifest as merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root of a list of digests, and each node's siblings from the bottom up."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for n, place in enumerate(at):
            run = place // 16 * 16
            proofs[n] += [nodes[i] for i in range(run, min(run + 16, len(nodes))) if i != place]
            at[n] = place // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[s])]) for s in order]
    root, above = climb([subroot for subroot, _ in trees])
    return sorted(((row[1] if row[0] else None, leaf, subroot, root, sha("".join(proof + up)))
                   for s, (subroot, proofs), up in zip(order, trees, above)
                   for row, leaf, proof in zip(sorted(groups[s]), [r[2] for r in sorted(groups[s])], proofs)), key=str)


def compare(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("now", merkle.leaf(*map(F.col, merkle.FIELDS)))
    found = merkle.verified_manifest(table.repartition(3), "now").collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain_manifest(rows)


def test_odd_rows(spark):
    rng = random.Random(1)
    ids = [None, None, -5, -64, 0, 63, 64, 2 ** 62, -(2 ** 62), *rng.sample(range(3000), 600)]
    rows = [(i, rng.choice([None, "", "web", "é", "z", "Z"]), "en", n, f"text {n}", "clashes") for n, i in enumerate(ids)]
    rows += [(70, "one", None, None, None, None), *rows[:40], (8, "web", "", 0, "", ""), (8, "web", "", 0, "other", "")]
    compare(spark, rows)


@pytest.mark.parametrize("others", [15, 300])
def test_sources_of_several_slot_arrays(spark, others):
    rows = [(n, "a" if n % 7 else "b", "en", n, "t", None) for n in range(0, 15_000, 2)]
    compare(spark, rows + [(1, f"s{n}", "en", 1, "t", None) for n in range(others)])


def test_changed_documents_fail(spark):
    rows = [(n, "s", "en", 1, "Some text", None) for n in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    now = F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))
    table = table.withColumn("now", merkle.leaf(*[now if c == "text" else F.col(c) for c in merkle.FIELDS]))
    assert {r["doc_id"]: r["verified"] for r in merkle.verified_manifest(table, "now").collect()} == {n: n != 7 for n in range(40)}


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("now", F.lit("x"))
    assert merkle.verified_manifest(table, "now").count() == 0
