"""A manifest that proves which documents a dataset holds.

Every document is a leaf.  The leaves of each source, by ascending doc_id, form a tree
whose nodes are the digests of 16 neighbours; the sources' subroots form another, whose
root stands for the whole dataset.  A document's proof is the list of siblings that leads
from its leaf to the root: whoever knows the root can check the document alone.

No leaf is sorted into place.  Each source keeps a compressed bitmap of its ids (one row
for each 64 ids, none for gaps) and a directory of how many documents come before each
part of it.  A leaf's place is the count before its word plus the bits before its own.
Places are the keys of slot arrays of 4,096 leaves, each of which is reduced by three
levels at once.

A null id counts as the smallest, rows of equal id and source are ordered by their leaf,
null sources come first, and an empty table has no leaves and no root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import materialise

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
SLOTS = FANOUT ** 3
_DIRECTORY_BITS = 10  # each part of a directory covers so many bits of the id more than the one below
_PATH = "array<struct<left: string, right: string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*fields: Column) -> Column:
    """The digest of a document's FIELDS, each with its length, so that no two documents read alike."""
    return _digest(F.concat(*map(_field, fields)))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of *path*."""
    return F.aggregate(path, digest, lambda node, level: _digest(F.concat(level["left"], node, level["right"])))


def proof_digest(path: Column) -> Column:
    return _digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with *value* worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(counts: DataFrame, group: list[str | Column], order: str) -> Column:
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("rows").over(earlier), F.lit(0))


def _bit(value: Column) -> Column:
    """*value* moved up to the bit of a row's id in its word."""
    return F.call_function("shiftleft", value.cast("long"), F.col("id").bitwiseAND(63).cast("int"))


def _bitmaps(leaves: DataFrame) -> tuple[DataFrame, int]:
    """The words of every source's bitmap with the rows before each, and the size of the largest source.

    The directory is a tree over the bits of the id: whatever the ids are, no window
    holds more than 1,024 rows.
    """
    words = materialise(leaves.groupBy("key", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(_bit(F.lit(1))).alias("bits"),
        F.count("*").alias("rows")), "bitmaps")
    lowest, highest = words.agg(F.min("word"), F.max("word")).first()
    parts = [words]
    while lowest is not None and highest - lowest >= 1 << _DIRECTORY_BITS:
        lowest, highest = lowest >> _DIRECTORY_BITS, highest >> _DIRECTORY_BITS
        parts.append(parts[-1].groupBy("key", F.shiftright("word", _DIRECTORY_BITS).alias("word")).agg(
            F.sum("rows").alias("rows")))
    found = parts.pop()
    found = found.withColumn("before", _before(found, ["key"], "word")).withColumn(
        "n", F.sum("rows").over(Window.partitionBy("key")))
    for part in reversed(parts):
        above = found.select("key", F.col("word").alias("parent"), F.col("before").alias("start"), "n")
        parent = F.shiftright("word", _DIRECTORY_BITS)
        found = part.withColumn("parent", parent).withColumn("inside", _before(part, ["key", "parent"], "word")).join(
            above, ["key", "parent"]).withColumn("before", F.col("start") + F.col("inside"))
    found = materialise(found.select("key", "word", "bits", "rows", "before", "n"), "directory")
    return found, found.agg(F.max("n")).first()[0] or 0


def _placed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """The leaves with their place (at, from 0) among those of their source, and its size n."""
    words, most = _bitmaps(leaves)
    found = leaves.withColumn("word", F.shiftright("id", 6)).join(words, ["key", "word"])
    lower = F.bitwise_not(_bit(F.lit(-1)))
    columns = ["key", "n", "hash", "row"]
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))
    repeated = F.col("rows") > F.bit_count("bits")
    if words.where(repeated).isEmpty():
        return found.select(place.alias("at"), *columns), most
    # Where ids repeat, bits say too little.  Rows are counted by id and start of the leaf,
    # which deals out even an id that most rows have.
    crowd = ["key", "word", "id", F.substring("hash", 1, 3).alias("start")]
    crowded = found.where(repeated).select("*", crowd[-1])
    counts = crowded.groupBy("key", "word", "id", "start").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("order", F.struct("id", "start"))
    counts = counts.select("key", "word", "id", "start", _before(counts, ["key", "word"], "order").alias("inside"))
    nth = F.row_number().over(Window.partitionBy("key", "word", "id", "start").orderBy("hash")) - 1
    ordered = crowded.withColumn("nth", nth).join(counts, ["key", "word", "id", "start"])
    return found.where(~repeated).select(place.alias("at"), *columns).union(
        ordered.select((F.col("before") + F.col("inside") + F.col("nth")).alias("at"), *columns)), most


def _reduced(nodes: Column, whole: Column) -> Column:
    """One level up: the digest of each run of nodes.  A *whole* array of one node is its own root."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    up = F.transform(runs, lambda run: _digest(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), "")))
    return F.when(whole & (F.size(nodes) == 1), nodes).otherwise(up)


def _reduce(nodes: DataFrame, most: int, name: str) -> list[DataFrame]:
    """Tables of slot arrays, from the one of *nodes* (key, at, n, hash, row) up to one row for each key."""
    levels = []
    while True:
        slots = nodes.groupBy("key", F.floor(F.col("at") / SLOTS).alias("block")).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("slots"))
        whole = F.col("n") <= SLOTS
        tree = _once(F.col("slots.hash"), lambda first: _once(_reduced(first, whole), lambda second: _once(
            _reduced(second, whole), lambda third: F.struct(
                first.alias("first"), second.alias("second"), third.alias("third"),
                F.get(_reduced(third, whole), F.lit(0)).alias("top")))))
        levels.append(materialise(slots.select("key", "block", "n", "slots.row", tree.alias("tree")).select(
            "key", "block", "n", "row", "tree.*"), name))
        if most <= SLOTS:
            return levels
        nodes = levels[-1].select("key", F.col("block").alias("at"), F.ceil(F.col("n") / SLOTS).alias("n"),
                                  F.col("top").alias("hash"), F.lit(None).alias("row"))
        most = -(-most // SLOTS)


def _siblings(nodes: Column, at: Column, whole: Column) -> Column:
    """What stands beside node *at* in its run; null where the level was left out."""
    beside = at % FANOUT
    left = F.array_join(F.slice(nodes, at - beside + 1, beside), "")
    right = F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - beside), "")
    return F.when(~(whole & (F.size(nodes) == 1)), F.struct(left.alias("left"), right.alias("right")))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest level: row, hash, their path to the root, subroot and root.

    *above* has the path, subroot and root of each key's own node.
    """
    found = above.select("key", F.lit(0).cast("long").alias("block"), "path", "subroot", "root")
    for level in reversed(levels):
        whole = F.col("n") <= SLOTS
        runs = F.sequence(F.lit(0), F.floor((F.size("first") - 1) / FANOUT).cast("int"))
        # What is above a run of nodes is the same for all of them, and put together once.
        shared = F.transform(runs, lambda run: F.struct(
            run.alias("run"), F.slice("first", run * FANOUT + 1, FANOUT).alias("hash"),
            F.slice("row", run * FANOUT + 1, FANOUT).alias("row"),
            F.concat(F.array(_siblings(F.col("second"), run, whole),
                             _siblings(F.col("third"), F.floor(run / FANOUT).cast("int"), whole)), "path").alias("path")))
        above = found.select("key", "block", "path", "subroot", "root")
        rows = level.join(above, ["key", "block"]).select("key", "block", "subroot", "root", whole.alias("whole"),
                                                          F.size("first").alias("size"), F.inline(shared))
        alone = F.col("whole") & (F.col("size") == 1)
        nodes = F.transform("hash", lambda node, at: F.struct(
            (F.col("block") * SLOTS + F.col("run") * FANOUT + at).alias("at"), node.alias("hash"),
            F.get("row", at).alias("row"),
            F.filter(F.concat(F.array(_siblings(F.col("hash"), at, alone)), "path"), lambda p: p.isNotNull()).alias("path")))
        found = rows.select("key", "subroot", "root", F.inline(nodes)).withColumnRenamed("at", "block")
    return found


def _numbered_sources(subroots: DataFrame) -> DataFrame:
    """Subroots with their place by source: rows are sorted in ranges, then moved up by the ranges before."""
    rows = materialise(subroots.repartitionByRange("source").sortWithinPartitions("source").withColumn(
        "line", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("line", 33)
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.min("line").alias("first"))
    starts = counts.select("part", "first", _before(counts, [F.lit(0)], "part").alias("start"))
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "key", "subroot", (F.col("start") + F.col("line") - F.col("first")).alias("at"))


def manifest(docs: DataFrame, *carried: str) -> DataFrame:
    """One row per document: the *carried* columns, leaf, subroot, root, and path.

    path lists the siblings to the left and right on each level from the leaf up, as joined
    digests; fold(leaf, path) gives the root.
    """
    source = F.col("source").cast("string")
    leaves = materialise(docs.select(
        _field(source).alias("key"), source.alias("source"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("id"),
        leaf(*map(F.col, FIELDS)).alias("hash"), F.struct(*carried).alias("row")), "leaves")
    placed, most = _placed(leaves)
    levels = _reduce(placed, most, "slots")
    names = leaves.select("key", "source").distinct()
    subroots = _numbered_sources(levels[-1].select("key", F.col("top").alias("subroot")).join(names, "key"))
    count = subroots.count()
    sources = _reduce(subroots.select(F.lit("").alias("key"), "at", F.lit(count).cast("long").alias("n"),
                                      F.col("subroot").alias("hash"), F.col("key").alias("row")), count, "subroots")
    top = sources[-1].select("key", F.array().cast(_PATH).alias("path"), F.col("top").alias("subroot"), F.col("top").alias("root"))
    above = _proofs(sources, top).select(F.col("row").alias("key"), "path", F.col("hash").alias("subroot"), "root")
    return _proofs(levels, above).select("row.*", F.col("hash").alias("leaf"), "subroot", "root", "path")


def verified_manifest(docs: DataFrame, presented: str) -> DataFrame:
    """The manifest with its proofs as digests, and a check of other leaves against it.

    *presented* is a column with the leaf of each document as someone presents it now.
    folded_root is what that leaf leads to; verified tells whether it is the root.
    """
    folded = fold(F.col(presented), F.col("path"))
    return manifest(docs, "doc_id", presented).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
