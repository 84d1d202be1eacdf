"""Removing benchmark passages from training documents.

The benchmark's word windows form a hash set that is part of the plan and so reaches
every executor.  Each document's windows are looked up there; hits are verified word by
word.  A benchmark too large for one set is looked up in parts, one after the other, so
that memory stays bounded.  Everything runs as column expressions and joins.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
are lower-cased.  A benchmark item shorter than a window is one window; one without words
has none.  Null texts have no words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import documents, materialise

WINDOW_WORDS = 10
MAX_WINDOWS = 100_000  # looked up at a time, about; bounds what each executor holds
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows (words) of the benchmark with the items (array<string>) that have them."""
    items = benchmark.select(F.col("item_id").cast("string"), text_words(benchmark["text"]).alias("item"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("item") - window + 1, F.lit(1)))
    return (items.where(F.size("item") > 0).withColumn("at", F.explode(starts))
            .groupBy(F.slice("item", F.col("at"), window).alias("words"))
            .agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def _lookup(windows: DataFrame) -> str:
    """SQL for the places in the array *words* where a window of the hash set stands."""
    rows = windows.select(F.size("words").alias("length"), F.xxhash64("words").alias("hash")).collect()
    found = []
    for length in sorted({r["length"] for r in rows}):
        hashes = ", ".join(f"{r['hash']}L" if r["hash"] > -2 ** 63 else "bigint('-9223372036854775808')"
                           for r in rows if r["length"] == length)
        starts = f"if(size(words) < {length}, array(), sequence(1, size(words) - {length - 1}))"
        found.append(f"transform(filter({starts}, i -> xxhash64(slice(words, i, {length})) in ({hashes})), "
                     f"i -> struct(i as at, slice(words, i, {length}) as words))")
    return f"concat({', '.join(found)})" if found else "cast(array() as array<struct<at: int, words: array<string>>>)"


def _hits(docs: DataFrame, benchmark: DataFrame, window: int, *columns: Column) -> tuple[DataFrame, DataFrame]:
    """Documents as (row, *columns, n_words), and for those hit (row, hit_words, items)."""
    windows = materialise(benchmark_windows(benchmark, window), "benchmark")
    parts = max(1, -(-windows.count() // MAX_WINDOWS))
    words = docs.select(*columns, text_words(docs["text"]).alias("words"))
    kept = ["row", *(c for c in words.columns if c != "words"), "n_words"]
    words = words.select(F.monotonically_increasing_id().alias("row"), "*", F.size("words").cast("long").alias("n_words"))
    if parts > 1:
        words = materialise(words, "words")  # row numbers must be the same for each part
    verified = None
    for n in range(parts):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == n)
        rows = materialise(words.select(*kept, F.expr(_lookup(part)).alias("found")), "windows")
        found = rows.where(F.size("found") > 0).select("row", F.explode("found").alias("found")).select("row", "found.*")
        covered = F.sequence("at", F.col("at") + F.size("words") - 1)
        places = found.join(F.broadcast(part), "words").select("row", covered.alias("covered"), "items")
        if parts > 1:
            places = materialise(places, "places")  # lets go of the part's broadcast
        verified = places if verified is None else verified.union(places)
    hits = verified.groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return rows.drop("found"), hits


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and of which items."""
    rows, hits = _hits(docs, benchmark, window, docs["doc_id"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(F.size(F.col("hit_words")), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    rows, hits = _hits(docs, benchmark, window, F.xxhash64("doc_id", "text").alias("key1"),
                       F.hash("doc_id", "text").alias("key2"))
    hit = rows.join(hits, "row", "left_semi").select("key1", "key2").distinct()
    return docs.join(hit, (F.xxhash64(docs["doc_id"], docs["text"]) == hit["key1"])
                     & (F.hash(docs["doc_id"], docs["text"]) == hit["key2"]), "left_anti")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    return contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
