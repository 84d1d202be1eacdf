"""Spreading documents over shards by jump consistent hashing.

The shard of a document depends on its key and the number of shards alone.  No ring
table is kept, and when a shard is appended only the rows that belong in it move.
Everything runs as column expressions inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import documents, materialise

_MULTIPLIER = 2862933555777941757  # the method's 64-bit linear congruential generator


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a 64-bit integer key; a null key counts as 0."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    whole = "decimal(20,0)"  # unsigned 64-bit values
    wrap = F.lit(str(2 ** 64)).cast(whole)
    key = F.coalesce(key.cast("long"), F.lit(0)).cast(whole)
    state = F.when(key < 0, key + wrap).otherwise(key).cast(whole)

    def jump(at: Column, _: Column) -> Column:
        drawn = ((at["state"] * F.lit(_MULTIPLIER).cast("decimal(19,0)") + 1) % wrap).cast(whole)
        share = F.floor(drawn / F.lit(2 ** 33)).cast("double") + 1
        further = F.struct(drawn.alias("state"), at["next"].alias("shard"),
                           F.floor((at["next"] + 1) * (F.lit(float(2 ** 31)) / share)).cast("long").alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    start = F.struct(state.alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Every jump goes forward, so there are at most as many as shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document with its shard and its place there.

    size is the text's UTF-8 bytes plus one; slot counts from 0 without gaps in each
    shard; grown_shard is the shard with one more of them.  Rows of equal doc_id share
    a shard; a null id is a key like any other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.xxhash64("doc_id")
    rows = materialise(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")), "shards")
    # Rows are numbered within each input partition and shard, then moved up by the
    # rows of the partitions before: no task sees a whole shard.
    part = F.shiftright("row", 33).alias("part")
    counts = rows.groupBy("shard", part).count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("part", part).withColumn("place", place)
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the documents to one folder per shard (shard=0, shard=1, ...) under a new *path*."""
    (docs.withColumn("shard", jump_shard(F.xxhash64("doc_id"), shards))
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return assign_shards(documents(spark, folder), shards=8)
