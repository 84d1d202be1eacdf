"""Streaming jobs over landing extract lines and arriving model scores.

Each job reads its table as a file stream, checkpoints progress, and writes
every micro-batch to a folder named by the batch id.  A restarted query
replays an unfinished batch under the same id and overwrites that folder, so
nothing is applied twice; a finished batch is never replayed.  Late and
repeated lines land in the right place whatever order they arrive in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as S
from ..functions.dates import utc_day
from ..sources import extract as X
from ..sources.extract import version_order


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder (or over one landed file, by name)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if S.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream_df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream_df.writeStream.foreachBatch(fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


BOOK_BUCKETS = 16
_START = "batch=-1"  # the book as it was before the first batch


def apply_extract_stream(spark: SparkSession, extract_path: str, root: str, book: DataFrame,
                         max_files: int = 200, buckets: int = BOOK_BUCKETS) -> None:
    """Apply all landed extract lines not yet applied under ``root`` to the stored book.

    The stored book starts as *book* and is cut into *buckets* by id.  Each batch of at most
    *max_files* files rewrites only the buckets that hold one of its facilities; its invalid
    lines go to ``quarantine/``.  A facility's values change only if the batch has a later
    version than the one stored, so late and repeated lines do no harm.
    """
    if _START not in _complete_batches(spark, root):
        start = book.select("*", _no_version().alias("_version"), _bucket(buckets))
        _write_buckets(start, f"{root}/book/{_START}")
        S.write_marker(spark, f"{root}/buckets", str(buckets))
    buckets = int(S.read_marker(spark, f"{root}/buckets") or buckets)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = X.classify(batch).persist()
        X.quarantine_rows(classified).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")
        versions = X.latest_versions(X.typed_versions(classified)).withColumn("_bucket", _bucket(buckets))
        touched = [r[0] for r in versions.select("_bucket").distinct().collect()]
        if touched:
            stored = _stored_book(spark, root, before=batch_id).where(F.col("_bucket").isin(touched))
            _write_buckets(_with_later_versions(stored, versions), f"{root}/book/batch={batch_id}")
        classified.unpersist()

    _run(_stream(spark, extract_path, max_files), per_batch, f"{root}/checkpoint")


def current_book(spark: SparkSession, root: str) -> DataFrame:
    """The stored book with every applied batch."""
    return _stored_book(spark, root).drop("_version", "_bucket")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("_bucket")


def _no_version() -> Column:
    """Sorts before every version of an extract."""
    return F.struct(F.lit(None).cast("timestamp").alias("extracted_at"), F.lit(None).cast("string").alias("extract_file"),
                    F.lit(None).cast("bigint").alias("line_no"))


def _write_buckets(rows: DataFrame, path: str) -> None:
    """One folder for each bucket; a batch that is replayed replaces what it wrote."""
    rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)


def _complete_batches(spark: SparkSession, root: str) -> list[str]:
    return [name for name in S.list_folders(spark, f"{root}/book") if S.exists(spark, f"{root}/book/{name}/_SUCCESS")]


def _stored_book(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest folder of every bucket, of those that batches ahead of *before* completed."""
    newest: dict[str, str] = {}
    numbers = sorted(int(name.split("=")[1]) for name in _complete_batches(spark, root))
    for number in numbers:
        if before is None or number < before:
            path = f"{root}/book/batch={number}"
            newest |= {bucket: path for bucket in S.list_folders(spark, path) if bucket.startswith("_bucket=")}
    schema = spark.read.parquet(f"{root}/book/{_START}").schema
    parts = [spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{b}" for b in newest if newest[b] == path])
             for path in sorted(set(newest.values()))]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _with_later_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored rows with the values of later versions, and facilities that are new.  Both sides have one row per id."""
    new = versions.select("*", version_order().alias("_version")).withColumn("updated_at", F.col("extracted_at"))
    joined = stored.alias("b").join(new.alias("n"), F.col("b.id") == F.col("n.id"), "full_outer")
    later = F.col("n.id").isNotNull() & (F.col("b.id").isNull() | (F.col("n._version") > F.col("b._version")))
    return joined.select(*[
        (F.when(later, F.col(f"n.{c}").cast(stored.schema[c].dataType)).otherwise(F.col(f"b.{c}"))
         if c in new.columns else F.col(f"b.{c}")).alias(c) for c in stored.columns])


def score_monitor(spark: SparkSession, scores_path: str, root: str) -> DataFrame:
    """Daily scoring volume, failures, mean PD and high-risk count per model.

    The aggregate keeps one state row per (model, day): its state grows with
    days and models, not with scores.  Complete output is rewritten per
    batch, so a replayed batch leaves the same table.
    """
    scores = _stream(spark, scores_path)
    agg = scores.groupBy("model", utc_day("scored_at").alias("score_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.count(F.when(F.col("predicted_pd").isNull(), 1)).cast("bigint").alias("failed"),
        F.avg("predicted_pd").alias("mean_pd"),
        F.count(F.when(F.col("predicted_pd") > 0.5, 1)).cast("bigint").alias("high_risk"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/daily")

    _run(agg, per_batch, f"{root}/checkpoint", output_mode="complete")
    return spark.read.parquet(f"{root}/daily")


def intake_monitor(spark: SparkSession, extract_path: str, root: str) -> DataFrame:
    """Lines, repeats, invalid lines and facilities per extraction day."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.groupBy(utc_day("extracted_at").alias("extract_day"))
         .agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}"))
        classified = X.classify(batch).withColumn("raw_id", X.trimmed("raw_id"))
        X.quarantine_rows(classified).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")
        classified.select(
            "extract_file", "line_no", utc_day("extracted_at").alias("extract_day"),
            F.col("reason").isNull().alias("valid"), X.parse_id("raw_id").alias("fid"),
            F.col("status").alias("st"),
        ).write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")
        batch.unpersist()

    _run(_stream(spark, extract_path), per_batch, f"{root}/checkpoint")
    lines = (spark.read.parquet(f"{root}/lines").drop("batch")
             .dropDuplicates(["extract_file", "line_no"]))
    per_day = lines.groupBy("extract_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).cast("bigint").alias("invalid"))
    valid = lines.where("valid")
    fac = (valid.select("extract_day", "fid").distinct().groupBy("extract_day")
           .agg(F.count(F.lit(1)).cast("bigint").alias("facilities")))
    dflt = (valid.where(F.col("st") == 1).select("extract_day", "fid").distinct()
            .groupBy("extract_day").agg(F.count(F.lit(1)).cast("bigint").alias("defaults_reported")))
    rows = (spark.read.parquet(f"{root}/rows").groupBy("extract_day")
            .agg(F.sum("rows").cast("bigint").alias("rows")))
    return (per_day.join(rows, "extract_day", "left").join(fac, "extract_day", "left")
            .join(dflt, "extract_day", "left")
            .select("extract_day", "lines",
                    (F.col("rows") - F.col("lines")).cast("bigint").alias("repeats"), "invalid",
                    F.coalesce("facilities", F.lit(0)).cast("bigint").alias("facilities"),
                    F.coalesce("defaults_reported", F.lit(0)).cast("bigint").alias("defaults_reported")))
