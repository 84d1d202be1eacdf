"""From raw documents to encoded training text.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their
own columns; the last returns token ids.  *folder* holds the labels the quality stage
learns from and the benchmark whose passages must not be trained on.  Every stage takes
an empty table and gives back an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.bpe_codec import encoded_documents
from lendscope.llm.decontamination import without_contaminated
from lendscope.llm.exact_dedup import without_copies
from lendscope.llm.quality import good_documents
from lendscope.llm.simhash_dedup import without_near_duplicates
from lendscope.llm.storage import documents, materialise


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids, with a digest of what they decode to."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's output is written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
