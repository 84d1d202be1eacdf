"""Tables that a job writes in order to read them more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import ensure_checkpoint_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write *df* as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of *df*, and
    values that differ from run to run (row numbers) stay as they were written.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
