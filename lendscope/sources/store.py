"""Publishing tables to the store with an atomic switch-over.

A table is written in full to a fresh version folder; only when the write
has committed does a new, immutable pointer file name that version (written
under a hidden name, then renamed into place; the newest pointer wins).  Readers always follow
the pointer, so they see either the old or the new table, never a partial
one, and a job stopped part-way can simply run again: an unfinished
version folder has no pointer and is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import session as S

POINTER = "_versions"


def table_root(spark: SparkSession, name: str) -> str:
    return f"{S.store_dir(spark)}/{name}"


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and switch readers to it."""
    spark = df.sparkSession
    root = table_root(spark, name)
    version = f"v-{uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    # Pointers are immutable files named by commit time; the newest one wins.
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    tmp = f"{root}/{POINTER}/.{stamp}.tmp"
    S.write_marker(spark, tmp, version)
    if not S.rename(spark, tmp, f"{root}/{POINTER}/{stamp}"):
        raise OSError(f"readers of {name} could not be switched to {version}")
    return f"{root}/{version}"


def current_path(spark: SparkSession, name: str) -> str | None:
    root = table_root(spark, name)
    stamps = [n for n in S.list_files(spark, f"{root}/{POINTER}") if not n.startswith(".")]
    if not stamps:
        return None
    version = S.read_marker(spark, f"{root}/{POINTER}/{max(stamps)}")
    return f"{root}/{version.strip()}"


def read_current(spark: SparkSession, name: str) -> DataFrame:
    path = current_path(spark, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been published")
    return spark.read.parquet(path)


def create_table(df: DataFrame, name: str) -> DataFrame:
    """The catalogue table *name*, created from *df* only if there is none yet.

    The rows are written first and the name is given to them last, so a job that
    stops part-way leaves no table; an existing one keeps its columns and rows.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = publish(df, f"tables/{name}")
        quoted = ".".join(f"`{part}`" for part in name.split("."))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} USING parquet LOCATION '{path}'")
    return spark.table(name)
