"""Streaming intake resumes from its checkpoint: files landing in two waves, plus a rerun
with nothing new, give exactly the batch result (no loss, no double counting)."""

import os
import shutil
import tempfile

import pytest

from conftest import assert_same_rows, rows_of_duckdb, rows_of_spark, sf_dir
from lendscope.oracles import reference_sql
from lendscope.sources import tables
from lendscope.streaming import intake


def _landing_in_waves(spark, table, key):
    """Split a table into several files by ``key``; return (landing folder, first, rest)."""
    work = tempfile.mkdtemp(prefix="lendscope-stream-")
    staged = os.path.join(work, "staged")
    df = spark.read.parquet(tables.table_path(sf_dir("odd"), table))
    df.repartition(4, key).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    assert len(files) >= 2
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = len(files) // 2
    return work, landing, [os.path.join(staged, f) for f in files[:half]], \
        [os.path.join(staged, f) for f in files[half:]]


def _land(files, landing):
    for f in files:
        shutil.copy(f, landing)


def test_score_monitor_resumes_without_double_counting(spark):
    # split by id, so each model-day's scores arrive partly in each wave
    work, landing, first, rest = _landing_in_waves(spark, "pd_scores", "id")
    root = os.path.join(work, "job")
    _land(first, landing)
    intake.score_monitor(spark, landing, root)
    _land(rest, landing)
    intake.score_monitor(spark, landing, root)
    got = intake.score_monitor(spark, landing, root)
    cols, want = rows_of_duckdb(reference_sql("streaming_score_monitor"), sf_dir("odd"))
    assert got.columns == cols
    assert_same_rows(rows_of_spark(got), want)
