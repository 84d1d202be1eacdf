"""Loading a CSV export of the loan table into the typed book layout.

A portfolio often arrives first as one CSV file with a header row.  Header
names are matched case-insensitively, with ``-`` and spaces read as ``_``
(``Credit_Score`` and ``co-applicant_credit_type`` both match), extra columns
are ignored, and every field is typed by the same rules as landed extract
lines: text is trimmed and category case normalised, numbers are decimals
with an optional exponent (``1.1358E7``, as Spark and spreadsheets write
large values; ``360.0`` is a whole 360), and anything that does not parse
becomes null rather than failing the load.  The read is split across tasks by Spark's CSV source, so a large
export loads in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..policy import LOAN_COLUMNS
from . import extract as X


_WRONG_COUNT = "_wrong_count"  # where Spark's parser puts a record with more or fewer fields


def _normal(name: str) -> str:
    return re.sub(r"[\s\-.]+", "_", name.strip().lower())


def read_loans_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 34 loan columns of a header-row CSV, typed as in the loan book."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    found = {}
    for c in raw.columns:
        found.setdefault(_normal(c), c)
    missing = [c for c in LOAN_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"CSV at {path} lacks loan columns: {', '.join(missing)}")
    text = raw.select(*[F.col(f"`{found[c]}`").alias(c) for c in LOAN_COLUMNS])
    trimmed = text.select(*[X.trimmed(c).alias(c) for c in LOAN_COLUMNS])
    return trimmed.select(*X.typed_columns(X.EXPONENT_DECIMAL))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """CSV records (line_no, line) without a header row of their own, typed and checked.

    A record holds the 34 loan columns in order; a field in double quotes may hold
    commas, and "" in it is one quote mark.  Records that repeat the header are left
    out.  Gives line_no, ``reason`` (null when valid) and the typed columns.
    """
    fields = T.StructType([T.StructField(c, T.StringType()) for c in (*LOAN_COLUMNS, _WRONG_COUNT)])
    options = {"escape": '"', "columnNameOfCorruptRecord": _WRONG_COUNT}
    # A filter on the fields stays above inline; moved below, it would parse the line again for every field it names.
    named = lines.select("line_no", "line", F.inline(F.array(F.from_csv("line", F.lit(fields.simpleString()), options)))).select(
        "line_no", (F.col(_WRONG_COUNT).isNotNull() | (F.col("line") == "")).alias("wrong_count"), *LOAN_COLUMNS)
    trimmed = named.select("line_no", "wrong_count", *[X.trimmed(c).alias(c) for c in LOAN_COLUMNS])
    records = trimmed.where(F.lower("id").isNull() | (F.lower("id") != "id"))
    reason = F.when(F.col("wrong_count"), F.lit("field_count")).otherwise(X.failure_reason())
    return records.select("line_no", reason.alias("reason"), *X.typed_columns())


def latest_records(records: DataFrame) -> DataFrame:
    """The valid record of greatest line_no for each id."""
    rest = [c for c in LOAN_COLUMNS if c != "id"]
    return (records.where(F.col("reason").isNull()).groupBy("id")
            .agg(F.max_by(F.struct(*rest), "line_no").alias("record")).select("id", "record.*"))
