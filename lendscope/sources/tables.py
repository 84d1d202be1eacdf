"""Reading the portfolio tables.

Tables are Parquet folders or files named after the table under one base
path (``<base>/loan_book.parquet`` …).  Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("loan_book", "loan_extract", "extract_manifest", "pd_scores",
          "field_glossary", "model_catalog")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def loan_book(spark: SparkSession, base: str) -> DataFrame:
    """The typed facility table: one row per facility, key ``id``."""
    return read_table(spark, base, "loan_book")


def loan_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw landed CSV extract lines, all fields as text."""
    return read_table(spark, base, "loan_extract")


def extract_manifest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "extract_manifest")


def pd_scores(spark: SparkSession, base: str) -> DataFrame:
    """Model scores: (model, id, predicted_pd, actual_status, scored_at)."""
    return read_table(spark, base, "pd_scores")


def field_glossary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "field_glossary")


def model_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_catalog")
