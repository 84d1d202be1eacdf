"""Ranks over ranges: as many ranges as asked for, whatever values repeat."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import sf_dir
from lendscope.operators import ranking


def test_repeated_values_get_no_more_ranges_than_their_share(spark):
    loans = spark.read.parquet(f"{sf_dir('sf0.01')}/loan_book.parquet").where("credit_score is not null")
    loans = loans.select("id", F.when(F.col("id") % 3 == 0, 700).otherwise(F.col("credit_score")).alias("score"))
    ranges = ranking._with_ranges(loans, "score", False, "id", 1000)
    assert ranking._offsets(ranges, []).count() <= 2000
    assert ranges.groupBy("_ord_vb", "_ord_ib").count().agg(F.max("count")).first()[0] < loans.count() / 100

    ranked = ranking.with_row_number(loans, "score", buckets=1000)
    plain = F.row_number().over(Window.orderBy("score", "id"))
    assert ranked.withColumn("plain", plain).where("row_number != plain").count() == 0
