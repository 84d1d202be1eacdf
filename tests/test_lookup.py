"""Category codes give the same model inputs whether the code map is broadcast or shuffled."""

from conftest import sf_dir
from lendscope.operators import lookup
from lendscope.plans import features
from lendscope.sources import tables


def test_fits_broadcast_counts_only_up_to_the_bound(spark):
    df = spark.range(10)
    assert lookup.fits_broadcast(df, 10)
    assert not lookup.fits_broadcast(df, 9)


def test_broadcast_and_shuffled_code_maps_agree(spark, monkeypatch):
    book = tables.loan_book(spark, sf_dir("odd")).select("id", "region", "loan_purpose", "total_units")
    codes = features.category_code_map(book)
    texts = ["region", "loan_purpose", "total_units"]
    small = features.apply_category_codes(book, codes, texts).orderBy("id").toPandas()
    monkeypatch.setattr(features, "fits_broadcast", lambda df: False)
    large = features.apply_category_codes(book, codes, texts).orderBy("id").toPandas()
    assert small.equals(large)


def test_text_columns_are_coded_without_a_join_for_each(spark):
    book = spark.createDataFrame([(1, "north", None), (2, None, "b"), (3, "south", "a")], "id long, region string, grade string")
    codes = features.category_code_map(book.where("id < 3"))
    coded = features.apply_category_codes(book, codes, ["region", "grade"])
    assert [tuple(row) for row in coded.orderBy("id").collect()] == [(1, 1.0, 1.0), (2, 0.0, 0.0), (3, 2.0, 2.0)]
    assert "Join" not in coded._jdf.queryExecution().optimizedPlan().toString()
