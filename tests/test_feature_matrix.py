"""The model feature matrix: one row per facility, every feature numeric, finite and filled."""

import math

import pytest

from conftest import sf_dir
from lendscope.plans import models
from lendscope.sources import tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feature_matrix_is_clean_and_complete(spark, sf):
    book = tables.loan_book(spark, sf_dir(sf))
    matrix = models.model_feature_matrix(book)
    rows = matrix.toPandas()
    ids = [r[0] for r in book.select("id").collect()]
    assert sorted(rows["id"]) == sorted(ids)
    assert set(rows["split"]) <= {"train", "test"}
    features = [c for c in rows.columns if c not in ("id", "status", "split")]
    assert features
    for c in features:
        values = rows[c].tolist()
        assert all(v is not None and not (isinstance(v, float) and not math.isfinite(v))
                   for v in values), c
