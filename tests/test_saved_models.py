"""Fitted models outlive the session that fitted them and follow the book."""

from conftest import sf_dir
from lendscope import jobs
from lendscope.sources import tables


def test_saved_model_scores_alike_after_a_restart_and_a_changed_book_gets_its_own(spark, monkeypatch):
    first = jobs.logistic_default_model(spark, sf_dir("odd")).orderBy("id").toPandas()
    monkeypatch.setattr(jobs, "_TRAINED", {})  # as a new session would begin
    fits = []
    monkeypatch.setattr(jobs.models, "fit_parallel", lambda todo, settings: fits.append(set(todo)) or {})
    again = jobs.logistic_default_model(spark, sf_dir("odd")).orderBy("id").toPandas()
    assert first.equals(again) and not fits
    matrix = jobs.model_feature_matrix(spark, sf_dir("odd"))
    assert len(matrix.columns) > 20 and "total_units" in matrix.columns and not fits

    path = jobs.trained_models(spark, sf_dir("odd"), ()).path
    book = tables.loan_book(spark, sf_dir("odd"))
    monkeypatch.setattr(tables, "loan_book", lambda *_: book.limit(900))
    assert jobs.trained_models(spark, sf_dir("odd"), ()).path != path and not fits
