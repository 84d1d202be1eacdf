"""Models fitted apart from the held-out facilities, with and without chosen columns."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lendscope import jobs
from lendscope.plans import models
from lendscope.sources import store, tables

SMALL = replace(models.DEFAULT_SETTINGS, trees=10, learning_rate=0.3)


def test_excluded_columns_and_other_held_out_facilities_change_no_score(spark, monkeypatch):
    monkeypatch.setattr(models, "train_apart", partial(models.train_apart, settings=SMALL))
    base = sf_dir("sf0.01")
    first = jobs.model_without_protected_attributes(spark, base).toPandas().set_index("id")
    metrics = {r["model"]: r["gini"] for r in store.read_current(spark, "restricted_model_metrics").collect()}
    assert set(metrics) == {"full", "restricted"} and min(metrics.values()) > 0.4
    assert first.notna().all(axis=None) and first[["full_pd", "restricted_pd"]].stack().between(0, 1).all()

    saved = store.read_current(spark, "restricted_model").first()["path"]
    again = models.load_preparation(spark, saved)
    again.models["boost_primary"] = models.load_model(saved, "boost_primary")
    assert not {"gender", "age"} & set(again.prep.features)
    rescored = models.test_scores(again).toPandas().set_index("id").predicted_pd
    assert (rescored.loc[first.index] == first.restricted_pd).all()

    # Made-up changes: another gender for everyone, and one held-out facility with other inputs.
    other = int(first.index[0])
    changed = tables.loan_book(spark, base).withColumn("gender", F.lit("made up")).withColumn(
        "income", F.when(F.col("id") == other, 1.0).otherwise(F.col("income")))
    monkeypatch.setattr(tables, "loan_book", lambda *_: changed)
    after = jobs.model_without_protected_attributes(spark, base).toPandas().set_index("id")
    kept = first.restricted_pd.drop(other)
    assert (after.restricted_pd.loc[kept.index] == kept).all()


def test_columns_left_out_of_all_models_change_no_score(spark, monkeypatch):
    small = replace(SMALL, trees=5, logit_max_iter=50)
    base = sf_dir("sf0.01")
    first = jobs.application_stage_models(spark, base, settings=small).toPandas().set_index(["model", "id"]).predicted_pd
    assert first.between(0, 1).all() and set(first.index.get_level_values(0)) == set(models.MODEL_NAMES)
    saved = store.read_current(spark, "application_models").first()
    assert saved["excluded"] == sorted(jobs.PRICING_COLUMNS)
    prep = models.load_preparation(spark, saved["path"]).prep
    assert prep.excluded == saved["excluded"]
    assert not {*jobs.PRICING_COLUMNS, "upfront_to_loan", "flag_high_rate"} & set(prep.features)
    assert {"composite_risk_score", "flag_high_ltv", "income"} <= set(prep.features)

    # Made-up changes: prices are blanked or set to one value.
    changed = tables.loan_book(spark, base).withColumn("upfront_charges", F.lit(None).cast("double")).withColumn(
        "rate_of_interest", F.lit(99.0))
    monkeypatch.setattr(tables, "loan_book", lambda *_: changed)
    after = jobs.application_stage_models(spark, base, settings=small).toPandas().set_index(["model", "id"]).predicted_pd
    assert len(after) == len(first) and (after.loc[first.index] == first).all()


def test_unknown_columns_cannot_be_left_out(spark):
    with pytest.raises(ValueError, match="no_such_column"):
        models.prepare(tables.loan_book(spark, sf_dir("odd")), exclude=["no_such_column"])


def test_models_score_together_as_they_do_alone(spark):
    trained = models.prepare(tables.loan_book(spark, sf_dir("odd")))
    models.fit_missing(trained, settings=replace(SMALL, trees=3, logit_max_iter=20))
    together = {(r["model"], r["id"]): r["predicted_pd"] for r in models.score_together(trained, trained.split).collect()}
    alone = {(name, r["id"]): r["predicted_pd"]
             for name in models.MODEL_NAMES for r in models.score(trained, name, trained.split).collect()}
    assert together == alone


def test_every_row_is_scored_in_one_fold(spark):
    book = tables.loan_book(spark, sf_dir("odd"))
    got = models.cross_validated_auc(book, k=2, settings=replace(SMALL, trees=3), names=("boost_primary",)).toPandas()
    folds = got[got.fold > 0]
    assert sorted(got.fold) == [0, 1, 2] and folds.rows.sum() == book.count()
    assert folds.auc.between(0.5, 1).all() and abs(got[got.fold == 0].auc.item() - folds.auc.mean()) < 1e-9


def test_progress_ends_at_the_models_own_auc(spark):
    small = replace(SMALL, trees=6)
    base = sf_dir("odd")
    got = {r["trees"]: r for r in jobs.boosting_progress(spark, base, settings=small).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6] and got[6]["train_auc"] > got[1]["train_auc"]
    trained = jobs.trained_models(spark, base, ("boost_primary",), settings=small)
    scored = models.test_scores(trained)
    first = replace(small, trees=2)
    assert got[6]["test_auc"] == pytest.approx(jobs.validation.roc_auc_gini(scored).first()["auc"], abs=1e-9)
    again = models.test_scores(jobs.trained_models(spark, base, ("boost_primary",), settings=first))
    assert got[2]["test_auc"] == pytest.approx(jobs.validation.roc_auc_gini(again).first()["auc"], abs=1e-9)
