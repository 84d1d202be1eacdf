"""Default models: held-out accuracy gates, scoring laws and attribution identities."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from lendscope import jobs

SF = "sf0.01"


def _gini(status, pd_):
    ranks = pd.Series(pd_).rank(method="average").to_numpy()
    y = np.asarray(status)
    n1 = int((y == 1).sum())
    n0 = int((y == 0).sum())
    auc = (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    return 2 * auc - 1


@pytest.fixture(scope="module")
def test_scores(spark):
    return jobs.default_model_training(spark, sf_dir(SF)).toPandas()


@pytest.fixture(scope="module")
def attributions(spark):
    return jobs.feature_attributions(spark, sf_dir(SF)).toPandas()


def test_models_score_exactly_the_test_part(spark, test_scores):
    split = jobs.stratified_holdout_split(spark, sf_dir(SF)).toPandas()
    test_ids = set(split.loc[split["split"] == "test", "id"])
    assert set(test_scores["model"]) == {"logit_c01", "boost_primary", "boost_balanced"}
    for _, part in test_scores.groupby("model"):
        assert part["id"].is_unique
        assert set(part["id"]) == test_ids
        assert part["predicted_pd"].between(0, 1).all()


def test_held_out_gini_gates(test_scores):
    gini = {m: _gini(p["actual_status"], p["predicted_pd"]) for m, p in test_scores.groupby("model")}
    assert all(g > 0.4 for g in gini.values()), gini
    assert gini["boost_primary"] >= gini["logit_c01"] - 0.02, gini


def test_balanced_weights_inflate_mean_pd(test_scores):
    part = test_scores[test_scores["model"] == "boost_balanced"]
    assert part["predicted_pd"].mean() > part["actual_status"].mean()


def test_single_model_queries_are_slices_of_training(spark, test_scores):
    for name, model in [("logistic_default_model", "logit_c01"),
                        ("boosted_default_model", "boost_primary"),
                        ("balanced_boosted_default_model", "boost_balanced")]:
        got = getattr(jobs, name)(spark, sf_dir(SF)).toPandas().sort_values("id")
        want = test_scores[test_scores["model"] == model].sort_values("id")
        assert list(got.columns) == ["id", "predicted_pd", "actual_status"]
        assert np.allclose(got["predicted_pd"].to_numpy(), want["predicted_pd"].to_numpy())


def test_scoring_ignores_partitioning(spark):
    from lendscope.plans import models
    from lendscope.sources import tables

    trained = jobs.trained_models(spark, sf_dir(SF))
    book = tables.loan_book(spark, sf_dir(SF))
    one = models.score(trained, "logit_c01", models.transform(trained.prep, book.coalesce(1)))
    many = models.score(trained, "logit_c01",
                        models.transform(trained.prep, book.repartition(7, "region")))
    a = one.select("id", "predicted_pd").toPandas().sort_values("id").reset_index(drop=True)
    b = many.select("id", "predicted_pd").toPandas().sort_values("id").reset_index(drop=True)
    assert a["id"].equals(b["id"])
    assert np.allclose(a["predicted_pd"], b["predicted_pd"], atol=1e-12)


def test_batch_scores_cover_the_refreshed_book(spark):
    scores = jobs.batch_score_facilities(spark, sf_dir(SF)).toPandas()
    book = jobs.loan_book_upsert(spark, sf_dir(SF)).select("id").toPandas()
    assert scores["predicted_pd"].notna().all()
    assert scores["predicted_pd"].between(0, 1).all()
    for _, part in scores.groupby("model"):
        assert part["id"].is_unique
        assert set(part["id"]) == set(book["id"])


def test_attributions_add_up_to_log_odds(test_scores, attributions):
    scores = test_scores[test_scores["model"] == "boost_primary"].set_index("id")["predicted_pd"]
    assert attributions["base_value"].nunique() == 1
    total = attributions.groupby("id")["attribution"].sum() + attributions["base_value"].iloc[0]
    p = scores.loc[total.index].clip(1e-15, 1 - 1e-15)
    assert np.allclose(total.to_numpy(), np.log(p / (1 - p)).to_numpy(), atol=1e-6)
    counts = attributions.groupby("id")["feature"].nunique()
    assert counts.nunique() == 1 and set(scores.index) == set(counts.index)


def test_feature_importance_is_mean_absolute_attribution(spark, attributions):
    got = jobs.feature_importance(spark, sf_dir(SF)).toPandas().sort_values("importance_rank")
    mean_abs = attributions.assign(a=attributions["attribution"].abs()).groupby("feature")["a"].mean()
    want = sorted(mean_abs.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert list(got["importance_rank"]) == list(range(1, len(want) + 1))
    assert list(got["feature"]) == [f for f, _ in want]
    assert np.allclose(got["mean_abs_attribution"], [v for _, v in want])
    assert (got["mean_abs_attribution"] >= 0).all()
    assert got["mean_abs_attribution"].is_monotonic_decreasing


def test_attribution_summary_keeps_top_twenty(spark, attributions):
    got = jobs.attribution_summary(spark, sf_dir(SF)).toPandas()
    mean_abs = attributions.assign(a=attributions["attribution"].abs()).groupby("feature")["a"].mean()
    top = [f for f, _ in sorted(mean_abs.items(), key=lambda kv: (-kv[1], kv[0]))[:20]]
    assert set(got["feature"]) == set(top)
    assert len(got) == attributions["id"].nunique() * len(top)
    ranks = dict(zip(got["feature"], got["importance_rank"]))
    assert all(ranks[f] == i + 1 for i, f in enumerate(top))


def test_adverse_action_reasons_brute_force(spark, test_scores, attributions):
    got = jobs.adverse_action_reasons(spark, sf_dir(SF)).toPandas()
    primary = test_scores[test_scores["model"] == "boost_primary"]
    risky = primary[primary["predicted_pd"] > 0.70]
    if risky.empty:
        assert got.empty
        return
    lowest = risky["id"].min()
    assert set(got["id"]) == {lowest}
    rows = attributions[attributions["id"] == lowest].copy()
    rows["abs"] = rows["attribution"].abs()
    rows = rows.sort_values(["abs", "feature"], ascending=[False, True])
    k = 15
    named = rows.head(k - 1 if len(rows) > k else k)
    got = got.sort_values("reason_rank")
    assert list(got["reason_rank"]) == list(range(1, len(got) + 1))
    assert list(got["feature"])[:len(named)] == list(named["feature"])
    if len(rows) > k:
        assert got["feature"].iloc[-1] == "other features"
        assert math.isclose(got["attribution"].iloc[-1], rows["attribution"].iloc[k - 1:].sum(),
                            abs_tol=1e-9)


def test_cross_validation_folds(spark):
    book_rows = jobs.dataset_summary(spark, sf_dir(SF)).collect()[0]["total_rows"]
    got = jobs.stratified_cross_validation(spark, sf_dir(SF)).toPandas()
    assert set(got["model"]) == {"logit_c01", "boost_primary", "boost_balanced"}
    for _, part in got.groupby("model"):
        folds = part[part["fold"] > 0].sort_values("fold")
        assert list(folds["fold"]) == [1, 2, 3, 4, 5]
        assert folds["rows"].sum() == book_rows
        assert folds["rows"].max() - folds["rows"].min() <= 2
        assert folds["auc"].between(0, 1).all()
        summary = part[part["fold"] == 0].iloc[0]
        assert summary["rows"] == book_rows
        assert math.isclose(summary["auc"], folds["auc"].mean(), rel_tol=1e-9)
