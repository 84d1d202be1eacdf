"""Runs that publish many results, and Shapley values by their definition."""

from dataclasses import replace
from functools import partial
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from conftest import assert_same_rows, rows_of_spark, sf_dir
from lendscope import jobs
from lendscope.operators.treeshap import Tree, ensemble_shap
from lendscope.plans import models

BASE = sf_dir("odd")


def published(spark, job):
    found = {r["name"]: r for r in getattr(jobs, job)(spark, BASE).collect()}
    tables = {name: spark.read.parquet(r["path"]) for name, r in found.items()}
    assert all(tables[name].count() == r["rows"] for name, r in found.items())
    return tables


def test_report_suite_publishes_what_each_report_returns(spark):
    tables = published(spark, "portfolio_report_suite")
    assert set(tables) == set(jobs.REPORT_PACK)
    for name in ("portfolio_kpis", "ltv_tier_report", "ifrs9_staging", "ecl_provision_report"):
        assert_same_rows(rows_of_spark(tables[name]), rows_of_spark(getattr(jobs, name)(spark, BASE)))


def test_dashboard_refresh_publishes_every_dataset(spark):
    tables = published(spark, "dashboard_refresh")
    assert len(tables) == 14
    for name in ("class_balance", "tier_calibration", "roc_auc_gini"):
        assert_same_rows(rows_of_spark(tables[name]), rows_of_spark(getattr(jobs, name)(spark, BASE)))


def test_analysis_run_summarises_its_own_scores(spark, monkeypatch):
    small = replace(models.DEFAULT_SETTINGS, trees=4, learning_rate=0.3, logit_max_iter=20)
    monkeypatch.setattr(jobs, "trained_models", partial(jobs.trained_models, settings=small))
    [summary] = jobs.credit_risk_analysis_run(spark, BASE).collect()
    metrics = {r["model"]: r["auc"] for r in jobs.validation.roc_auc_gini(
        jobs.store.read_current(spark, "analysis_run/test_scores")).collect()}
    assert set(metrics) == set(models.MODEL_NAMES)
    assert summary["best_auc"] == max(metrics.values()) == metrics[summary["best_auc_model"]]
    assert summary["facilities"] == jobs.T.loan_book(spark, BASE).count()


def expected_output(tree, row, known, node=0):
    """The tree's mean output over the facilities it was fitted on, given the *known* features."""
    if tree.left[node] < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        return expected_output(tree, row, known, left if row[tree.feature[node]] <= tree.threshold[node] else right)
    return sum(tree.cover[side] / tree.cover[node] * expected_output(tree, row, known, side) for side in (left, right))


@pytest.mark.parametrize("seed", range(5))
def test_attributions_are_shapley_values(seed):
    rng, width = np.random.default_rng(seed), 4
    n = 15  # a full tree of three levels; features repeat on a path
    inner = np.arange(n) < 7
    cover = np.zeros(n)
    cover[7:] = rng.integers(1, 50, 8)
    for node in range(6, -1, -1):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    tree = Tree(np.where(inner, 2 * np.arange(n) + 1, -1), np.where(inner, 2 * np.arange(n) + 2, -1),
                rng.integers(0, width, n), rng.normal(size=n), rng.normal(size=n), cover, 0.7)
    rows = rng.normal(size=(6, width))
    found, base = ensemble_shap([tree], rows, 2.0)
    for row, values in zip(rows, found):
        for feature in range(width):
            others = [f for f in range(width) if f != feature]
            want = sum(factorial(k) * factorial(width - k - 1) / factorial(width)
                       * (expected_output(tree, row, {*known, feature}) - expected_output(tree, row, set(known)))
                       for k in range(width) for known in combinations(others, k))
            assert np.isclose(values[feature], 1.4 * want)
    assert np.isclose(base, 1.4 * expected_output(tree, rows[0], set()))
