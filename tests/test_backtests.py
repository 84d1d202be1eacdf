"""Facility history, capital and model backtests against plain Python, on the odd tables."""

import math
import re
import uuid
from collections import defaultdict
from statistics import NormalDist, variance

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lendscope import jobs
from lendscope.policy import LOAN_COLUMNS
from lendscope.sources import store, tables

BASE = sf_dir("odd")


@pytest.fixture(scope="module")
def book(spark):
    return {r["id"]: r for r in tables.loan_book(spark, BASE).collect()}


@pytest.fixture(scope="module")
def scores(spark):
    return tables.pd_scores(spark, BASE).collect()


def test_model_comparison_is_delongs(spark, scores):
    sample = [s for s in scores if s["id"] % 20 == 0]
    by_model = defaultdict(dict)
    for s in sample:
        if s["predicted_pd"] is not None:
            by_model[s["model"]][s["id"]] = s
    got = {(r["model_a"], r["model_b"]): r for r in jobs.backtest.model_comparison_test(
        tables.pd_scores(spark, BASE).where("id % 20 = 0")).collect()}
    assert got.keys() == {(a, b) for a in by_model for b in by_model if a < b}
    for (a, b), r in got.items():
        ids = by_model[a].keys() & by_model[b].keys()
        groups = {s: [i for i in ids if by_model[a][i]["actual_status"] == s] for s in (0, 1)}

        def placement(model, i, status):
            mine, others = by_model[model][i]["predicted_pd"], [by_model[model][o]["predicted_pd"] for o in groups[1 - status]]
            right = (lambda o: o < mine) if status else (lambda o: o > mine)
            return (sum(map(right, others)) + sum(o == mine for o in others) / 2) / len(others)

        moved = {s: [placement(a, i, s) - placement(b, i, s) for i in groups[s]] for s in (0, 1)}
        error = math.sqrt(sum(variance(moved[s]) / len(moved[s]) for s in (0, 1)))
        difference = sum(moved[1]) / len(moved[1])
        assert r["facilities"] == len(ids)
        assert math.isclose(r["auc_difference"], difference, abs_tol=1e-12) and math.isclose(r["standard_error"], error, rel_tol=1e-9)
        assert math.isclose(r["p_value"], 2 * (1 - NormalDist().cdf(abs(difference / error))), abs_tol=1e-6)


def test_models_of_one_class_cannot_be_compared(spark):
    rows = [(m, i, 0.1 * i, 0) for m in "ab" for i in range(3)]
    [r] = jobs.backtest.model_comparison_test(
        spark.createDataFrame(rows, "model string, id long, predicted_pd double, actual_status int")).collect()
    assert r["facilities"] == 3 and [r[c] for c in r.asDict() if c not in ("model_a", "model_b", "facilities")] == [None] * 6


def test_capital_of_known_facilities(spark, book):
    got = {r["id"]: r for r in jobs.regulatory_capital_run(spark, BASE).collect()}
    assert got.keys() == book.keys()
    assert all(0 <= r["capital_ratio"] <= r["lgd"] for r in got.values())
    # PD 1%, LGD 45%: the published risk weight of a residential mortgage is 56.40%.
    loans = spark.createDataFrame([(1, 100.0, 0), (2, 100.0, 1), (3, 100.0, 0)], "id long, loan_amount double, status int")
    scored = spark.createDataFrame([("boost_primary", 1, 0.01), ("other", 3, 0.5), ("boost_primary", 9, 0.5)],
                                   "model string, id long, predicted_pd double")
    rows = {r["id"]: r for r in jobs.capital.regulatory_capital(loans, scored).collect()}
    assert abs(rows[1]["rwa_usd"] - 56.40) < 0.01
    assert rows[2]["capital_usd"] == 0 and rows[2]["expected_loss_usd"] == 65 and rows[3]["pd"] == 0.05


def test_named_table_is_created_once(spark, book):
    name = f"loans_{uuid.uuid4().hex[:8]}"
    created = jobs.create_loan_table(spark, BASE, name)
    assert created.schema == tables.loan_book(spark, BASE).select(*LOAN_COLUMNS).schema
    other = tables.loan_book(spark, BASE).limit(1).select("id", F.lit("made up").alias("region"))
    assert store.create_table(other, name).columns == list(LOAN_COLUMNS)
    assert spark.sql(f"SELECT count(*), count(DISTINCT id) FROM {name}").first() == (len(book), len(book))
