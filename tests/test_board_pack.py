"""The board pack and the scorecard against plain recomputation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from lendscope import jobs
from lendscope.plans.monitoring import monthly_board_pack
from lendscope.sources import store


def test_month_ends_follow_restatements_and_quiet_months(spark):
    def at(month, day=5):
        return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)

    # Made-up facilities: 1 defaults and is cured, 2 never changes, 3 is new.
    book = spark.createDataFrame([(1, 100.0, 0), (2, 50.0, 1)], "id long, loan_amount double, status int")
    versions = spark.createDataFrame(
        [(1, 100.0, 0, "b", 1, at(1, 9)), (1, 100.0, 1, "a", 1, at(1, 20)), (3, 10.0, 1, "b", 2, at(1)),
         (1, 80.0, 0, "c", 1, at(4))],
        "id long, loan_amount double, status int, extract_file string, line_no long, extracted_at timestamp")
    rows = [tuple(r) for r in monthly_board_pack(book, versions).orderBy("month").collect()]
    january = (3, 3, 160.0, 100.0, 100.0)
    assert rows == [
        (dt.date(2026, 1, 1), *january, 1, 1, 0), (dt.date(2026, 2, 1), *january, 0, 0, 0),
        (dt.date(2026, 3, 1), *january, 0, 0, 0),
        (dt.date(2026, 4, 1), 3, 2, 140.0, pytest.approx(200 / 3), pytest.approx(6000 / 140), 0, 0, 1)]
    assert monthly_board_pack(book, versions.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_last_month_is_the_refreshed_book(spark, sf):
    last = jobs.monthly_board_pack(spark, sf_dir(sf)).orderBy("month").toPandas().iloc[-1]
    book = jobs.loan_book_upsert(spark, sf_dir(sf)).select("status", "loan_amount").toPandas()
    bad = book.status == 1
    assert (last.facilities, last.defaults) == (len(book), bad.sum())
    assert last.exposure_usd == pytest.approx(book.loan_amount.sum())
    assert last.exposure_weighted_rate_pct == pytest.approx(
        100 * book.loan_amount[bad].sum() / book.loan_amount.sum())


def test_scorecard_points_solve_the_regression_and_add_up(spark):
    card = jobs.composite_scorecard(spark, sf_dir("sf0.01")).toPandas()
    loans = spark.read.parquet(f"{sf_dir('sf0.01')}/loan_book.parquet").toPandas().set_index("id")
    assert (card.groupby("variable").facilities.sum() == len(loans)).all()
    assert (card.groupby("variable").defaults.sum() == loans.status.sum()).all()

    edges = {"ltv": [0, 60, 70, 80, 90, 100, np.inf], "dtir1": [0, 20, 30, 36, 43, 50, np.inf],
             "credit_score": [0, 580, 620, 660, 700, 740, 800, np.inf],
             "income": np.nanquantile(loans.income, np.linspace(0, 1, 6))}
    x, points = np.ones((len(loans), 5)), np.zeros(len(loans))
    for n, (variable, cuts) in enumerate(edges.items(), 1):
        band = pd.cut(loans[variable], cuts, labels=False, include_lowest=variable == "income").add(1).fillna(0)
        rows = card[card.variable == variable].set_index("band_no")
        assert band.value_counts().to_dict() == rows.facilities.to_dict()
        x[:, n] = band.map(rows.woe)
        points += band.map(rows.points).to_numpy()
    y, beta = loans.status.to_numpy(), np.zeros(5)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    for n, variable in enumerate(edges, 1):
        rows = card[card.variable == variable]
        assert np.allclose(rows.points, -beta[n] * rows.woe * 20 / np.log(2), atol=1e-5)
    totals = store.read_current(spark, "facility_points").toPandas().set_index("id").total_points
    assert np.allclose(totals.loc[loans.index], points)


def test_scorecard_of_a_book_without_defaults_or_rows(spark):
    from lendscope.plans.scorecard import composite_scorecard

    loans = spark.read.parquet(f"{sf_dir('odd')}/loan_book.parquet")
    card, _ = composite_scorecard(loans.where("status = 0"))
    assert {r.points for r in card.collect()} <= {0.0, -0.0}
    card, totals = composite_scorecard(loans.limit(0))
    assert card.count() == totals.count() == 0
