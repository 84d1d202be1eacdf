"""Hand-worked cases: one-class models, empty columns, alerts, provisions, CSV records, drift."""

import datetime as dt
import math

from lendscope.functions.quantiles import exact_quantiles
from lendscope.operators.ranking import with_row_number
from lendscope.plans import monitoring, provisions, validation
from lendscope.policy import LOAN_COLUMNS
from lendscope.sources import loans_csv

SCORES = "model string, id long, predicted_pd double, actual_status int"
BOOK = "id long, year int, loan_amount double, ltv double, dtir1 double, credit_score int, status int"


def test_one_class_model_has_null_metrics(spark):
    scores = spark.createDataFrame([("calm", 1, 0.2, 0), ("calm", 2, 0.4, 0),
                                    ("mixed", 1, 0.2, 0), ("mixed", 2, 0.4, 1)], SCORES)
    got = {r["model"]: r for r in validation.model_metrics(scores).collect()}
    assert got["calm"]["ks"] is None and got["calm"]["average_precision"] is None
    assert got["mixed"]["ks"] == 1.0 and got["mixed"]["average_precision"] == 1.0
    assert validation.validation_scorecard(scores).count() == 2
    assert validation.discrimination_grades(scores).count() == 2


def test_rankings_and_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([(1, None), (2, None)], "id long, income double")
    assert exact_quantiles(empty, "income", {"p": 0.5}).first()["p"] is None
    assert with_row_number(empty.where("income is not null"), "income").count() == 0
    assert validation.roc_auc_gini(spark.createDataFrame([], SCORES)).count() == 0


def test_alerts_follow_extraction_order(spark):
    day = lambda n, hour=0: dt.datetime(2026, 1, n, hour)
    book = spark.createDataFrame([(1, 2020, 1.0, 80.0, None, 700, 0)], BOOK)
    schema = "id long, extract_file string, line_no long, extracted_at timestamp, ltv double, dtir1 double, credit_score int, status int"
    versions = spark.createDataFrame([
        (1, "b", 1, day(1), 95.0, None, 700, 0),       # LTV crosses 90
        (1, "a", 1, day(1, 5), 95.0, 50.0, 700, 0),    # DTI crosses 43, from null
        (1, "a", 2, day(3), 85.0, 50.0, 700, 1),       # defaults; LTV is back
        (1, "a", 3, day(4), 91.0, 50.0, 700, 1),       # LTV crosses again
        (2, "a", 4, day(1), 99.0, 50.0, 500, 1),       # a first version raises nothing
    ], schema)
    got = {(r["extract_file"], r["line_no"], r["trigger"], r["previous_value"], r["new_value"])
           for r in monitoring.early_warning_alerts(book, versions).collect()}
    assert got == {("b", 1, "high_ltv", 80.0, 95.0), ("a", 1, "high_dti", None, 50.0),
                   ("a", 2, "default", 0.0, 1.0), ("a", 3, "high_ltv", 85.0, 91.0)}


def test_full_book_provisions_keep_incomplete_facilities(spark):
    book = spark.createDataFrame([
        (1, 2020, 100.0, None, None, None, 1), (2, 2020, 100.0, None, 10.0, 700, 0),
        (3, 2020, 100.0, 95.0, None, 700, 0), (4, 2020, 100.0, 50.0, 10.0, 700, 0)], BOOK)
    scores = spark.createDataFrame([("boost_primary", 4, 0.3, 0), ("boost_primary", 9, 0.9, 1)], SCORES)
    got = {r["id"]: (r["ifrs9_stage"], r["tier_no"], r["incomplete"], round(r["provision_usd"], 6))
           for r in provisions.full_book_provision_run(book, scores).collect()}
    assert got == {1: (3, None, True, 65.0), 2: (1, None, True, 2.25),
                   3: (2, None, True, 13.5), 4: (2, 3, False, 13.5)}


def test_rollforward_accounts_for_new_and_moved_facilities(spark):
    opening = spark.createDataFrame([(1, 2020, 100.0, 50.0, 10.0, 700, 0)], BOOK)
    closing = spark.createDataFrame([(1, 2020, 200.0, 50.0, 10.0, 700, 1), (2, 2020, 100.0, 50.0, 10.0, 700, 0)], BOOK)
    got = {(r["opening_stage"], r["closing_stage"]): tuple(r)[2:] for r in
           provisions.provision_rollforward(opening, closing).collect()}
    assert got == {(1, 3): (1, 100.0, 200.0, 2.25, 130.0, 127.75), (0, 1): (1, 0.0, 100.0, 0.0, 2.25, 2.25)}


def test_csv_records(spark):
    def record(**fields):
        return ",".join(fields.get(c, "") for c in LOAN_COLUMNS)

    good = dict(id="7", year="2020", loan_amount="100.5", status="0", term="360.0")
    rows = [(1, ",".join(LOAN_COLUMNS)), (2, record(**good, region='"North, ""Upper"""')),
            (3, record(**{**good, "status": "1"}, region=" South ")), (4, record(**{**good, "year": "20l9"})),
            (5, record(**good) + ",note"), (6, " ID " + record())]
    records = loans_csv.parse_csv_lines(spark.createDataFrame(rows, "line_no long, line string"))
    found = {r["line_no"]: (r["reason"], r["region"], r["term"]) for r in records.collect()}
    assert found[2] == (None, 'north, "upper"', 360)
    assert found[4][0] == "bad_year" and found[5][0] == "field_count" and not {1, 6} & set(found)
    kept = loans_csv.latest_records(records).collect()
    assert [(r["id"], r["region"], r["status"]) for r in kept] == [(7, "south", 1)]


def test_drift_is_zero_in_the_training_year(spark):
    trained = spark.createDataFrame([("m", dt.datetime(2020, 6, 1))], "model string, trained_at timestamp")
    scores = spark.createDataFrame([(m, i, i / 100, 0) for m in ("m", "other") for i in range(1, 41)], SCORES)
    book = spark.createDataFrame([(i, 2020 + (i > 20), 1.0, None, None, None, 0) for i in range(1, 41)], BOOK)
    got = {(r["model"], r["year"]): r for r in monitoring.model_drift_by_vintage(scores, book, trained).collect()}
    assert got["m", 2020]["psi"] == 0 and got["m", 2020]["scored"] == 20
    # All later scores lie above the last edge, where a tenth was expected.
    low = 1e-6
    want = (1 - 0.1) * math.log(1 / 0.1) + 9 * (low - 0.1) * math.log(low / 0.1)
    assert math.isclose(got["m", 2021]["psi"], want, rel_tol=1e-9)
    assert got["other", 2020]["psi"] is None and got["other", 2020]["training_year"] is None


def test_fair_lending_compares_with_the_best_group(spark):
    book = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None)], "id long, gender string, age string")
    scores = spark.createDataFrame([("boost_primary", 1, 0.1, 0), ("boost_primary", 2, 0.9, 0),
                                    ("boost_primary", 3, 0.1, 1)], SCORES)
    got = {(r["attribute"], r["group_value"]): tuple(r)[2:] for r in monitoring.fair_lending_review(book, scores).collect()}
    assert got["gender", "a"] == (2, 1, 50.0, 0.5, 50.0) and got["gender", "b"] == (1, 1, 100.0, 1.0, None)
    assert got["age", None][0] == 3
