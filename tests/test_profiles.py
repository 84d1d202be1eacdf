"""Profiles, audits and the holdout split checked against brute-force pandas versions."""

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from lendscope import jobs

SFS = ["sf0.01", "odd"]


def _table(sf, name):
    return pq.read_table(os.path.join(sf_dir(sf), f"{name}.parquet"))


def _half_up(x, digits=2):
    q = 10 ** digits
    return math.floor(x * q + 0.5) / q


@pytest.mark.parametrize("sf", SFS)
def test_column_profile_matches_brute_force(spark, sf):
    book = _table(sf, "loan_book").to_pandas()
    glossary = _table(sf, "field_glossary").to_pandas()
    defs = {}
    for r in glossary.itertuples():
        defs.setdefault(r.column_name, r.definition)
    got = {r["column_name"]: r for r in jobs.column_profile(spark, sf_dir(sf)).collect()}
    assert set(got) == set(book.columns)
    n = len(book)
    for c in book.columns:
        nulls = int(book[c].isna().sum())
        r = got[c]
        assert r["null_count"] == nulls
        assert r["null_pct"] == pytest.approx(_half_up(100.0 * nulls / n) if n else 0.0)
        assert r["distinct_values"] == book[c].dropna().nunique()
        assert r["definition"] == defs.get(c, "not documented")
    types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(
        os.path.join(sf_dir(sf), "loan_book.parquet")).schema.fields}
    assert {c: got[c]["data_type"] for c in got} == types


@pytest.mark.parametrize("sf", SFS)
def test_dataset_summary_matches_brute_force(spark, sf):
    schema = spark.read.parquet(os.path.join(sf_dir(sf), "loan_book.parquet")).schema
    book = _table(sf, "loan_book").to_pandas()
    kinds = [f.dataType.typeName() for f in schema.fields]
    numeric = sum(k in ("integer", "long", "short", "byte", "float", "double") for k in kinds)
    (row,) = jobs.dataset_summary(spark, sf_dir(sf)).collect()
    assert row["total_rows"] == len(book)
    assert row["total_columns"] == len(book.columns)
    assert row["numeric_columns"] == numeric
    assert row["text_columns"] == sum(k == "string" for k in kinds)
    assert row["columns_with_nulls"] == int((book.isna().sum() > 0).sum())


@pytest.mark.parametrize("sf", SFS)
def test_constant_feature_audit_matches_brute_force(spark, sf):
    book = _table(sf, "loan_book").to_pandas()
    coded = {r["column_name"] for r in jobs.category_code_map(spark, sf_dir(sf)).collect()}
    numeric = [c for c in book.columns
               if pd.api.types.is_numeric_dtype(book[c]) and c not in ("id", "status")]
    got = {r["feature"]: r for r in jobs.constant_feature_audit(spark, sf_dir(sf)).collect()}
    assert set(got) == set(numeric) | coded
    for c, r in got.items():
        # coded text columns give missing text its own code, so it counts as a value
        col = book[c].fillna("nan") if c in coded else book[c]
        d = col.dropna().nunique()
        assert r["distinct_values"] == d, c
        assert r["is_constant"] == (d <= 1), c


def _quota(n_rows, class_sizes):
    total = math.ceil(0.2 * n_rows)
    exact = {k: 0.2 * v for k, v in class_sizes.items()}
    base = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - base[k]), -class_sizes[k]))
    for k in order[:left]:
        base[k] += 1
    return base


@pytest.mark.parametrize("sf", SFS)
def test_stratified_holdout_split_quotas_and_repeatability(spark, sf):
    book = _table(sf, "loan_book").to_pandas()
    split = jobs.stratified_holdout_split(spark, sf_dir(sf))
    rows = split.toPandas()
    assert len(rows) == len(book) and rows["id"].is_unique
    assert set(rows["split"]) <= {"train", "test"}
    merged = rows.merge(book[["id", "status"]], on="id", suffixes=("", "_book"))
    assert (merged["status"].fillna(-9) == merged["status_book"].fillna(-9)).all()
    sizes = book["status"].fillna(-9).value_counts().to_dict()
    test = rows[rows["split"] == "test"]["status"].fillna(-9).value_counts().to_dict()
    want = _quota(len(book), sizes)
    assert {k: test.get(k, 0) for k in want} == want
    # the same ids land in test however the input is partitioned
    from lendscope.plans import features
    from lendscope.sources import tables
    again = features.stratified_holdout_split(
        tables.loan_book(spark, sf_dir(sf)).repartition(5, "region")).toPandas()
    a = set(rows[rows["split"] == "test"]["id"])
    b = set(again[again["split"] == "test"]["id"])
    assert a == b


@pytest.mark.parametrize("sf", SFS)
def test_split_summary_follows_split(spark, sf):
    rows = jobs.stratified_holdout_split(spark, sf_dir(sf)).toPandas()
    got = {r["split"]: r for r in jobs.split_summary(spark, sf_dir(sf)).collect()}
    for part in ("train", "test"):
        p = rows[rows["split"] == part]
        defaults = int((p["status"] == 1).sum())
        performing = int((p["status"] == 0).sum())
        r = got[part]
        assert r["rows"] == len(p)
        assert r["defaults"] == defaults
        assert r["default_rate_pct"] == pytest.approx(100.0 * defaults / len(p))
        if defaults:
            assert r["imbalance_ratio"] == pytest.approx(performing / defaults)
        else:
            assert r["imbalance_ratio"] is None


@pytest.mark.parametrize("sf", SFS)
def test_approximate_column_profile_within_error(spark, sf):
    ext = _table(sf, "loan_extract").to_pandas()
    got = {r["column_name"]: r for r in jobs.approximate_column_profile(spark, sf_dir(sf)).collect()}
    assert set(got) == set(ext.columns)
    for c in ext.columns:
        s = ext[c]
        r = got[c]
        assert r["null_count"] == int(s.isna().sum()), c
        exact = s.dropna().nunique()
        assert abs(r["approx_distinct"] - exact) <= max(1, 0.05 * exact) + 1e-9, c
        if s.dtype == object and isinstance(s.dropna().iloc[0] if s.notna().any() else "", str):
            texts = s.dropna()
            assert r["blank_count"] == int(texts.str.strip().eq("").sum()), c
            want_len = int(texts.str.len().max()) if len(texts) else None
            assert r["max_length"] == want_len, c
        else:
            assert r["max_length"] is None, c


@pytest.mark.parametrize("sf", SFS)
def test_approximate_income_quintiles_close_to_exact(spark, sf):
    approx = {r["quintile"]: r for r in jobs.approximate_income_quintiles(spark, sf_dir(sf)).collect()}
    exact = {r["quintile"]: r for r in jobs.default_by_income_quintile(spark, sf_dir(sf)).collect()}
    book = _table(sf, "loan_book").to_pandas()
    income = book["income"].dropna().sort_values().reset_index(drop=True)
    n = len(income)
    assert set(approx) <= set(exact) | set(range(1, 6))
    for q, r in approx.items():
        e = exact.get(q)
        ties = int(income.isin([r["lower_edge"], r["upper_edge"]]).sum())
        if e is None:
            assert r["facilities"] <= 0.02 * n + ties
            continue
        assert abs(r["facilities"] - e["facilities"]) <= 0.02 * n + ties + 1
        if abs(r["facilities"] - e["facilities"]) <= 0.02 * n:
            assert abs(r["default_rate_pct"] - e["default_rate_pct"]) <= 1.0 + 1e-9
