"""Exact quantiles against numpy, with ties, nulls, groups and values past the approximate pass's exact range."""

import numpy as np
import pandas as pd

from lendscope.functions.quantiles import exact_quantiles

PROBS = {"low": 0.0, "fifth": 0.2, "quarter": 0.25, "mid": 0.5, "upper": 0.75, "high": 1.0}


def test_grouped_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    sizes = {"one": 1, "two": 2, "seven": 7, "many": 300_000}
    rows = pd.concat([pd.DataFrame({"size": name, "v": rng.lognormal(3, 2, n)}) for name, n in sizes.items()]
                     + [pd.DataFrame({"size": "ties", "v": np.repeat([1.0, 4.0, 4.5], [50, 3, 47])}),
                        pd.DataFrame({"size": ["seven", "nulls"], "v": [np.nan, np.nan]})])
    df = spark.createDataFrame(rows).selectExpr("size", "nanvl(v, null) v").repartition(5)
    got = {r["size"]: r for r in exact_quantiles(df, "v", PROBS, ["size"]).collect()}
    assert set(got) == {*sizes, "ties"}
    for name, part in rows.dropna().groupby("size"):
        want = np.quantile(part.v, list(PROBS.values()))
        assert np.allclose([got[name][p] for p in PROBS], want, rtol=1e-12), name


def test_no_values_give_one_row_of_nulls(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", {"mid": 0.5}).first()["mid"] is None
