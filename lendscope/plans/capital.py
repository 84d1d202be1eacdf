"""Regulatory capital by the Basel formula for residential mortgages."""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, RiskPolicy

PD_FLOOR = 0.0005
CORRELATION = 0.15
CONFIDENCE = 0.999
RISK_WEIGHT_FACTOR = 12.5


def regulatory_capital(loans: DataFrame, scores: DataFrame, model: str = "boost_primary", unscored_pd: float = 0.05,
                       policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Expected loss, capital and risk-weighted assets of every facility in the book.

    A facility without a usable score gets *unscored_pd*; a defaulted one has a PD of 1 and
    needs no capital beyond its expected loss.
    """
    @F.pandas_udf("double")
    def stressed_pd(pds: pd.Series) -> pd.Series:
        """The default rate of such facilities in the worst year in a thousand."""
        normal = NormalDist()
        shock = sqrt(CORRELATION) * normal.inv_cdf(CONFIDENCE)
        known = {p: normal.cdf((normal.inv_cdf(p) + shock) / sqrt(1 - CORRELATION)) for p in pds.unique() if 0 < p < 1}
        return pds.map(known).astype(float)

    usable = scores.where((F.col("model") == model) & F.col("predicted_pd").between(0, 1)).select("id", "predicted_pd")
    defaulted = F.col("status") == 1
    rated = loans.select("id", "loan_amount", "status").join(usable, "id", "left").select(
        "id", "loan_amount", "status",
        F.when(defaulted, 1.0).otherwise(F.greatest(F.coalesce("predicted_pd", F.lit(unscored_pd)), F.lit(PD_FLOOR))).alias("pd"),
        F.when(defaulted, policy.stage3_lgd).otherwise(policy.lgd).alias("lgd"))
    loss = F.col("pd") * F.col("lgd")
    ratio = F.when(F.col("pd") == 1, 0.0).otherwise(F.col("lgd") * stressed_pd("pd") - loss)
    return rated.withColumn("capital_ratio", ratio).select(
        "id", "loan_amount", "status", "pd", "lgd", (loss * F.col("loan_amount")).alias("expected_loss_usd"), "capital_ratio",
        (F.col("capital_ratio") * F.col("loan_amount")).alias("capital_usd"),
        (RISK_WEIGHT_FACTOR * F.col("capital_ratio") * F.col("loan_amount")).alias("rwa_usd"))
