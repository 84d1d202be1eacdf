"""Datasets behind the portfolio dashboard: filter-grain measures and risk registers.

Measures are grouped by region and origination year (the dashboard's
filters), with null kept as its own group, so any slice the dashboard shows
is a sum over these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import label_of, lower_bound_grade
from ..functions.numeric import count_if, pct
from ..policy import DEFAULT_POLICY, RiskPolicy
from .features import with_risk_features
from .reports import ifrs9_stage_expr, stage_factor_expr
from .tiers import assign_risk_tier


def _staged_rows(loans: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Facilities with LTV, DTI and score known, with their IFRS 9 stage and ECL factor."""
    complete = (F.col("ltv").isNotNull() & F.col("dtir1").isNotNull()
                & F.col("credit_score").isNotNull())
    return (loans.where(complete).withColumn("ifrs9_stage", ifrs9_stage_expr(policy))
            .withColumn("_factor", stage_factor_expr(policy=policy)))


def default_rate_by_segment(loans: DataFrame) -> DataFrame:
    """Facilities, defaults and default rate (a fraction) per region and year."""
    return loans.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("facilities"),
        count_if(F.col("status") == 1).alias("defaults"),
    ).withColumn("default_rate", F.try_divide(F.col("defaults").cast("double"),
                                              F.col("facilities").cast("double")))


def exposure_weighted_pd(loans: DataFrame) -> DataFrame:
    """Σ defaulted exposure / Σ exposure per region and year."""
    return loans.groupBy("region", "year").agg(
        F.sum("loan_amount").alias("total_exposure"),
        F.sum(F.col("loan_amount") * F.col("status")).alias("defaulted_exposure"),
    ).withColumn("exposure_weighted_pd",
                 F.try_divide(F.col("defaulted_exposure"), F.col("total_exposure")))


def stage3_provision(loans: DataFrame, lgd: float | None = None,
                     policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stage 3 facilities, exposure and provision (exposure × LGD) per region."""
    lgd = policy.stage3_lgd if lgd is None else lgd
    staged = _staged_rows(loans, policy)
    s3 = F.col("ifrs9_stage") == 3
    return staged.groupBy("region").agg(
        count_if(s3).alias("stage3_facilities"),
        F.coalesce(F.sum(F.when(s3, F.col("loan_amount"))), F.lit(0.0)).alias("stage3_exposure"),
    ).withColumn("stage3_provision_usd", F.col("stage3_exposure") * F.lit(float(lgd)))


def ltv_breach_flag_expr(limit: float):
    return F.when(F.col("ltv") > limit, F.lit("high risk")).otherwise(F.lit("within limit"))


def ltv_breach_flag(loans: DataFrame, limit: float | None = None,
                    policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Label each facility 'high risk' above the LTV limit, else 'within limit'."""
    limit = policy.high_ltv if limit is None else limit
    return loans.select("id", "ltv", ltv_breach_flag_expr(limit).alias("ltv_flag"))


def top_risk_regions(loans: DataFrame, k: int = 5) -> DataFrame:
    """The k regions with the highest default rate (ties by region name)."""
    regions = loans.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("facilities"),
        pct(F.sum("status"), F.count(F.lit(1))).alias("default_rate_pct"))
    top = regions.orderBy(F.desc("default_rate_pct"), "region").limit(k)
    w = Window.orderBy(F.desc("default_rate_pct"), "region")
    return top.select(F.row_number().over(w).cast("int").alias("risk_rank"), "region",
                      "facilities", "default_rate_pct").orderBy("risk_rank")


def composite_score_heatmap(loans: DataFrame) -> DataFrame:
    """Facilities and default rate per composite risk score × region."""
    return with_risk_features(loans).groupBy("composite_risk_score", "region").agg(
        F.count(F.lit(1)).alias("facilities"),
        pct(F.sum("status"), F.count(F.lit(1))).alias("default_rate_pct"))


def provision_by_region_year(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Staged facilities, exposure, ECL provision and stage 3 share per region and year."""
    staged = _staged_rows(loans, policy)
    return staged.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("staged_facilities"),
        F.sum("loan_amount").alias("exposure"),
        F.sum(F.col("loan_amount") * F.col("_factor")).alias("provision_usd"),
        pct(count_if(F.col("ifrs9_stage") == 3), F.count(F.lit(1))).alias("stage3_share_pct"),
    )


def facility_risk_register(loans: DataFrame, scores: DataFrame, model: str = "boost_primary",
                           policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per facility: composite score, rating, IFRS 9 stage, LTV flag, PD and tier.

    The book and the model's scores are both keyed by id, so the join is a
    plain sort-merge (or broadcast, when AQE sees one side is small).
    """
    labels = [label for _, label in policy.ratings]
    feats = with_risk_features(loans, policy).select(
        "id", "composite_risk_score",
        label_of(lower_bound_grade("credit_score", policy.ratings), labels).alias("internal_rating"),
        ifrs9_stage_expr(policy).alias("ifrs9_stage"),
        ltv_breach_flag_expr(policy.high_ltv).alias("ltv_flag"),
    )
    tiers = assign_risk_tier(scores, model, policy).select("id", "predicted_pd", "tier_no")
    return feats.join(tiers, "id", "left").select(
        "id", "composite_risk_score", "internal_rating", "ifrs9_stage", "ltv_flag",
        "predicted_pd", "tier_no")
