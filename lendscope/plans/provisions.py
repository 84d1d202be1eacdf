"""Provisions for the whole book: no facility is left out for a missing value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..policy import DEFAULT_POLICY, RiskPolicy
from .reports import stage_factor_expr
from .tiers import assign_risk_tier

RISKY_TIERS = (3, 4)


def full_book_stage(policy: RiskPolicy = DEFAULT_POLICY, more_risk: Column | None = None) -> Column:
    """Impairment stage of any facility; a missing value triggers nothing."""
    risk = ((F.col("ltv") > policy.high_ltv), (F.col("dtir1") > policy.high_dti),
            (F.col("credit_score") < policy.stage2_score), F.lit(False) if more_risk is None else more_risk)
    triggered = F.greatest(*[F.coalesce(r, F.lit(False)).cast("int") for r in risk]) == 1
    return F.when(F.col("status") == 1, 3).when(triggered, 2).otherwise(1).cast("int")


def full_book_provision_run(loans: DataFrame, scores: DataFrame,
                            policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stage and provision per facility, by risk limits and the primary model's tier."""
    tiers = assign_risk_tier(scores, policy=policy).select("id", "tier_no")
    staged = loans.join(tiers, "id", "left").withColumn(
        "ifrs9_stage", full_book_stage(policy, F.col("tier_no").isin(*RISKY_TIERS)))
    incomplete = F.col("ltv").isNull() | F.col("dtir1").isNull() | F.col("credit_score").isNull()
    return staged.select("id", "loan_amount", "status", F.col("tier_no").cast("int").alias("tier_no"),
                         incomplete.alias("incomplete"), "ifrs9_stage",
                         (F.col("loan_amount") * stage_factor_expr(policy=policy)).alias("provision_usd"))


def provision_rollforward(opening: DataFrame, closing: DataFrame,
                          policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """How facilities, exposure and provision moved between stages from one book to the next."""
    def staged(book: DataFrame, name: str) -> DataFrame:
        rows = book.select("id", F.col("loan_amount").alias(f"{name}_exposure"),
                           full_book_stage(policy).alias(f"{name}_stage"))
        return rows.withColumn(f"{name}_provision",
                               F.col(f"{name}_exposure") * stage_factor_expr(f"{name}_stage", policy))

    moved = staged(closing, "closing").join(staged(opening, "opening"), "id", "left").fillna(
        0, ["opening_stage"])
    sums = {c: F.coalesce(F.sum(c), F.lit(0.0)) for c in (
        "opening_exposure", "closing_exposure", "opening_provision", "closing_provision")}
    return moved.groupBy("opening_stage", "closing_stage").agg(
        F.count(F.lit(1)).alias("facilities"), *[round_half_up(v, 2).alias(c) for c, v in sums.items()],
        round_half_up(sums["closing_provision"] - sums["opening_provision"], 2).alias("provision_change"))
