"""Credit policy parameters: thresholds, band edges, grades and loss factors.

One frozen object holds every number the reports and features depend on, so a
team can run the same jobs under another policy without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskPolicy:
    # stress thresholds (percent, points)
    high_ltv: float = 90.0
    high_dti: float = 43.0
    low_score: float = 620.0
    stage2_score: float = 580.0
    low_income_quantile: float = 0.25
    high_rate_quantile: float = 0.75

    # exploratory band edges, right-closed (lo, hi]
    ltv_band_edges: tuple = (0.0, 60.0, 70.0, 80.0, 90.0, 100.0, float("inf"))
    ltv_band_labels: tuple = ("0-60", "60-70", "70-80", "80-90", "90-100", "100+")
    score_band_edges: tuple = (0.0, 580.0, 620.0, 660.0, 700.0, 740.0, 800.0, float("inf"))
    dti_band_edges: tuple = (0.0, 20.0, 30.0, 36.0, 43.0, 50.0, float("inf"))

    # report tiers: LTV tiers (upper bounds, right-closed, first tier open below)
    ltv_tiers: tuple = (
        (60.0, "LTV <=60%"), (70.0, "LTV 60-70%"), (80.0, "LTV 70-80%"),
        (90.0, "LTV 80-90%"), (100.0, "LTV 90-100%"), (None, "LTV >100%"),
    )
    # income segments (upper bounds, right-closed)
    income_segments: tuple = (
        (30000.0, "Low (<=30K)"), (60000.0, "Lower-Mid (30-60K)"),
        (100000.0, "Mid (60-100K)"), (150000.0, "Upper-Mid (100-150K)"),
        (None, "High (>150K)"),
    )
    # internal ratings, left-closed lower bounds on credit score
    ratings: tuple = (
        (740.0, "AAA-AA"), (700.0, "A"), (660.0, "BBB"), (620.0, "BB"), (None, "B and below"),
    )
    # recommendations per number of stress flags (0..3, then anything above)
    stress_actions: tuple = ("approve", "standard review", "enhanced review", "manual override")
    stress_action_above: str = "decline"

    # risk tiers on predicted PD, right-closed (lo, hi]
    pd_tiers: tuple = (
        (0.0, 0.10, "prime"), (0.10, 0.25, "near-prime"),
        (0.25, 0.50, "subprime"), (0.50, 1.0, "high-risk"),
    )
    tier_actions: tuple = (
        "auto-approve", "approve with monitoring", "manual underwriting",
        "decline or require collateral",
    )

    # loss parameters
    lgd: float = 0.45
    stage3_lgd: float = 0.65
    stage1_pd: float = 0.05
    stage2_pd: float = 0.30
    stage_basis: tuple = ("12-month", "lifetime (increased risk)", "lifetime (default)")

    # concentration and appetite
    concentration_limit_pct: float = 30.0
    appetite_high_pct: float = 30.0
    appetite_elevated_pct: float = 20.0
    min_cell_count: int = 50

    # model validation scale
    gini_pass: float = 0.4
    gini_grades: tuple = ((0.7, "strong"), (0.6, "good"), (0.4, "acceptable"))
    ks_grades: tuple = ((0.4, "good"), (0.3, "acceptable"))

    @property
    def stage_factors(self) -> dict:
        """ECL factor per IFRS 9 stage (PD × LGD; stage 3 uses the default LGD)."""
        return {1: self.stage1_pd * self.lgd, 2: self.stage2_pd * self.lgd, 3: self.stage3_lgd}


DEFAULT_POLICY = RiskPolicy()

# The loan table's columns, in the order the loan book stores them.
LOAN_COLUMNS = (
    "id", "year", "loan_limit", "gender", "approv_in_adv", "loan_type", "loan_purpose",
    "credit_worthiness", "open_credit", "business_or_commercial", "loan_amount",
    "rate_of_interest", "interest_rate_spread", "upfront_charges", "term",
    "neg_ammortization", "interest_only", "lump_sum_payment", "property_value",
    "construction_type", "occupancy_type", "secured_by", "total_units", "income",
    "credit_type", "credit_score", "co_applicant_credit_type", "age",
    "submission_of_application", "ltv", "region", "security_type", "status", "dtir1",
)
INT_COLUMNS = ("year", "term", "credit_score", "status")
DOUBLE_COLUMNS = (
    "loan_amount", "rate_of_interest", "interest_rate_spread", "upfront_charges",
    "property_value", "income", "ltv", "dtir1",
)
TEXT_COLUMNS = tuple(c for c in LOAN_COLUMNS if c not in INT_COLUMNS + DOUBLE_COLUMNS + ("id",))

# The ten numeric risk variables of the correlation study.
CORRELATION_COLUMNS = (
    "loan_amount", "rate_of_interest", "interest_rate_spread", "upfront_charges",
    "property_value", "income", "ltv", "dtir1", "credit_score", "status",
)
