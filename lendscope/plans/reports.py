"""The twelve portfolio reports over the loan book.

Each report is one lazy plan: a filtered scan, row-level classification,
one partial/final aggregation, and (where a report needs running figures) a
window over the already aggregated rows — years, tiers or stages, never
facilities.  Portfolio-wide ranks use the distributed ranking operator.
Rounded figures are rounded half away from zero on their decimal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import label_of, lower_bound_grade, upper_bound_tier
from ..functions.numeric import count_if, flag, pct, round_half_up
from ..functions.quantiles import exact_quantiles
from ..operators.ranking import ntile_from_row_number, with_orderings
from ..policy import DEFAULT_POLICY, RiskPolicy

R = round_half_up


def _rate_r2():
    return R(pct(F.sum("status"), F.count(F.lit(1))), 2)


def portfolio_kpis(loans: DataFrame) -> DataFrame:
    """Headline figures: facilities, defaults, default rate, exposure, exposure-weighted rate."""
    agg = loans.agg(
        F.count(F.lit(1)).alias("total_facilities"),
        count_if(F.col("status") == 1).alias("total_defaults"),
        count_if(F.col("status") == 0).alias("performing_facilities"),
        F.sum("loan_amount").alias("_exp"),
        F.sum(F.when(F.col("status") == 1, F.col("loan_amount"))).alias("_dexp"),
    )
    return agg.select(
        "total_facilities", "total_defaults", "performing_facilities",
        R(pct("total_defaults", "total_facilities"), 2).alias("portfolio_default_rate_pct"),
        R("_exp", 0).alias("total_exposure_usd"),
        R("_dexp", 0).alias("defaulted_exposure_usd"),
        R(pct("_dexp", "_exp"), 2).alias("exposure_weighted_default_rate_pct"),
    )


def ltv_tier_report(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Risk profile per LTV tier (≤60 … >100), rows with a known LTV."""
    labels = [label for _, label in policy.ltv_tiers]
    rows = loans.where(F.col("ltv").isNotNull()).withColumn(
        "tier_no", upper_bound_tier("ltv", policy.ltv_tiers))
    agg = rows.groupBy("tier_no").agg(
        F.count(F.lit(1)).alias("facility_count"),
        _rate_r2().alias("default_rate_pct"),
        R(F.avg("loan_amount"), 0).alias("avg_exposure_usd"),
        R(F.sum("loan_amount"), 0).alias("total_exposure_usd"),
        R(F.avg("credit_score"), 0).alias("avg_credit_score"),
        R(F.avg("income"), 0).alias("avg_borrower_income"),
    )
    return agg.select(
        "tier_no", label_of("tier_no", labels).alias("ltv_risk_tier"), "facility_count",
        "default_rate_pct", "avg_exposure_usd", "total_exposure_usd", "avg_credit_score",
        "avg_borrower_income").orderBy("tier_no")


def vintage_trend(loans: DataFrame) -> DataFrame:
    """Default trend by origination year with cumulative, moving and year-on-year figures."""
    yearly = loans.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("originations"),
        count_if(F.col("status") == 1).alias("defaults"),
        F.sum("loan_amount").alias("_exp"),
    ).withColumn("default_rate_pct", R(pct("defaults", "originations"), 2))
    # One row per year: the window runs over a handful of rows.
    w = Window.orderBy("year")
    return yearly.select(
        "year", "originations", "defaults", "default_rate_pct",
        R(F.col("_exp") / 1e6, 2).alias("total_exposure_musd"),
        F.sum("defaults").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("bigint").alias("cumulative_defaults"),
        R(F.avg("default_rate_pct").over(w.rowsBetween(-2, 0)), 2).alias("rolling_3yr_avg_pd_pct"),
        (F.col("default_rate_pct") - F.lag("default_rate_pct").over(w)).alias("yoy_pd_change_pp"),
    ).orderBy("year")


def stress_flag_report(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Default rate by number of stress flags (LTV, DTI, score, low income) triggered."""
    p25 = exact_quantiles(loans, "income", {"_p25": policy.low_income_quantile})
    rows = (loans.where(F.col("ltv").isNotNull() & F.col("dtir1").isNotNull()
                        & F.col("credit_score").isNotNull())
            .crossJoin(F.broadcast(p25)))
    flags = (flag(F.col("ltv") > policy.high_ltv) + flag(F.col("dtir1") > policy.high_dti)
             + flag(F.col("credit_score") < policy.low_score)
             + flag(F.coalesce(F.col("income"), F.lit(0.0)) < F.col("_p25")))
    rows = rows.withColumn("stress_flags_triggered", flags.cast("int"))
    agg = rows.groupBy("stress_flags_triggered").agg(
        F.count(F.lit(1)).alias("facility_count"),
        _rate_r2().alias("default_rate_pct"),
        R(F.avg("loan_amount"), 0).alias("avg_exposure_usd"),
        R(F.avg("ltv"), 2).alias("avg_ltv_pct"),
        R(F.avg("credit_score"), 0).alias("avg_credit_score"),
        R(F.avg("income"), 0).alias("avg_income_usd"),
    )
    actions = list(policy.stress_actions)
    rec = F.when(F.col("stress_flags_triggered") < len(actions),
                 label_of(F.col("stress_flags_triggered") + 1, actions)
                 ).otherwise(F.lit(policy.stress_action_above))
    return agg.withColumn("underwriting_recommendation", rec).orderBy("stress_flags_triggered")


_BY_SCORE = dict(value="credit_score", kind="rank", out="_score_rank", total="_n")
_BY_LTV = dict(value="ltv", descending=True, out="_ltv_rn")


def _ranked(loans: DataFrame, *more: dict) -> DataFrame:
    """Facilities with score, LTV and income, placed by score and LTV and in *more* orderings.

    One scan finds range boundaries for all orderings and the id tie-break;
    one projection assigns every row its range in each ordering.
    """
    rows = loans.where(F.col("credit_score").isNotNull() & F.col("ltv").isNotNull()
                       & F.col("income").isNotNull()).select(
        "id", "loan_amount", "credit_score", "ltv", "dtir1", "income", "status")
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        ((F.col("_score_rank") - 1) / (F.col("_n") - 1)) * F.lit(100.0))
    return with_orderings(rows, [_BY_SCORE, _BY_LTV, *more]).withColumns({
        "credit_score_percentile": R(pr, 2), "ltv_risk_decile": ntile_from_row_number("_ltv_rn", "_n", 10)})


def facility_rankings(loans: DataFrame) -> DataFrame:
    """Portfolio-wide score percentile, LTV decile, income quintile and exposure rank per facility."""
    rows = _ranked(loans, dict(value="income", out="_inc_rn"),
                   dict(value="loan_amount", descending=True, kind="rank", out="exposure_rank"))
    return rows.select(
        "id", "loan_amount", "credit_score", "ltv", "dtir1", "income", "status",
        "credit_score_percentile", "ltv_risk_decile",
        ntile_from_row_number("_inc_rn", "_n", 5).alias("income_quintile"),
        F.col("exposure_rank").cast("bigint").alias("exposure_rank"),
    )


def ltv_decile_report(loans: DataFrame) -> DataFrame:
    """Default rate and averages per portfolio LTV decile (decile 1 = highest LTV)."""
    return _ranked(loans).groupBy("ltv_risk_decile").agg(
        F.count(F.lit(1)).alias("facilities"),
        _rate_r2().alias("default_rate_pct"),
        R(F.avg("credit_score_percentile"), 1).alias("avg_score_percentile"),
        R(F.avg("ltv"), 2).alias("avg_ltv"),
        R(F.avg("loan_amount"), 0).alias("avg_exposure_usd"),
    ).orderBy("ltv_risk_decile")


def income_purpose_matrix(loans: DataFrame, min_count: int | None = None,
                          policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Default rate and relative risk per income segment × purpose cell of enough rows."""
    min_count = policy.min_cell_count if min_count is None else min_count
    base = loans.agg(pct(F.sum("status"), F.count(F.lit(1))).alias("_base"))
    labels = [label for _, label in policy.income_segments]
    rows = loans.where(F.col("income").isNotNull()).withColumn(
        "_seg", upper_bound_tier("income", policy.income_segments))
    cells = rows.groupBy("_seg", "loan_purpose").agg(
        F.count(F.lit(1)).alias("facility_count"),
        pct(F.sum("status"), F.count(F.lit(1))).alias("_rate"),
        R(F.avg("loan_amount"), 0).alias("avg_exposure_usd"),
        R(F.avg("ltv"), 2).alias("avg_ltv"),
        R(F.avg("dtir1"), 2).alias("avg_dtir_pct"),
    ).where(F.col("facility_count") >= min_count)
    cells = cells.crossJoin(F.broadcast(base))
    return cells.select(
        label_of("_seg", labels).alias("income_segment"),
        F.col("loan_purpose").alias("credit_utilization_purpose"),
        "facility_count",
        R("_rate", 2).alias("default_rate_pct"),
        "avg_exposure_usd", "avg_ltv", "avg_dtir_pct",
        R(F.try_divide(F.lit(100.0) * (F.col("_rate") - F.col("_base")), F.col("_base")), 1)
        .alias("relative_risk_vs_portfolio_pct"),
    ).orderBy(F.desc("default_rate_pct"), "income_segment", "credit_utilization_purpose")


def rating_pricing_report(loans: DataFrame, lgd: float | None = None,
                          policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Pricing per internal rating grade against observed default and an expected-loss proxy."""
    lgd = policy.lgd if lgd is None else lgd
    labels = [label for _, label in policy.ratings]
    rows = loans.where(F.col("credit_score").isNotNull()).withColumn(
        "_grade", lower_bound_grade("credit_score", policy.ratings))
    agg = rows.groupBy("_grade").agg(
        F.count(F.lit(1)).alias("facility_count"),
        pct(F.sum("status"), F.count(F.lit(1))).alias("_rate"),
        R(F.avg("rate_of_interest"), 3).alias("avg_interest_rate_pct"),
        R(F.avg("interest_rate_spread"), 3).alias("avg_spread_bps_proxy"),
        R(F.avg("upfront_charges"), 0).alias("avg_origination_fee_usd"),
        R(F.avg("loan_amount"), 0).alias("avg_exposure_usd"),
        R(F.avg("ltv"), 2).alias("avg_ltv_pct"),
    )
    return agg.select(
        label_of("_grade", labels).alias("internal_rating"), "facility_count",
        R("_rate", 2).alias("observed_pd_pct"), "avg_interest_rate_pct", "avg_spread_bps_proxy",
        "avg_origination_fee_usd", "avg_exposure_usd", "avg_ltv_pct",
        R(F.col("_rate") * F.lit(float(lgd)), 3).alias("expected_loss_proxy_pct"),
    ).orderBy(F.desc("observed_pd_pct"), "internal_rating")


def regional_concentration(loans: DataFrame, limit_pct: float | None = None,
                           policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Share of facilities and exposure per region, flagging breaches of the limit."""
    limit_pct = policy.concentration_limit_pct if limit_pct is None else limit_pct
    regions = loans.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("facility_count"),
        _rate_r2().alias("default_rate_pct"),
        R(F.sum("loan_amount") / 1e6, 2).alias("total_exposure_musd"),
        R(F.avg("ltv"), 2).alias("avg_ltv"),
        R(F.avg("credit_score"), 0).alias("avg_credit_score"),
        R(F.avg("income"), 0).alias("avg_income_usd"),
    )
    # Region count is small; totals are one row broadcast back.
    totals = regions.agg(F.sum("facility_count").alias("_rows"),
                         F.sum("total_exposure_musd").alias("_musd"))
    x = regions.crossJoin(F.broadcast(totals))
    share = pct("facility_count", "_rows")
    return x.select(
        "region", "facility_count", "default_rate_pct", "total_exposure_musd",
        R(share, 2).alias("portfolio_concentration_pct"),
        R(pct("total_exposure_musd", "_musd"), 2).alias("exposure_concentration_pct"),
        "avg_ltv", "avg_credit_score", "avg_income_usd",
        F.when(share > F.lit(float(limit_pct)), F.lit("breach"))
        .otherwise(F.lit("within limit")).alias("concentration_flag"),
    ).orderBy(F.desc("default_rate_pct"), "region")


def management_report(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Yearly management view: volumes, default rate and change, risk mix, appetite flag."""
    yearly = loans.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("total_facilities"),
        count_if(F.col("status") == 1).alias("new_defaults"),
        R(F.avg("ltv"), 2).alias("avg_portfolio_ltv"),
        R(F.avg("credit_score"), 0).alias("avg_credit_score"),
        R(F.avg("dtir1"), 2).alias("avg_dtir_pct"),
        R(F.sum("loan_amount") / 1e6, 2).alias("total_origination_musd"),
        R(F.avg("rate_of_interest"), 3).alias("avg_interest_rate_pct"),
        count_if(F.col("ltv") > policy.high_ltv).alias("_hl"),
        count_if(F.col("dtir1") > policy.high_dti).alias("_hd"),
    ).withColumn("default_rate_pct", R(pct("new_defaults", "total_facilities"), 2))
    w = Window.orderBy("year")
    rate = F.col("default_rate_pct")
    return yearly.select(
        F.col("year").alias("reporting_year"), "total_facilities", "new_defaults",
        "default_rate_pct",
        R(F.lit(100.0) * (rate - F.lag(rate).over(w)), 1).alias("pd_change_bps"),
        "avg_portfolio_ltv", "avg_credit_score", "avg_dtir_pct", "total_origination_musd",
        "avg_interest_rate_pct",
        R(pct("_hl", "total_facilities"), 2).alias("high_ltv_concentration_pct"),
        R(pct("_hd", "total_facilities"), 2).alias("high_dtir_concentration_pct"),
        R(F.avg(rate).over(w.rowsBetween(-2, 0)), 2).alias("rolling_3yr_avg_pd_pct"),
        F.sum("total_facilities").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("bigint").alias("cumulative_facilities"),
        F.when(rate > policy.appetite_high_pct, F.lit("high risk"))
        .when(rate > policy.appetite_elevated_pct, F.lit("elevated"))
        .otherwise(F.lit("within appetite")).alias("portfolio_risk_flag"),
    ).orderBy("reporting_year")


def top_defaulted_exposures(loans: DataFrame, k: int = 10, lgd: float | None = None,
                            policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """The k largest defaulted facilities with attributes and estimated loss.

    The limit comes first (a top-k sort per partition, then k rows merged);
    ranking the k survivors gives the same ranks as ranking every default,
    because every larger default is among them.
    """
    lgd = policy.lgd if lgd is None else lgd
    top = (loans.where(F.col("status") == 1)
           .orderBy(F.desc("loan_amount"), F.asc("id")).limit(k))
    w = Window.orderBy(F.desc("loan_amount"))
    return top.select(
        F.col("id").alias("facility_id"),
        F.col("loan_amount").alias("exposure_usd"),
        F.rank().over(w).cast("bigint").alias("exposure_rank"),
        F.col("loan_purpose").alias("credit_purpose"),
        F.col("status").alias("default_status"),
        F.col("ltv").alias("ltv_pct"),
        "credit_score",
        F.col("dtir1").alias("dtir_pct"),
        F.col("income").alias("annual_income_usd"),
        F.col("region").alias("geographic_region"),
        F.col("rate_of_interest").alias("contractual_rate_pct"),
        R(F.col("loan_amount") * F.lit(float(lgd)), 0).alias("estimated_lgd_usd"),
    ).orderBy("exposure_rank", "facility_id")


def ifrs9_stage_expr(policy: RiskPolicy = DEFAULT_POLICY):
    """IFRS 9 stage: 3 defaulted, 2 significant increase in risk, else 1 (null if incomplete)."""
    complete = (F.col("ltv").isNotNull() & F.col("dtir1").isNotNull()
                & F.col("credit_score").isNotNull())
    stage = (F.when(F.col("status") == 1, F.lit(3))
             .when((F.col("ltv") > policy.high_ltv) | (F.col("dtir1") > policy.high_dti)
                   | (F.col("credit_score") < policy.stage2_score), F.lit(2))
             .otherwise(F.lit(1)))
    return F.when(complete, stage).cast("int")


def ifrs9_staging(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Impairment stage and measurement basis for every facility with LTV, DTI and score."""
    rows = loans.where(F.col("ltv").isNotNull() & F.col("dtir1").isNotNull()
                       & F.col("credit_score").isNotNull())
    return rows.select(
        "id", "loan_amount", "ltv", "dtir1", "credit_score", "status",
        ifrs9_stage_expr(policy).alias("ifrs9_stage"),
    ).withColumn("ecl_measurement_basis", label_of("ifrs9_stage", policy.stage_basis))


def stage_factor_expr(stage_col: str = "ifrs9_stage", policy: RiskPolicy = DEFAULT_POLICY):
    f = policy.stage_factors
    return (F.when(F.col(stage_col) == 1, F.lit(f[1])).when(F.col(stage_col) == 2, F.lit(f[2]))
            .when(F.col(stage_col) == 3, F.lit(f[3])))


def ecl_provision_report(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Expected credit loss provision per IFRS 9 stage."""
    staged = ifrs9_staging(loans, policy).withColumn("_factor", stage_factor_expr(policy=policy))
    agg = staged.groupBy(F.col("ifrs9_stage").alias("stage"), "ecl_measurement_basis").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum("loan_amount").alias("_exp"),
        R(F.avg("ltv"), 2).alias("avg_ltv"),
        R(F.avg("credit_score"), 0).alias("avg_credit_score"),
        R(F.avg("dtir1"), 2).alias("avg_dtir"),
        F.sum(F.col("loan_amount") * F.col("_factor")).alias("_prov"),
    )
    # At most three stage rows: the grand total is a window over them.
    total = F.sum("facility_count").over(Window.partitionBy())
    return agg.select(
        "stage", "ecl_measurement_basis", "facility_count",
        R(pct("facility_count", total), 2).alias("portfolio_pct"),
        R(F.col("_exp") / 1e6, 2).alias("exposure_musd"),
        "avg_ltv", "avg_credit_score", "avg_dtir",
        R(F.col("_prov") / 1e6, 3).alias("ecl_provision_estimate_musd"),
    ).orderBy("stage")
