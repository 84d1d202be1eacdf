"""Holding models against what happened, and against each other."""

from __future__ import annotations

from math import erfc, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import with_running_sums
from ..policy import DEFAULT_POLICY, RiskPolicy
from ..sources.extract import version_order
from .tiers import pd_tier

MONTH_MICROS = 30 * 86_400 * 1_000_000


def default_emergence(scores: DataFrame, loans: DataFrame, versions: DataFrame,
                      policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Defaults per model, risk tier and month of 30 days since scoring, among facilities that performed then."""
    scored = scores.withColumn("tier_no", pd_tier("predicted_pd", policy)).where("tier_no is not null").select(
        "model", "id", "predicted_pd", "tier_no", "scored_at")
    known = F.col("extracted_at") <= F.col("scored_at")
    # Every task sums up its versions of a facility before they are dealt out by score.
    seen = scored.select("model", "id", "scored_at").join(
        versions.select("id", "extracted_at", "extract_file", "line_no", "status"), "id").groupBy("model", "id").agg(
        F.max_by("status", F.when(known, version_order())).alias("known_status"),
        F.min(F.when(~known & (F.col("status") == 1), F.col("extracted_at"))).alias("defaulted_at"))
    end = versions.agg(F.max("extracted_at").alias("end"))
    since = [F.unix_micros(c) - F.unix_micros("scored_at") for c in ("defaulted_at", "end")]
    followed = (scored.join(seen, ["model", "id"], "left").join(loans.select("id", F.col("status").alias("book_status")), "id", "left")
                .where(F.coalesce("known_status", "book_status") == 0).crossJoin(F.broadcast(end)))
    # A few rows for each model and tier from here on.
    groups = followed.groupBy("model", "tier_no", F.ceil(since[0] / MONTH_MICROS).alias("default_month"),
                              F.floor(since[1] / MONTH_MICROS).alias("observed")).agg(
        F.count("*").alias("n"), F.sum("predicted_pd").alias("pd")).where("observed > 0")
    months = groups.withColumn("month", F.explode(F.sequence(F.lit(1), F.least("observed", "default_month").cast("int"))))
    counted = months.groupBy("model", "tier_no", "month").agg(
        F.sum("n").alias("at_risk"), F.coalesce(F.sum(F.when(F.col("default_month") == F.col("month"), F.col("n"))), F.lit(0)).alias("defaults"),
        (F.sum("pd") / F.sum("n")).alias("mean_predicted_pd"))
    so_far = Window.partitionBy("model", "tier_no").orderBy("month")
    rate = F.col("defaults") / F.col("at_risk")
    return counted.select("model", "tier_no", "month", "at_risk", "defaults", rate.alias("default_rate"),
                          (1 - F.product(1 - rate).over(so_far)).alias("cumulative_default_rate"), "mean_predicted_pd")


def _placements(pairs: DataFrame, side: str) -> DataFrame:
    """For each pair and score of one side: where a defaulted and a performing facility with it stand.

    A defaulted one's placement is the share of performing facilities with lower scores, a
    performing one's the share of defaulted facilities with higher ones; ties count half.
    """
    pair = ["model_a", "model_b"]
    points = pairs.groupBy(*pair, F.col(side).alias("score")).agg(
        F.count_if(F.col("status") == 1).alias("pos"), F.count_if(F.col("status") == 0).alias("neg"))
    totals = points.groupBy(*pair).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ranked = with_running_sums(points, "score", ["pos", "neg"], descending=True, partition_by=pair).join(totals, pair)
    return ranked.select(*pair, F.col("score").alias(side),
                         F.try_divide(F.col("N") - F.col("neg_cum") + F.col("neg") / 2, "N").alias(f"{side}_defaulted"),
                         F.try_divide(F.col("pos_cum") - F.col("pos") / 2, "P").alias(f"{side}_performing"))


def model_comparison_test(scores: DataFrame) -> DataFrame:
    """DeLong's test for each pair of models: do their AUCs on shared facilities differ by more than chance?"""
    @F.pandas_udf("double")
    def two_sided_p(z: pd.Series) -> pd.Series:
        return z.map(lambda value: round(erfc(abs(value) / sqrt(2)), 6), na_action="ignore").astype(float)

    by_id = scores.where("predicted_pd is not null").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("model", "predicted_pd", "actual_status"))).alias("m"))  # one for each model

    def pairs_of(a: Column, n: Column) -> Column:
        return F.transform(F.slice("m", n + 2, F.size("m")), lambda b: F.struct(
            a["model"].alias("model_a"), b["model"].alias("model_b"), a["predicted_pd"].alias("a"),
            b["predicted_pd"].alias("b"), a["actual_status"].alias("status")))

    pairs = by_id.select(F.inline(F.flatten(F.transform("m", pairs_of))))
    pair = ["model_a", "model_b"]
    placed = pairs.join(_placements(pairs, "a"), [*pair, "a"]).join(_placements(pairs, "b"), [*pair, "b"])

    def of(status: int, value: Column) -> Column:
        return F.when(F.col("status") == status, value)

    moved = [of(1, F.col("a_defaulted") - F.col("b_defaulted")), of(0, F.col("a_performing") - F.col("b_performing"))]
    found = placed.groupBy(*pair).agg(
        F.count("*").alias("facilities"), F.avg(of(1, F.col("a_defaulted"))).alias("auc_a"),
        F.avg(of(1, F.col("b_defaulted"))).alias("auc_b"),
        *[F.count_if(F.col("status") == s).alias(n) for s, n in ((1, "P"), (0, "N"))],
        F.var_samp(moved[0]).alias("v1"), F.var_samp(moved[1]).alias("v0"))
    error = F.when((F.col("P") > 1) & (F.col("N") > 1), F.sqrt(F.col("v1") / F.col("P") + F.col("v0") / F.col("N")))
    tested = found.select(*pair, "facilities", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("auc_difference"),
                          error.alias("standard_error"))
    return tested.withColumn("z", F.try_divide("auc_difference", "standard_error")).withColumn("p_value", two_sided_p("z"))
