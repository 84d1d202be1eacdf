"""Hold-out validation of default models from a scores table.

Every curve metric starts from one base: scores aggregated to one row per
(model, distinct PD) with positive and negative counts, then running totals
``tp`` and ``fp`` from the highest PD down.  The running totals come from the
distributed ranking operator, so no step orders a whole model's scores in
one task; everything after that is a grouped aggregate over distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import count_if, round_half_up
from ..functions.quantiles import exact_quantiles
from ..operators.ranking import group_quantiles, ntile_from_row_number, with_row_number, with_running_sums
from ..policy import DEFAULT_POLICY, RiskPolicy

R = round_half_up


def usable_scores(scores: DataFrame) -> DataFrame:
    """The scores that have a PD.  A score table holds one row for each model and facility."""
    return scores.where(F.col("predicted_pd").isNotNull())


def score_points(scores: DataFrame, group_by: Sequence[str] = ("model",)) -> DataFrame:
    """Per group and distinct PD t: pos/neg at t, tp/fp at PD ≥ t, class totals P and N."""
    g = list(group_by)
    per = scores.groupBy(*g, "predicted_pd").agg(
        count_if(F.col("actual_status") == 1).alias("pos"),
        count_if(F.col("actual_status") == 0).alias("neg"),
        F.count(F.lit(1)).alias("cnt"))
    cum = with_running_sums(per, "predicted_pd", ["pos", "neg", "cnt"], descending=True, partition_by=g,
                            shared=group_quantiles(scores, "predicted_pd", g), totals="_all")
    return cum.select(*g, "predicted_pd", "pos", "neg", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                      F.col("pos_all").alias("P"), F.col("neg_all").alias("N"), F.col("cnt_all").alias("rows"))


def _both_classes():
    return (F.col("P") > 0) & (F.col("N") > 0)


def roc_curve(scores: DataFrame) -> DataFrame:
    """One point per model and distinct PD threshold, plus the origin (threshold null)."""
    pts = score_points(usable_scores(scores))
    ok = _both_classes()
    curve = pts.select(
        "model", F.col("predicted_pd").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        F.when(ok, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(ok, F.col("fp") / F.col("N")).alias("fpr"))
    origin = pts.groupBy("model").agg(F.max("P").alias("P"), F.max("N").alias("N")).select(
        "model", F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
        F.when(_both_classes(), F.lit(0.0)).alias("tpr"),
        F.when(_both_classes(), F.lit(0.0)).alias("fpr"))
    return curve.unionByName(origin)


def _metrics(pts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """AUC, Gini, KS, KS point and average precision per group from score points."""
    ok = _both_classes()
    big = "decimal(38,0)"
    sep = (F.col("tp").cast(big) * F.col("N").cast(big)
           - F.col("fp").cast(big) * F.col("P").cast(big))
    agg = pts.groupBy(*group_by).agg(
        F.max("P").alias("P"), F.max("N").alias("N"), F.max("rows").alias("rows"),
        # Twice the tie-aware pair count, summed exactly in integers.
        F.sum(F.col("neg").cast(big) * (F.col("tp") * 2 - F.col("pos")).cast(big)).alias("_auc_num"),
        F.max(F.try_divide("tp", "P") - F.try_divide("fp", "N")).alias("_ks"),
        F.max(F.struct(sep.alias("s"), F.col("predicted_pd").alias("t"),
                       F.col("tp").alias("tp"), F.col("fp").alias("fp"))).alias("_best"),
        F.sum(F.try_divide("pos", "P") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
    )
    auc = F.when(ok, F.col("_auc_num").cast("double")
                 / (F.lit(2.0) * F.col("P").cast("double") * F.col("N")))
    return agg.select(
        *group_by, "P", "N", "rows",
        auc.alias("auc"),
        (F.lit(2.0) * auc - 1).alias("gini"),
        F.when(ok, F.greatest(F.col("_ks"), F.lit(0.0))).alias("ks"),
        F.when(ok, F.col("_best.t")).alias("ks_threshold"),
        F.when(ok, F.col("_best.tp") / F.col("P")).alias("ks_tpr"),
        F.when(ok, F.col("_best.fp") / F.col("N")).alias("ks_fpr"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"),
    )


def group_metrics(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """All metrics for each group of scores (per model, or per model and fold)."""
    return _metrics(score_points(usable_scores(scores), group_by), group_by)


def model_metrics(scores: DataFrame) -> DataFrame:
    return group_metrics(scores, ["model"])


def roc_auc_gini(scores: DataFrame) -> DataFrame:
    """AUC (ties count one half) and Gini = 2 × AUC − 1 per model."""
    return model_metrics(scores).select("model", "auc", "gini")


def ks_statistic(scores: DataFrame) -> DataFrame:
    """max(TPR − FPR) over the ROC points per model."""
    return model_metrics(scores).select("model", "ks")


def ks_threshold(scores: DataFrame) -> DataFrame:
    """The threshold reaching the KS separation (highest threshold on ties)."""
    m = model_metrics(scores)
    return m.select("model", F.col("ks_threshold").alias("threshold"),
                    F.col("ks_tpr").alias("tpr"), F.col("ks_fpr").alias("fpr"),
                    (F.col("ks_tpr") - F.col("ks_fpr")).alias("ks"))


def average_precision(scores: DataFrame) -> DataFrame:
    """Σ (recall step × precision) over distinct thresholds, no interpolation."""
    return model_metrics(scores).select("model", "average_precision")


def validation_scorecard(scores: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """AUC, Gini, KS and PR-AUC per model @4 with a pass/review verdict on Gini."""
    m = model_metrics(scores)
    return m.select(
        "model", F.col("rows").cast("bigint").alias("rows"),
        R("auc", 4).alias("auc"), R("gini", 4).alias("gini"), R("ks", 4).alias("ks"),
        R("average_precision", 4).alias("pr_auc"),
        F.when(F.col("gini") > policy.gini_pass, F.lit("pass")).otherwise(F.lit("review"))
        .alias("verdict"))


def _grade(c: str, scale) -> F.Column:
    expr = None
    for bound, name in scale:
        cond = F.col(c) > bound
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit("weak")))


def discrimination_grades(scores: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Gini and KS graded on the industry discrimination scale."""
    m = model_metrics(scores)
    return m.select("model", "gini", _grade("gini", policy.gini_grades).alias("gini_grade"),
                    "ks", _grade("ks", policy.ks_grades).alias("ks_grade"))


def _ranked_models(metrics: DataFrame, catalog: DataFrame, metric: str) -> DataFrame:
    cat = catalog.select("model", F.col("train_order").cast("int").alias("train_order"))
    # One row per model on both sides.
    return (metrics.where(F.col(metric).isNotNull()).join(F.broadcast(cat), "model", "left")
            .orderBy(F.desc(metric), F.asc_nulls_last("train_order"), "model"))


def champion_model(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """The model with the highest AUC; ties go to the earlier trained, then the name."""
    m = model_metrics(scores)
    return _ranked_models(m, catalog, "auc").limit(1).select("model", "auc", "gini", "train_order")


def run_summary(loans: DataFrame, scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Portfolio size and rate with the best AUC and best KS models."""
    m = model_metrics(scores)
    best_auc = _ranked_models(m, catalog, "auc").limit(1).select(
        F.col("model").alias("best_auc_model"), F.col("auc").alias("best_auc"), "gini")
    best_ks = _ranked_models(m, catalog, "ks").limit(1).select(
        F.col("model").alias("best_ks_model"), F.col("ks").alias("best_ks"))
    port = loans.agg(F.count(F.lit(1)).alias("facilities"),
                     (F.lit(100.0) * F.avg("status")).alias("default_rate_pct"))
    # Three one-row tables: a left join on a constant keeps the row when no model qualifies.
    k = F.lit(1)
    return (port.withColumn("_k", k).join(best_auc.withColumn("_k", k), "_k", "left")
            .join(best_ks.withColumn("_k", k), "_k", "left")
            .select("facilities", "default_rate_pct", "best_auc_model", "best_auc", "gini",
                    "best_ks_model", "best_ks"))


def threshold_report(scores: DataFrame, cutoffs: Sequence[float] | None = None) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 at each PD cut-off."""
    cutoffs = [round(0.1 * i, 1) for i in range(1, 10)] if cutoffs is None else list(cutoffs)
    per = usable_scores(scores).groupBy("model", "predicted_pd").agg(
        count_if(F.col("actual_status") == 1).alias("pos"),
        count_if(F.col("actual_status") == 0).alias("neg"))
    cuts = per.sparkSession.createDataFrame([(float(c),) for c in cutoffs], "cutoff double")
    x = per.crossJoin(F.broadcast(cuts))
    hit = F.col("predicted_pd") >= F.col("cutoff")
    agg = x.groupBy("model", "cutoff").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("bigint").alias("fn"))

    def d(a, b):
        return F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = d(tp, tp + fp), d(tp, tp + fn)
    p0, r0 = d(tn, tn + fn), d(tn, tn + fp)
    return agg.select(
        "model", "cutoff", "tp", "fp", "tn", "fn",
        d(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        p1.alias("precision"), r1.alias("recall"),
        F.try_divide(F.lit(2.0) * p1 * r1, F.when(p1 + r1 != 0, p1 + r1)).alias("f1"),
        p0.alias("precision_0"), r0.alias("recall_0"),
        F.try_divide(F.lit(2.0) * p0 * r0, F.when(p0 + r0 != 0, p0 + r0)).alias("f1_0"),
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall per model at every distinct PD threshold."""
    pts = score_points(usable_scores(scores))
    return pts.select(
        "model", F.col("predicted_pd").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))


def calibration_curve(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted PD against observed default rate in equal-width PD bins."""
    rows = usable_scores(scores).where((F.col("predicted_pd") >= 0) & (F.col("predicted_pd") <= 1))
    b = F.lit(1)
    for i in range(1, bins):
        b = b + F.when(F.col("predicted_pd") >= F.lit(i / bins), 1).otherwise(0)
    agg = rows.withColumn("bin", b.cast("int")).groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("predicted_pd").alias("mean_predicted_pd"),
        F.avg(F.col("actual_status").cast("double")).alias("observed_default_rate"))
    return agg.withColumn("gap", F.col("observed_default_rate") - F.col("mean_predicted_pd"))


def lift_table(scores: DataFrame, tiles: int = 10) -> DataFrame:
    """Cumulative gains and lift per PD decile (decile 1 = highest PD) and model."""
    rows = usable_scores(scores).select("model", "id", "predicted_pd", "actual_status")
    ranked = with_row_number(rows, "predicted_pd", descending=True, tie="id",
                             partition_by=["model"], out="_rn", total="_n")
    ranked = ranked.withColumn("pd_decile", ntile_from_row_number("_rn", "_n", tiles))
    agg = ranked.groupBy("model", "pd_decile").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("actual_status") == 1).alias("defaults_captured"),
        F.avg("predicted_pd").alias("_pd"), F.max("_n").alias("_n"))
    # At most ten rows per model: the running totals are windows over them.
    w = Window.partitionBy("model").orderBy("pd_decile")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    all_def = F.sum("defaults_captured").over(Window.partitionBy("model"))
    x = agg.select(
        "model", "pd_decile", "total", "defaults_captured", "_pd", "_n",
        F.sum("total").over(run).cast("bigint").alias("cumulative_facilities"),
        F.sum("defaults_captured").over(run).cast("bigint").alias("cumulative_defaults"),
        all_def.alias("_all"))
    share_def = F.try_divide(F.col("cumulative_defaults").cast("double"),
                             F.when(F.col("_all") > 0, F.col("_all")).cast("double"))
    share_rows = F.col("cumulative_facilities") / F.col("_n")
    return x.select(
        "model", "pd_decile", "total", "defaults_captured",
        R(F.lit(100.0) * F.col("_pd"), 2).alias("avg_predicted_pd_pct"),
        R(F.lit(100.0) * F.col("defaults_captured") / F.col("total"), 2)
        .alias("observed_default_rate_pct"),
        "cumulative_facilities", "cumulative_defaults",
        R(F.lit(100.0) * share_def, 2).alias("cumulative_default_capture_pct"),
        R(share_def / share_rows, 2).alias("lift"),
    ).orderBy("model", "pd_decile")


def validation_by_vintage(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Discrimination per model and origination year (scores joined to the book on id)."""
    years = loans.select("id", "year").where(F.col("year").isNotNull())
    rows = usable_scores(scores).join(years, "id", "inner")
    pts = score_points(rows, ["model", "year"])
    m = _metrics(pts, ["model", "year"])
    counts = rows.groupBy("model", "year").agg(
        F.count(F.lit(1)).alias("scored"),
        count_if(F.col("actual_status") == 1).alias("defaults"),
        (F.lit(100.0) * F.avg("actual_status")).alias("default_rate_pct"))
    return counts.join(m.select("model", "year", "auc", "gini"), ["model", "year"], "left").select(
        "model", "year", "scored", "defaults", "default_rate_pct", "auc", "gini")


def population_stability_index(loans: DataFrame, column: str = "credit_score",
                               split_year: int = 2022, bins: int = 10,
                               floor: float = 1e-6) -> DataFrame:
    """PSI of ``column`` between older (expected) and recent (actual) vintages.

    Edges are the exact deciles of the expected part; repeated edges merge.
    """
    rows = loans.where(F.col(column).isNotNull() & F.col("year").isNotNull()).select(
        F.col(column).cast("double").alias("_x"),
        (F.col("year") >= split_year).alias("_recent"))
    expected = rows.where(~F.col("_recent"))
    q = exact_quantiles(expected, "_x", {f"_e{i}": i / bins for i in range(1, bins)})
    edges = q.select(F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.col(f"_e{i}") for i in range(1, bins)]), lambda e: e.isNotNull())))
        .alias("_edges"))
    binned = rows.crossJoin(F.broadcast(edges)).withColumn(
        "bin", (F.size(F.filter("_edges", lambda e: e < F.col("_x"))) + 1).cast("int"))
    counts = binned.groupBy("bin").agg(
        count_if(~F.col("_recent")).alias("_ne"), count_if(F.col("_recent")).alias("_na"))
    totals = counts.agg(F.sum("_ne").alias("_te"), F.sum("_na").alias("_ta"))
    grid = edges.select("_edges", F.explode(F.sequence(F.lit(1), F.size("_edges") + 1)).alias("bin"))
    x = (grid.join(counts, "bin", "left").crossJoin(F.broadcast(totals))
         .withColumn("expected_share", F.greatest(
             F.coalesce(F.try_divide(F.col("_ne").cast("double"), F.col("_te").cast("double")),
                        F.lit(0.0)), F.lit(floor)))
         .withColumn("actual_share", F.greatest(
             F.coalesce(F.try_divide(F.col("_na").cast("double"), F.col("_ta").cast("double")),
                        F.lit(0.0)), F.lit(floor))))
    x = x.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("bin") > 1, F.element_at("_edges", F.col("bin") - 1)).alias("lower_edge"),
        F.when(F.col("bin") <= F.size("_edges"), F.element_at("_edges", F.col("bin")))
        .alias("upper_edge"),
        "expected_share", "actual_share",
        ((F.col("actual_share") - F.col("expected_share"))
         * F.log(F.col("actual_share") / F.col("expected_share"))).alias("contribution"))
    # At most ``bins`` rows: the total is a window over them.
    return x.withColumn("psi", F.sum("contribution").over(Window.partitionBy())).orderBy("bin")
