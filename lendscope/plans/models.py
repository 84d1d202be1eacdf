"""Default models: feature matrix, training, scoring and cross-validation.

Preparation statistics (quantile thresholds, category codes, medians, the
dropped constant columns and the logistic model's scaling) are fitted once,
kept as small tables, and reapplied unchanged when new facilities are
scored.  The logistic model is fitted by MLlib, the gradient boosted trees by
``operators.boosting``, both distributed over the training rows.  Category codes are
plain numbers to the models (no nominal metadata), so trees split them on
thresholds like any other input.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..operators.boosting import BoostedFit, BoostedModel, boost_together, grow_trees
from ..operators.ranking import with_row_number
from ..policy import DEFAULT_POLICY, RiskPolicy
from .features import (FLAG_COLUMNS, RATIO_COLUMNS, apply_category_codes, category_code_map,
                       class_counts, column_medians, numeric_columns, stratified_split,
                       text_columns)

MODEL_NAMES = ("logit_c01", "boost_primary", "boost_balanced")


@dataclass(frozen=True)
class ModelSettings:
    """Training settings of the three default models."""
    logit_c: float = 0.1
    logit_max_iter: int = 1000
    trees: int = 400
    depth: int = 5
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: str = "0.8"
    primary_bins: int = 32
    balanced_bins: int = 255
    seed: int = 42
    test_fraction: Fraction = Fraction(1, 5)


DEFAULT_SETTINGS = ModelSettings()


@dataclass
class FeaturePrep:
    """Fitted preparation statistics: enough to turn any loan rows into model inputs."""
    p25_income: float | None
    p75_rate: float | None
    codes: DataFrame            # column_name, value, code
    medians: dict               # feature -> median (None if the column has no values)
    features: list = field(default_factory=list)   # kept, in order
    dropped: list = field(default_factory=list)    # constant on train
    means: dict = field(default_factory=dict)      # logistic scaling, fitted on train
    stds: dict = field(default_factory=dict)
    excluded: list = field(default_factory=list)   # loan columns that no feature may use


def _raw_features(loans: DataFrame, p25: float | None, p75: float | None) -> DataFrame:
    """Numeric inputs before coding and imputation: raw numbers, ratios, flags, score.

    A feature is left out if *loans* lacks a column that it is computed from.
    """
    def lit_or_null(v):
        return F.lit(v).cast("double")

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b))

    computed = {
        "units": (["total_units"], lambda: F.col("total_units").try_cast("double")),
        "loan_to_income_ratio": (["loan_amount", "income"], lambda: ratio("loan_amount", "income")),
        "upfront_to_loan": (["upfront_charges", "loan_amount"], lambda: ratio("upfront_charges", "loan_amount")),
        "property_to_income": (["property_value", "income"], lambda: ratio("property_value", "income")),
        "flag_high_ltv": (["ltv"], lambda: F.col("ltv") > DEFAULT_POLICY.high_ltv),
        "flag_high_dtir": (["dtir1"], lambda: F.col("dtir1") > DEFAULT_POLICY.high_dti),
        "flag_low_score": (["credit_score"], lambda: F.col("credit_score") < DEFAULT_POLICY.low_score),
        "flag_low_income": (["income"], lambda: F.col("income") < lit_or_null(p25)),
        "flag_high_rate": (["rate_of_interest"], lambda: F.col("rate_of_interest") > lit_or_null(p75)),
    }
    x = loans.withColumns({
        name: F.when(value(), 1).otherwise(0) if name in FLAG_COLUMNS else value()
        for name, (inputs, value) in computed.items() if set(inputs) <= set(loans.columns)})
    if {"income", "units"} <= set(x.columns):
        x = x.withColumn("income_per_unit", ratio("income", "units"))
    flags = [F.col(c) for c in FLAG_COLUMNS if c in x.columns]
    return x.withColumn("composite_risk_score", reduce(Column.__add__, flags)) if flags else x


def candidate_features(loans: DataFrame, raw: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric candidates, text columns to code): id, status and timestamps excluded."""
    computed = ["units", *RATIO_COLUMNS, *FLAG_COLUMNS, "composite_risk_score"]
    return numeric_columns(loans) + [c for c in computed if c in raw.columns], text_columns(loans)


def _clean(df: DataFrame, cols: list[str], medians: dict) -> DataFrame:
    """±∞ to null, then nulls to the column median (0 for a column with no values)."""
    out = {}
    for c in cols:
        v = F.col(c).cast("double")
        v = F.when(v.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(v)
        m = medians.get(c)
        out[c] = F.coalesce(v, F.lit(0.0 if m is None else float(m)))
    return df.withColumns(out)


def fit_prep(loans: DataFrame) -> tuple[FeaturePrep, DataFrame]:
    """Fit thresholds, codes and medians on all rows; return them and the clean matrix.

    Callers read the matrix several times, so it is checkpointed.
    """
    p25, p75 = [exact_quantiles(loans, c, {"q": q}).first()["q"] if c in loans.columns else None for c, q in (
        ("income", DEFAULT_POLICY.low_income_quantile), ("rate_of_interest", DEFAULT_POLICY.high_rate_quantile))]
    raw = _raw_features(loans, p25, p75)
    nums, texts = candidate_features(loans, raw)
    codes = category_code_map(loans, texts).select("column_name", "value", "code")
    codes = codes.cache()
    coded = apply_category_codes(raw, codes, texts)
    feats = nums + texts
    inf_free = raw.select(*[
        F.when(~F.col(c).cast("double").isin(float("inf"), float("-inf")), F.col(c).cast("double")).alias(c)
        for c in nums])
    medians = column_medians(inf_free, nums).first().asDict()  # codes are never null
    matrix = _clean(coded, feats, medians).select("id", "status", *feats).checkpoint()
    return FeaturePrep(p25, p75, codes, medians, features=feats), matrix


def transform(prep: FeaturePrep, loans: DataFrame) -> DataFrame:
    """Model inputs for any loan rows with the fitted statistics (nothing refitted)."""
    loans = loans.drop(*prep.excluded)
    raw = _raw_features(loans, prep.p25_income, prep.p75_rate)
    texts = text_columns(loans)
    coded = apply_category_codes(raw, prep.codes, texts)
    cols = prep.features + prep.dropped
    return _clean(coded, cols, prep.medians).select("id", *[c for c in ["status"] if c in loans.columns],
                                                      *prep.features)


def drop_constant(prep: FeaturePrep, train: DataFrame) -> FeaturePrep:
    """Drop features with a single distinct value in the training part."""
    row = train.agg(*[(F.min(c) == F.max(c)).alias(c) for c in prep.features]).first()
    dropped = [c for c in prep.features if row[c] is None or row[c]]
    prep.dropped = dropped
    prep.features = [c for c in prep.features if c not in dropped]
    return prep


def fit_scaling(prep: FeaturePrep, train: DataFrame) -> FeaturePrep:
    """Train means and population standard deviations for the logistic model."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in prep.features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in prep.features]).first()
    prep.means = {c: row[f"m_{c}"] for c in prep.features}
    prep.stds = {c: row[f"s_{c}"] for c in prep.features}
    return prep


def scaled(prep: FeaturePrep, df: DataFrame) -> DataFrame:
    out = {}
    for c in prep.features:
        s = prep.stds.get(c) or 1.0
        out[c] = (F.col(c) - F.lit(prep.means.get(c) or 0.0)) / F.lit(s)
    return df.withColumns(out)


def assemble(prep: FeaturePrep, df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=prep.features, outputCol="features",
                           handleInvalid="keep").transform(df)


def prepare(loans: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS, exclude: Sequence[str] = ()) -> TrainedModels:
    """The stratified split with its prepared features (constants dropped), no model fitted yet.

    No feature uses a loan column named in *exclude*.
    """
    if unknown := set(exclude) - set(loans.columns):
        raise ValueError(f"not loan columns: {', '.join(sorted(unknown))}")
    if needed := {"id", "status"} & set(exclude):
        raise ValueError(f"models need {', '.join(sorted(needed))}")
    prep, matrix = fit_prep(loans.drop(*exclude))
    prep.excluded = sorted(exclude)
    split = stratified_split(matrix, test_fraction=settings.test_fraction, seed=settings.seed)
    split = split.checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    prep = fit_scaling(drop_constant(prep, train), train)
    return TrainedModels(prep, {}, split.select("id", "status", "split", *prep.features))


def model_feature_matrix(loans: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per facility: id, status, split and the cleaned numeric features (constants dropped)."""
    return prepare(loans, settings).split


def class_weights(counts: dict, scheme: str) -> tuple[float, float]:
    """The weights of status 0 and 1 for the rows of each class."""
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if scheme == "pos_ratio":
        return 1.0, n0 / n1 if n1 else 1.0
    return tuple((n0 + n1) / (2.0 * n) if n else 1.0 for n in (n0, n1))


def class_weight_column(train: DataFrame, scheme: str) -> Column:
    w0, w1 = class_weights(class_counts(train), scheme)
    return F.when(F.col("status") == 1, F.lit(w1)).otherwise(F.lit(w0))


@dataclass
class TrainedModels:
    prep: FeaturePrep
    models: dict           # name -> fitted model
    split: DataFrame       # id, status, split and the prepared features
    path: str | None = None


def _fit_one(name: str, prep: FeaturePrep, train: DataFrame, settings: ModelSettings):
    if name == "logit_c01":
        data = assemble(prep, scaled(prep, train)).withColumn(
            "weight", class_weight_column(train, "balanced"))
        total_w = data.agg(F.sum("weight")).first()[0]
        lr = LogisticRegression(featuresCol="features", labelCol="status", weightCol="weight",
                                regParam=1.0 / (settings.logit_c * total_w), elasticNetParam=0.0,
                                standardization=False, maxIter=settings.logit_max_iter, tol=1e-8)
        return lr.fit(data)
    return _fit_boosted([name], prep, train, settings)[name]


def _fit_boosted(names: Sequence[str], prep: FeaturePrep, train: DataFrame, settings: ModelSettings) -> dict[str, BoostedModel]:
    """Boosted models of the same rows and features; each step of all of them is one job.

    Every model is the one that it would be if it grew alone.
    """
    counts = class_counts(train)
    grown = grow_trees(train.withColumn("part", F.lit(0)), prep.features, [_boosted_fit(name, -1, counts, settings) for name in names],
                       settings.trees, settings.depth, settings.learning_rate, settings.seed, rows_per_task=100_000 // len(names))
    return {name: BoostedModel(trees) for name, trees in zip(names, grown)}


def fit_parallel(jobs: dict, settings: ModelSettings, parallelism: int = 8) -> dict:
    """Fit several models at once from driver threads.

    Each fit is a sequence of small distributed jobs; running fits side by
    side keeps the executors busy (the same idea as CrossValidator's
    ``parallelism``).  ``jobs`` maps a model name, or a (fold, name) pair, to
    its (prep, train) inputs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(item):
        key, (prep, train) = item
        name = key[-1] if isinstance(key, tuple) else key
        return key, _fit_one(name, prep, train, settings)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return dict(pool.map(run, jobs.items()))


def _with_probability(trained: TrainedModels, name: str, df: DataFrame, out: str) -> DataFrame:
    model = trained.models[name]
    if name != "logit_c01":
        return df.withColumn(out, model.probability(trained.prep.features))
    outputs = {model.probabilityCol: "_pd", model.rawPredictionCol: "_raw", model.predictionCol: "_class"}
    scores = model.transform(assemble(trained.prep, scaled(trained.prep, df)), outputs)
    return scores.withColumn(out, vector_to_array("_pd")[1]).drop("features", *outputs.values())


def score(trained: TrainedModels, name: str, df: DataFrame) -> DataFrame:
    """(id, predicted_pd) of one model for prepared feature rows."""
    return _with_probability(trained, name, df, "predicted_pd").select(
        "id", *[c for c in ["status"] if c in df.columns], "predicted_pd")


def score_together(trained: TrainedModels, df: DataFrame) -> DataFrame:
    """(id, model, predicted_pd) of every model for prepared feature rows, which are read once."""
    x = df
    # The logistic model comes last: its scaled inputs replace the plain ones.
    for name in sorted(trained.models, key=lambda n: n == "logit_c01"):
        x = _with_probability(trained, name, x, f"_pd_{name}")
    return x.select("id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"_pd_{name}").alias("predicted_pd")) for name in trained.models])))


def _training_rows(df: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """Cached rows in as few partitions as their number asks for, ordered by id.

    Boosting runs a chain of short jobs over the same rows, so tasks that hold
    next to nothing cost more than they save.  Its row samples follow the order of
    the rows; a fixed order gives the same rows the same model.
    """
    return df.repartition(1 + df.count() // rows_per_task, "id").sortWithinPartitions("id").cache()


def fit_missing(trained: TrainedModels, names=MODEL_NAMES,
                settings: ModelSettings = DEFAULT_SETTINGS) -> dict:
    """Fit those of *names* that *trained* lacks on its training part, and add them to it."""
    from concurrent.futures import ThreadPoolExecutor

    missing = [name for name in names if name not in trained.models]
    if missing:
        train = _training_rows(trained.split.where(F.col("split") == "train"))
        boosted = [name for name in missing if name != "logit_c01"]
        with ThreadPoolExecutor(1) as pool:
            growing = pool.submit(_fit_boosted, boosted, trained.prep, train, settings) if boosted else None
            fitted = fit_parallel({name: (trained.prep, train) for name in missing if name not in boosted}, settings)
            fitted |= growing.result() if growing else {}
        trained.models |= {name: fitted[name] for name in missing}
        train.unpersist()
    return {name: trained.models[name] for name in missing}


def train_models(loans: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS,
                 names=MODEL_NAMES) -> TrainedModels:
    """Fit preparation and the models on the training part of the stratified split."""
    trained = prepare(loans, settings)
    fit_missing(trained, names, settings)
    return trained


def train_apart(loans: DataFrame, excluded: dict[str, tuple[str, ...]], name: str = "boost_primary",
                settings: ModelSettings = DEFAULT_SETTINGS) -> dict[str, TrainedModels]:
    """One model per entry of *excluded*, each without the features named there.

    Everything, preparation included, is fitted on the training part of the split
    alone, so a held-out facility influences nobody's score but its own.  No feature's
    preparation depends on another column's codes, so all versions share it.
    """
    split = stratified_split(loans, test_fraction=settings.test_fraction, seed=settings.seed).checkpoint()
    prep, matrix = fit_prep(split.where("split = 'train'").drop("split"))
    train = _training_rows(matrix)
    prep = drop_constant(prep, train)
    test = transform(prep, split.where("split = 'test'").drop("split")).withColumn("split", F.lit("test")).checkpoint()
    preps = {version: replace(prep, features=[f for f in prep.features if f not in left_out])
             for version, left_out in excluded.items()}
    fitted = fit_parallel({(version, name): (p, train) for version, p in preps.items()}, settings)
    train.unpersist()
    return {version: TrainedModels(p, {name: fitted[version, name]}, test.select("id", "status", "split", *p.features))
            for version, p in preps.items()}


def test_scores(trained: TrainedModels) -> DataFrame:
    """Scores of every model on the held-out part: model, id, predicted_pd, actual_status."""
    test = trained.split.where(F.col("split") == "test")
    parts = [score(trained, name, test).select(
        F.lit(name).alias("model"), "id", "predicted_pd", F.col("status").alias("actual_status"))
        for name in trained.models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_preparation(trained: TrainedModels, path: str) -> None:
    """Persist the split, its features and the preparation statistics."""
    spark = trained.split.sparkSession
    trained.prep.codes.write.mode("overwrite").parquet(f"{path}/prep_codes")
    meta = {k: getattr(trained.prep, k) for k in
            ("p25_income", "p75_rate", "medians", "features", "dropped", "means", "stds", "excluded")}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/prep_meta")
    trained.split.write.mode("overwrite").parquet(f"{path}/split")
    trained.path = path


def load_preparation(spark: SparkSession, path: str) -> TrainedModels:
    meta = json.loads(spark.read.text(f"{path}/prep_meta").first()[0])
    prep = FeaturePrep(meta["p25_income"], meta["p75_rate"],
                       spark.read.parquet(f"{path}/prep_codes"), meta["medians"],
                       features=meta["features"], dropped=meta["dropped"],
                       means=meta["means"], stds=meta["stds"], excluded=meta.get("excluded", []))
    return TrainedModels(prep, {}, spark.read.parquet(f"{path}/split"), path)


def save_model(model, path: str, name: str) -> None:
    if isinstance(model, BoostedModel):
        model.save(f"{path}/{name}")
    else:
        model.write().overwrite().save(f"{path}/{name}")


def load_model(path: str, name: str):
    loader = LogisticRegressionModel if name == "logit_c01" else BoostedModel
    return loader.load(f"{path}/{name}")


def _boosted_fit(name: str, left_out: int, counts: dict, settings: ModelSettings) -> BoostedFit:
    """The settings of one boosted model; rows of the part *left_out* are not fitted."""
    if name == "boost_primary":
        return BoostedFit(left_out, class_weights(counts, "pos_ratio"), settings.primary_bins,
                          settings.row_sample, float(settings.feature_sample))
    return BoostedFit(left_out, class_weights(counts, "balanced"), settings.balanced_bins)


def cross_validated_auc(loans: DataFrame, k: int = 5, settings: ModelSettings = DEFAULT_SETTINGS,
                        names=MODEL_NAMES) -> DataFrame:
    """AUC per model and fold over k class-balanced folds, plus fold 0 = mean AUC.

    The boosted fits of all folds grow together; the logistic ones run beside them.
    """
    from concurrent.futures import ThreadPoolExecutor

    from .validation import group_metrics

    prep, matrix = fit_prep(loans)
    keyed = matrix.withColumn("_h", F.xxhash64(F.lit(settings.seed), F.col("id")))
    # Within each class, consecutive hash ranks go to consecutive folds: sizes differ by ≤ 1.
    folds = with_row_number(keyed, "_h", tie="id", partition_by=["status"], out="_rn")
    folds = folds.withColumn("fold", ((F.col("_rn") - 1) % k + 1).cast("int")).drop("_h", "_rn")
    folds = folds.checkpoint(eager=True)
    prep = drop_constant(prep, folds)

    def logistic_scores(fold: int) -> DataFrame:
        train = _training_rows(folds.where(F.col("fold") != fold))
        own = fit_scaling(drop_constant(replace(prep, features=list(prep.features)), train), train)
        model = _fit_one("logit_c01", own, train, settings)
        train.unpersist()
        scores = score(TrainedModels(own, {"logit_c01": model}, folds), "logit_c01", folds.where(F.col("fold") == fold))
        return scores.select(F.lit("logit_c01").alias("model"), F.lit(fold).alias("fold"),
                             F.col("status").alias("actual_status"), "predicted_pd")

    with ThreadPoolExecutor(k) as pool:
        parts = [pool.submit(logistic_scores, fold) for fold in range(1, k + 1) if "logit_c01" in names]
        boosted = [(name, fold) for name in names if name != "logit_c01" for fold in range(1, k + 1)]
        if boosted:
            sizes = {(r["fold"], r["status"]): r["count"] for r in folds.groupBy("fold", "status").count().collect()}
            counts = {fold: {status: sum(n for (f, s), n in sizes.items() if f != fold and s == status) for status in (0, 1)}
                      for fold in range(1, k + 1)}
            fits = [_boosted_fit(name, fold, counts[fold], settings) for name, fold in boosted]
            scores = boost_together(_training_rows(folds).withColumnRenamed("fold", "part"), prep.features, fits, settings.trees,
                                    settings.depth, settings.learning_rate, settings.seed)
            keys = F.array(*[F.struct(F.lit(name).alias("model"), F.lit(fold).alias("fold")) for name, fold in boosted])
            boosted_scores = scores.withColumn("key", F.get(keys, F.col("fit"))).select(
                "key.model", "key.fold", F.col("status").alias("actual_status"),
                (1 / (1 + F.exp(-F.col("score")))).alias("predicted_pd"))
        found = [part.result() for part in parts] + ([boosted_scores] if boosted else [])
    scores = reduce(DataFrame.union, found)
    per_fold = group_metrics(scores, ["model", "fold"]).select("model", "fold", "rows", "auc").checkpoint(eager=True)
    summary = per_fold.groupBy("model").agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"), F.avg("auc").alias("auc"))
    return per_fold.union(summary).select("model", "fold", F.col("rows").cast("bigint").alias("rows"), "auc")
