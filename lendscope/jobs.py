"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``base`` and returns the result DataFrame of its operator; jobs
that publish (score stores, refreshed books, quarantine) also write under the
session's store folder (see :mod:`lendscope.session`).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session as S
from .plans import (backtest, capital, dashboard, explain, explore, features, history, ingest, models,
                    monitoring, profile, provisions, reports, scorecard, suites, tiers, validation)
from .policy import LOAN_COLUMNS
from .sources import extract as X
from .sources import loans_csv, store
from .sources import tables as T
from .streaming import intake


# Portfolio reports -----------------------------------------------------------

def portfolio_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.portfolio_kpis(T.loan_book(spark, base))


def ltv_tier_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.ltv_tier_report(T.loan_book(spark, base))


def vintage_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.vintage_trend(T.loan_book(spark, base))


def stress_flag_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.stress_flag_report(T.loan_book(spark, base))


def facility_rankings(spark: SparkSession, base: str) -> DataFrame:
    return reports.facility_rankings(T.loan_book(spark, base))


def ltv_decile_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.ltv_decile_report(T.loan_book(spark, base))


def income_purpose_matrix(spark: SparkSession, base: str) -> DataFrame:
    return reports.income_purpose_matrix(T.loan_book(spark, base))


def rating_pricing_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.rating_pricing_report(T.loan_book(spark, base))


def regional_concentration(spark: SparkSession, base: str) -> DataFrame:
    return reports.regional_concentration(T.loan_book(spark, base))


def management_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.management_report(T.loan_book(spark, base))


def top_defaulted_exposures(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_defaulted_exposures(T.loan_book(spark, base))


def ifrs9_staging(spark: SparkSession, base: str) -> DataFrame:
    return reports.ifrs9_staging(T.loan_book(spark, base))


def ecl_provision_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.ecl_provision_report(T.loan_book(spark, base))


# Exploration ---------------------------------------------------------------


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return explore.class_balance(T.loan_book(spark, base))


def default_by_ltv_band(spark: SparkSession, base: str) -> DataFrame:
    return explore.default_by_ltv_band(T.loan_book(spark, base))


def default_by_income_quintile(spark: SparkSession, base: str) -> DataFrame:
    return explore.default_by_income_quintile(T.loan_book(spark, base))


def default_by_purpose(spark: SparkSession, base: str) -> DataFrame:
    return explore.default_by_purpose(T.loan_book(spark, base))


def score_histogram_by_status(spark: SparkSession, base: str) -> DataFrame:
    return explore.score_histogram_by_status(T.loan_book(spark, base))


def default_by_score_band(spark: SparkSession, base: str) -> DataFrame:
    return explore.default_by_score_band(T.loan_book(spark, base))


def default_by_dti_band(spark: SparkSession, base: str) -> DataFrame:
    return explore.default_by_dti_band(T.loan_book(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return explore.correlation_matrix(T.loan_book(spark, base))


def target_correlates(spark: SparkSession, base: str) -> DataFrame:
    return explore.target_correlates(T.loan_book(spark, base))


# Profiling -----------------------------------------------------------------

def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_profile(T.loan_book(spark, base), T.field_glossary(spark, base))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    return profile.dataset_summary(T.loan_book(spark, base))


def duplicate_row_count(spark: SparkSession, base: str) -> DataFrame:
    return profile.duplicate_row_count(T.loan_extract(spark, base))


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    return profile.key_violations(T.loan_extract(spark, base))


def approximate_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.approximate_column_profile(T.loan_extract(spark, base))


# Features and model preparation --------------------------------------------

def risk_feature_table(spark: SparkSession, base: str) -> DataFrame:
    return features.risk_feature_table(T.loan_book(spark, base))


def default_by_composite_score(spark: SparkSession, base: str) -> DataFrame:
    return features.default_by_composite_score(T.loan_book(spark, base))


def category_code_map(spark: SparkSession, base: str) -> DataFrame:
    return features.category_code_map(T.loan_book(spark, base))


def median_imputation(spark: SparkSession, base: str) -> DataFrame:
    return features.median_imputation(T.loan_book(spark, base))


def stratified_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return features.stratified_holdout_split(T.loan_book(spark, base))


def constant_feature_audit(spark: SparkSession, base: str) -> DataFrame:
    return features.constant_feature_audit(T.loan_book(spark, base))


def class_weight_table(spark: SparkSession, base: str) -> DataFrame:
    return features.class_weight_table(T.loan_book(spark, base))


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    return features.split_summary(features.stratified_holdout_split(T.loan_book(spark, base)))


# Dashboard datasets ----------------------------------------------------------


def default_rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.default_rate_by_segment(T.loan_book(spark, base))


def exposure_weighted_pd(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.exposure_weighted_pd(T.loan_book(spark, base))


def stage3_provision(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.stage3_provision(T.loan_book(spark, base))


def ltv_breach_flag(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.ltv_breach_flag(T.loan_book(spark, base))


def top_risk_regions(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.top_risk_regions(T.loan_book(spark, base))


def dti_histogram_by_status(spark: SparkSession, base: str) -> DataFrame:
    return explore.dti_histogram_by_status(T.loan_book(spark, base))


def composite_score_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.composite_score_heatmap(T.loan_book(spark, base))


def provision_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.provision_by_region_year(T.loan_book(spark, base))


def facility_risk_register(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.facility_risk_register(T.loan_book(spark, base), T.pd_scores(spark, base))


# Risk tiers ----------------------------------------------------------------

def assign_risk_tier(spark: SparkSession, base: str) -> DataFrame:
    return tiers.assign_risk_tier(T.pd_scores(spark, base))


def tier_calibration(spark: SparkSession, base: str) -> DataFrame:
    return tiers.tier_calibration(T.pd_scores(spark, base))


def tier_policy(spark: SparkSession, base: str) -> DataFrame:
    return tiers.tier_policy(T.pd_scores(spark, base))


# Validation ----------------------------------------------------------------

def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return validation.roc_curve(T.pd_scores(spark, base))


def roc_auc_gini(spark: SparkSession, base: str) -> DataFrame:
    return validation.roc_auc_gini(T.pd_scores(spark, base))


def ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    return validation.ks_statistic(T.pd_scores(spark, base))


def ks_threshold(spark: SparkSession, base: str) -> DataFrame:
    return validation.ks_threshold(T.pd_scores(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return validation.average_precision(T.pd_scores(spark, base))


def validation_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return validation.validation_scorecard(T.pd_scores(spark, base))


def discrimination_grades(spark: SparkSession, base: str) -> DataFrame:
    return validation.discrimination_grades(T.pd_scores(spark, base))


def champion_model(spark: SparkSession, base: str) -> DataFrame:
    return validation.champion_model(T.pd_scores(spark, base), T.model_catalog(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return validation.run_summary(T.loan_book(spark, base), T.pd_scores(spark, base),
                                  T.model_catalog(spark, base))


def lift_table(spark: SparkSession, base: str) -> DataFrame:
    return validation.lift_table(T.pd_scores(spark, base))


def threshold_report(spark: SparkSession, base: str) -> DataFrame:
    return validation.threshold_report(T.pd_scores(spark, base))


def precision_recall_curve(spark: SparkSession, base: str) -> DataFrame:
    return validation.precision_recall_curve(T.pd_scores(spark, base))


def calibration_curve(spark: SparkSession, base: str) -> DataFrame:
    return validation.calibration_curve(T.pd_scores(spark, base))


def population_stability_index(spark: SparkSession, base: str) -> DataFrame:
    return validation.population_stability_index(T.loan_book(spark, base))


def validation_by_vintage(spark: SparkSession, base: str) -> DataFrame:
    return validation.validation_by_vintage(T.pd_scores(spark, base), T.loan_book(spark, base))


# Extract intake and publishing -------------------------------------------------

def _stream_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder per job and input, so a rerun resumes from its checkpoint."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{S.store_dir(spark)}/streams/{job}/{digest}"


def _publish_extract_lines(spark: SparkSession, base: str) -> DataFrame:
    """Classify the landed extract once and publish it split by failure reason.

    The null-reason partition holds the typed versions; every other
    partition is the quarantine of invalid lines.
    """
    lines = X.classify(T.loan_extract(spark, base))
    store.publish(lines, "extract_lines", partition_by=["reason"])
    return store.read_current(spark, "extract_lines")


def loan_extract_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse the landed extract; publish typed versions and the quarantine together."""
    return X.typed_versions(_publish_extract_lines(spark, base))


def extract_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return ingest.extract_quarantine(T.loan_extract(spark, base))


def loan_book_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Publish the refreshed loan book (and the quarantine of invalid lines)."""
    versions = X.typed_versions(_publish_extract_lines(spark, base))
    store.publish(ingest.upsert_book(T.loan_book(spark, base), versions), "loan_book")
    return store.read_current(spark, "loan_book")


def streaming_extract_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Apply landed extract lines as a stream, then return the current book."""
    path = T.table_path(base, "loan_extract")
    root = _stream_root(spark, "extract_upsert", path)
    intake.apply_extract_stream(spark, path, root, T.loan_book(spark, base))
    return intake.current_book(spark, root)


def extract_manifest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ingest.extract_manifest_reconciliation(T.extract_manifest(spark, base),
                                                  T.loan_extract(spark, base))


def restatement_history(spark: SparkSession, base: str) -> DataFrame:
    return ingest.restatement_history(T.loan_extract(spark, base))


def model_scores_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish usable scores split by model, and the unscored count per model."""
    scores = T.pd_scores(spark, base)
    store.publish(ingest.unscored_counts(scores), "model_scores_unscored")
    store.publish(ingest.usable_model_scores(scores), "model_scores", partition_by=["model"])
    return store.read_current(spark, "model_scores").select(
        "model", "id", "predicted_pd", "actual_status")


def streaming_score_monitor(spark: SparkSession, base: str) -> DataFrame:
    path = T.table_path(base, "pd_scores")
    return intake.score_monitor(spark, path, _stream_root(spark, "score_monitor", path))


def streaming_intake_monitor(spark: SparkSession, base: str) -> DataFrame:
    path = T.table_path(base, "loan_extract")
    return intake.intake_monitor(spark, path, _stream_root(spark, "intake_monitor", path))


def loan_csv_load(spark: SparkSession, base: str) -> DataFrame:
    """Load a raw CSV export; publish the typed book and the invalid records."""
    records = loans_csv.parse_csv_lines(T.read_table(spark, base, "loan_csv"))
    store.publish(records.where(F.col("reason").isNotNull()).select("line_no", "reason"), "csv_quarantine")
    store.publish(loans_csv.latest_records(records), "csv_book")
    return store.read_current(spark, "csv_book")


# Provisions and monitoring -------------------------------------------------------

def full_book_provision_run(spark: SparkSession, base: str) -> DataFrame:
    """Provision every facility and publish the ledger."""
    store.publish(provisions.full_book_provision_run(T.loan_book(spark, base), T.pd_scores(spark, base)),
                  "provision_ledger")
    return store.read_current(spark, "provision_ledger")


def provision_rollforward(spark: SparkSession, base: str) -> DataFrame:
    book = T.loan_book(spark, base)
    return provisions.provision_rollforward(book, ingest.loan_book_upsert(book, T.loan_extract(spark, base)))


def early_warning_alerts(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.early_warning_alerts(
        T.loan_book(spark, base), ingest.loan_extract_ingest(T.loan_extract(spark, base)))


def fair_lending_review(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.fair_lending_review(T.loan_book(spark, base), T.pd_scores(spark, base))


def model_drift_by_vintage(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.model_drift_by_vintage(
        T.pd_scores(spark, base), T.loan_book(spark, base), T.model_catalog(spark, base))


def monthly_board_pack(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.monthly_board_pack(
        T.loan_book(spark, base), ingest.loan_extract_ingest(T.loan_extract(spark, base)))


def composite_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Build the points scorecard and publish every facility's total points."""
    card, totals = scorecard.composite_scorecard(T.loan_book(spark, base))
    store.publish(totals, "facility_points")
    return card


def named_loan_table(spark: SparkSession, base: str) -> DataFrame:
    """Create a table for plain SQL under a name that is not taken yet, and read it by that name."""
    return create_loan_table(spark, base, f"loan_portfolio_{uuid.uuid4().hex[:12]}")


def create_loan_table(spark: SparkSession, base: str, name: str = "loan_portfolio") -> DataFrame:
    """The named loan table, created from the book only if there is no table of that name."""
    return store.create_table(T.loan_book(spark, base).select(*LOAN_COLUMNS), name)


def facility_history(spark: SparkSession, base: str) -> DataFrame:
    """Publish the history of every facility in the book or the extracts."""
    versions = X.typed_versions(_publish_extract_lines(spark, base))
    store.publish(history.facility_history(T.loan_book(spark, base), versions), "facility_history")
    return store.read_current(spark, "facility_history")


def regulatory_capital_run(spark: SparkSession, base: str) -> DataFrame:
    """Compute capital for every facility and publish the ledger."""
    store.publish(capital.regulatory_capital(T.loan_book(spark, base), T.pd_scores(spark, base)), "capital_ledger")
    return store.read_current(spark, "capital_ledger")


def default_emergence(spark: SparkSession, base: str) -> DataFrame:
    return backtest.default_emergence(T.pd_scores(spark, base), T.loan_book(spark, base),
                                      ingest.loan_extract_ingest(T.loan_extract(spark, base)))


def model_comparison_test(spark: SparkSession, base: str) -> DataFrame:
    return backtest.model_comparison_test(T.pd_scores(spark, base))


# Default models ----------------------------------------------------------------

_TRAINED: dict = {}


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def trained_models(spark: SparkSession, base: str, /,
                   names: tuple[str, ...] = models.MODEL_NAMES, exclude: tuple[str, ...] = (),
                   settings: models.ModelSettings = models.DEFAULT_SETTINGS) -> models.TrainedModels:
    """The named default models for the current book, each fitted once and kept in the store.

    Loan columns in *exclude* take no part in them.

    The folder is named by what the book holds, so a changed book gets a new split
    and new models.  Preparation and each model leave a completion marker; a
    later call or a restarted job loads what is complete and fits only the rest.
    """
    loans = T.loan_book(spark, base)
    state = loans.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(loans.columns)).cast("decimal(38,0)"))).first()
    kind = f"{sorted(loans.dtypes)} {state[0]} {state[1]}"
    if exclude or settings != models.DEFAULT_SETTINGS:
        kind += f" {sorted(exclude)} {settings}"
    path = f"{S.store_dir(spark)}/models/{_digest(kind)}"
    key = (spark.sparkContext.applicationId, path)
    if key not in _TRAINED:
        if S.exists(spark, f"{path}/_PREPARED"):
            _TRAINED[key] = models.load_preparation(spark, path)
        else:
            prepared = models.prepare(loans, settings, exclude)
            models.save_preparation(prepared, path)
            S.write_marker(spark, f"{path}/_PREPARED", "complete")
            _TRAINED[key] = prepared
    trained = _TRAINED[key]
    done = {name: f"{path}/_COMPLETE_{name}" if name == "logit_c01" else f"{path}/_GROWN_{name}" for name in names}
    for name in names:
        if name not in trained.models and S.exists(spark, done[name]):
            trained.models[name] = models.load_model(path, name)
    for name, model in models.fit_missing(trained, names, settings).items():
        models.save_model(model, path, name)
        S.write_marker(spark, done[name], "complete")
    return models.TrainedModels(trained.prep, {n: trained.models[n] for n in names}, trained.split, path)


def default_model_training(spark: SparkSession, base: str) -> DataFrame:
    """Train the three models, publish held-out scores by model, the split and the weights."""
    trained = trained_models(spark, base)
    split = trained.split.select("id", "status", "split")
    store.publish(split, "model_split")
    store.publish(features.class_weight_table(split.where(F.col("split") == "train")),
                  "model_class_weights")
    store.publish(models.test_scores(trained), "model_test_scores", partition_by=["model"])
    return store.read_current(spark, "model_test_scores").select(
        "model", "id", "predicted_pd", "actual_status")


def _one_model(spark: SparkSession, base: str, name: str) -> DataFrame:
    return models.test_scores(trained_models(spark, base, (name,))).select(
        "id", "predicted_pd", "actual_status")


def logistic_default_model(spark: SparkSession, base: str) -> DataFrame:
    return _one_model(spark, base, "logit_c01")


def boosted_default_model(spark: SparkSession, base: str) -> DataFrame:
    return _one_model(spark, base, "boost_primary")


def balanced_boosted_default_model(spark: SparkSession, base: str) -> DataFrame:
    return _one_model(spark, base, "boost_balanced")


def model_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned model inputs per facility, with its part of the split."""
    return trained_models(spark, base, ()).split


def batch_score_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Score every facility of the refreshed book with the saved models (nothing refitted)."""
    trained = trained_models(spark, base)
    book = ingest.loan_book_upsert(T.loan_book(spark, base), T.loan_extract(spark, base))
    scores = models.score_together(trained, models.transform(trained.prep, book))
    store.publish(scores, "facility_scores", partition_by=["model"])
    return store.read_current(spark, "facility_scores").select("model", "id", "predicted_pd")


# What an application does not have yet.
PRICING_COLUMNS = ("rate_of_interest", "interest_rate_spread", "upfront_charges")


def application_stage_models(spark: SparkSession, base: str, exclude: tuple[str, ...] = PRICING_COLUMNS,
                             settings: models.ModelSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """Held-out scores of the three models trained without some loan columns.

    The table application_models names the folder of the saved models and the columns left out.
    """
    trained = trained_models(spark, base, exclude=tuple(exclude), settings=settings)
    store.publish(spark.createDataFrame([(trained.path, sorted(exclude))], "path string, excluded array<string>"),
                  "application_models")
    return models.test_scores(trained).select("model", "id", "predicted_pd", "actual_status")


PROTECTED_ATTRIBUTES = ("gender", "age")


def model_without_protected_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Compare the primary model with one that never sees protected attributes, and save that one.

    The table restricted_model names the folder of the saved model; restricted_model_metrics
    holds AUC and Gini of both.
    """
    trained = models.train_apart(T.loan_book(spark, base), {"full": (), "restricted": PROTECTED_ATTRIBUTES})
    path = f"{S.store_dir(spark)}/models/restricted-{uuid.uuid4().hex[:12]}"
    models.save_preparation(trained["restricted"], path)
    models.save_model(trained["restricted"].models["boost_primary"], path, "boost_primary")
    store.publish(spark.createDataFrame([(path,)], "path string"), "restricted_model")

    full, restricted = [models.test_scores(trained[v]) for v in ("full", "restricted")]
    both = full.select("id", "actual_status", F.col("predicted_pd").alias("full_pd")).join(
        restricted.select("id", F.col("predicted_pd").alias("restricted_pd")), "id")
    store.publish(both, "restricted_model_scores")
    scores = store.read_current(spark, "restricted_model_scores")
    by_model = scores.select("id", "actual_status", F.inline(F.array(*[
        F.struct(F.lit(v).alias("model"), F.col(f"{v}_pd").alias("predicted_pd")) for v in trained])))
    store.publish(validation.roc_auc_gini(by_model), "restricted_model_metrics")
    return scores


def stratified_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    return models.cross_validated_auc(T.loan_book(spark, base))


def boosting_progress(spark: SparkSession, base: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS) -> DataFrame:
    """How the primary model's AUC develops with each of its trees."""
    trained = trained_models(spark, base, ("boost_primary",), settings=settings)
    return explain.boosting_progress(trained.split, trained.prep.features, trained.models["boost_primary"].trees)


def _attributions(spark: SparkSession, base: str) -> DataFrame:
    """Attributions of the primary model's held-out scores, computed once per trained model."""
    trained = trained_models(spark, base, ("boost_primary",))
    path = f"{trained.path}/attributions"
    if not S.exists(spark, f"{path}/_SUCCESS"):
        trees = trained.models["boost_primary"].trees
        test = trained.split.where(F.col("split") == "test")
        explain.feature_attributions(test, trained.prep.features, trees).write.mode(
            "overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_attributions(spark: SparkSession, base: str) -> DataFrame:
    return _attributions(spark, base)


def attribution_summary(spark: SparkSession, base: str) -> DataFrame:
    return explain.attribution_summary(_attributions(spark, base))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return explain.feature_importance(_attributions(spark, base))


def adverse_action_reasons(spark: SparkSession, base: str) -> DataFrame:
    scores = models.test_scores(trained_models(spark, base, ("boost_primary",)))
    return explain.adverse_action_reasons(_attributions(spark, base), scores)


def approximate_income_quintiles(spark: SparkSession, base: str) -> DataFrame:
    return explore.approximate_income_quintiles(T.loan_book(spark, base))


# Multi-report runs ---------------------------------------------------------------

REPORT_PACK = (
    "portfolio_kpis", "ltv_tier_report", "vintage_trend", "stress_flag_report",
    "facility_rankings", "ltv_decile_report", "income_purpose_matrix", "rating_pricing_report",
    "regional_concentration", "management_report", "top_defaulted_exposures", "ifrs9_staging",
    "ecl_provision_report",
)


def portfolio_report_suite(spark: SparkSession, base: str) -> DataFrame:
    """Create the typed loan table (partitioned by year), then run and publish every report."""
    path = store.publish(T.loan_book(spark, base), "portfolio/loan_table", partition_by=["year"])
    loans = spark.read.parquet(path)
    outputs = {name: (lambda n=name: getattr(reports, n)(loans)) for name in REPORT_PACK}
    return suites.publish_all(spark, outputs, "portfolio/reports")


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish every dataset behind the portfolio dashboard pages."""
    loans = T.loan_book(spark, base)
    scores = T.pd_scores(spark, base)
    outputs = {
        "class_balance": lambda: explore.class_balance(loans),
        "vintage_trend": lambda: reports.vintage_trend(loans),
        "top_risk_regions": lambda: dashboard.top_risk_regions(loans),
        "default_by_ltv_band": lambda: explore.default_by_ltv_band(loans),
        "default_by_income_quintile": lambda: explore.default_by_income_quintile(loans),
        "dti_histogram_by_status": lambda: explore.dti_histogram_by_status(loans),
        "composite_score_heatmap": lambda: dashboard.composite_score_heatmap(loans),
        "tier_calibration": lambda: tiers.tier_calibration(scores),
        "ecl_provision_report": lambda: reports.ecl_provision_report(loans),
        "default_rate_by_segment": lambda: dashboard.default_rate_by_segment(loans),
        "exposure_weighted_pd": lambda: dashboard.exposure_weighted_pd(loans),
        "stage3_provision": lambda: dashboard.stage3_provision(loans),
        "ltv_breach_flag": lambda: dashboard.ltv_breach_flag(loans),
        "roc_auc_gini": lambda: validation.roc_auc_gini(scores),
    }
    return suites.publish_all(spark, outputs, "dashboard")


def credit_risk_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    """End to end: profile, segment, features, three models, validation, explanation, tiers.

    Publishes each stage's result and returns the one-line run summary over
    the models' held-out scores.
    """
    loans = T.loan_book(spark, base)
    glossary = T.field_glossary(spark, base)
    trained = trained_models(spark, base)
    scores = models.test_scores(trained)
    attrs = _attributions(spark, base)
    outputs = {
        "column_profile": lambda: profile.column_profile(loans, glossary),
        "dataset_summary": lambda: profile.dataset_summary(loans),
        "class_balance": lambda: explore.class_balance(loans),
        "default_by_ltv_band": lambda: explore.default_by_ltv_band(loans),
        "default_by_income_quintile": lambda: explore.default_by_income_quintile(loans),
        "default_by_purpose": lambda: explore.default_by_purpose(loans),
        "default_by_score_band": lambda: explore.default_by_score_band(loans),
        "default_by_dti_band": lambda: explore.default_by_dti_band(loans),
        "target_correlates": lambda: explore.target_correlates(loans),
        "default_by_composite_score": lambda: features.default_by_composite_score(loans),
        "split_summary": lambda: features.split_summary(trained.split),
        "test_scores": lambda: scores,
        "validation_scorecard": lambda: validation.validation_scorecard(scores),
        "discrimination_grades": lambda: validation.discrimination_grades(scores),
        "roc_curve": lambda: validation.roc_curve(scores),
        "feature_importance": lambda: explain.feature_importance(attrs),
        "tier_policy": lambda: tiers.tier_policy(scores),
    }
    suites.publish_all(spark, outputs, "analysis_run")
    published = store.read_current(spark, "analysis_run/test_scores")
    return validation.run_summary(loans, published, T.model_catalog(spark, base))
