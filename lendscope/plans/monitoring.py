"""Watching the book and its models between reviews: alerts, fairness and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.numeric import pct
from ..functions.quantiles import exact_quantiles
from ..policy import DEFAULT_POLICY, RiskPolicy
from ..sources.extract import version_order
from .tiers import assign_risk_tier, unique_scores

APPROVED_TIERS = (1, 2)


def _triggers(policy: RiskPolicy) -> dict:
    """Each alert's column and the test that turns it on."""
    return {
        "default": ("status", lambda v: v == 1),
        "high_ltv": ("ltv", lambda v: v > policy.high_ltv),
        "high_dti": ("dtir1", lambda v: v > policy.high_dti),
        "low_score": ("credit_score", lambda v: v < policy.low_score),
    }


def early_warning_alerts(loans: DataFrame, versions: DataFrame,
                         policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row for each trigger that a facility version turns on and the one before had off.

    A facility that makes up much of the extract is compared day by day: versions of
    one day with each other, the first of a day with the last of the day before.
    """
    triggers = _triggers(policy)
    state = F.struct(*[F.col(c).cast("double").alias(c) for c, _ in triggers.values()])
    rows = versions.select("id", "extract_file", "line_no", "extracted_at", state.alias("now"),
                           utc_day("extracted_at").alias("day"))
    days = rows.groupBy("id", "day").agg(F.max_by("now", version_order()).alias("last"))
    before = days.join(loans.select("id", state.alias("book")), "id", "left").select(
        "id", "day", F.coalesce(F.lag("last").over(Window.partitionBy("id").orderBy("day")), "book").alias("carried"))
    in_day = Window.partitionBy("id", "day").orderBy("extracted_at", "extract_file", "line_no")
    compared = rows.withColumn("previous", F.lag("now").over(in_day)).join(before, ["id", "day"]).withColumn(
        "previous", F.coalesce("previous", "carried")).where("previous is not null")

    def alert(name: str, column: str, on) -> Column:
        was, now = F.col(f"previous.{column}"), F.col(f"now.{column}")
        fires = F.coalesce(on(now), F.lit(False)) & ~F.coalesce(on(was), F.lit(False))
        return F.when(fires, F.struct(F.lit(name).alias("trigger"), was.alias("previous_value"), now.alias("new_value")))

    fired = F.filter(F.array(*[alert(name, *rule) for name, rule in triggers.items()]), lambda a: a.isNotNull())
    return compared.select("id", "extract_file", "line_no", "extracted_at", F.inline(fired))


def fair_lending_review(loans: DataFrame, scores: DataFrame,
                        policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Approval rates of the primary model by gender and age group, against the best-treated group."""
    tiers = assign_risk_tier(scores, policy=policy).where(F.col("tier_no").isNotNull())
    rows = tiers.join(loans.select("id", "gender", "age"), "id")
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("group_value")) for c in ("gender", "age")])
    approved = F.col("tier_no").isin(*APPROVED_TIERS)
    counted = rows.select("tier_no", "actual_status", F.inline(groups)).groupBy("attribute", "group_value").agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(approved, 1)).alias("approved"),
        F.count(F.when(F.col("actual_status") == 0, 1)).alias("performing"),
        F.count(F.when((F.col("actual_status") == 0) & ~approved, 1)).alias("refused"))
    rate = F.col("approved") / F.col("scored")
    # A handful of groups for each attribute.
    best = F.max(rate).over(Window.partitionBy("attribute"))
    return counted.select(
        "attribute", "group_value", "scored", "approved", (100 * rate).alias("approval_rate_pct"),
        F.try_divide(rate, best).alias("impact_ratio"),
        (100 * F.try_divide("refused", "performing")).alias("performing_not_approved_pct"))


def model_drift_by_vintage(scores: DataFrame, loans: DataFrame, catalog: DataFrame,
                           bins: int = 10, floor: float = 1e-6) -> DataFrame:
    """Population stability of each model's scores per origination year against its training year."""
    trained = catalog.groupBy("model").agg(F.max("trained_at").alias("trained_at")).select(
        "model", F.year(utc_day("trained_at")).alias("training_year"))
    years = loans.select("id", "year").where(F.col("year").isNotNull())
    rows = (unique_scores(scores.where(F.col("predicted_pd").isNotNull())).join(years, "id")
            .join(trained, "model", "left").select("model", "year", "training_year", "predicted_pd"))
    expected = rows.where(F.col("year") == F.col("training_year"))
    cuts = {f"e{i}": i / bins for i in range(1, bins)}
    edges = exact_quantiles(expected, "predicted_pd", cuts, group_by=["model"]).select(
        "model", F.array_sort(F.array_distinct(F.array(*[F.round(c, 6) for c in cuts]))).alias("edges"))
    binned = rows.join(edges, "model", "left").withColumn(
        "bin", F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("predicted_pd"))), F.lit(0)))
    counts = binned.groupBy("model", "year", "training_year", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("predicted_pd").alias("pd"))
    # From here on there are at most `bins` rows for a model and year.
    yearly = counts.groupBy("model", "year", "training_year").agg(
        F.sum("n").alias("scored"), F.sum("pd").alias("pd"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))
    base = yearly.where(F.col("year") == F.col("training_year")).select(
        "model", F.col("bins").alias("base_bins"), F.col("scored").alias("base"))
    both = yearly.join(base, "model", "left").join(edges, "model", "left")

    def share(counts: str, total: str, n: Column) -> Column:
        found = F.coalesce(F.element_at(counts, n), F.lit(0)) / F.col(total)
        return F.greatest(found, F.lit(floor))

    def part(total: Column, n: Column) -> Column:
        actual, base_share = share("bins", "scored", n), share("base_bins", "base", n)
        return total + (actual - base_share) * F.log(actual / base_share)

    psi = F.when(F.col("base").isNotNull(), F.aggregate(F.sequence(F.lit(0), F.size("edges")), F.lit(0.0), part))
    return both.select("model", "year", "training_year", "scored",
                       (F.col("pd") / F.col("scored")).alias("mean_pd"), psi.alias("psi"))


def monthly_board_pack(loans: DataFrame, versions: DataFrame) -> DataFrame:
    """Size, default rate and default movements of the book at the end of each month of the extract.

    Only the last version of a facility in a month changes the month-end book.  Each such
    change adds to or takes from the totals, so no month's book is ever built in full.
    """
    state = F.struct("status", F.coalesce("loan_amount", F.lit(0.0)).alias("exposure"))
    changes = versions.withColumn("month", F.trunc(utc_day("extracted_at"), "month")).groupBy("id", "month").agg(
        F.max_by(state, version_order()).alias("now"))
    # One row for each month in which a facility was restated.
    earlier = F.lag("now").over(Window.partitionBy("id").orderBy("month"))
    moved = changes.join(loans.select("id", state.alias("book")), "id", "left").select(
        "month", "now", F.coalesce(earlier, "book").alias("was"))
    is_new, defaulted = F.col("was").isNull(), F.col("now.status") == 1
    was_defaulted = F.coalesce(F.col("was.status") == 1, F.lit(False))

    def totals(book: str) -> dict[str, Column]:
        exposure = F.coalesce(F.col(f"{book}.exposure"), F.lit(0.0))
        bad = F.coalesce((F.col(f"{book}.status") == 1).cast("int"), F.lit(0))
        return {"facilities": F.col(book).isNotNull().cast("int"), "defaults": bad,
                "exposure_usd": exposure, "bad_exposure": bad * exposure}

    now, was = totals("now"), totals("was")
    monthly = moved.groupBy("month").agg(
        *[F.sum(now[c] - was[c]).alias(c) for c in now],
        F.count(F.when(is_new, 1)).alias("new_facilities"),
        F.count(F.when(~is_new & defaulted & ~was_defaulted, 1)).alias("new_defaults"),
        F.count(F.when(~defaulted & was_defaulted, 1)).alias("cured"))
    opening = loans.select(state.alias("book")).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).alias(f"opening_{c}") for c, v in totals("book").items()])
    # From here on there is one row for each month.
    months = Window.orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.add_months(F.lead("month").over(months), -1), "month")
    book = monthly.crossJoin(F.broadcast(opening)).select(
        F.col("month").alias("restated"), F.sequence("month", last, F.expr("interval 1 month")).alias("months"),
        *[(F.col(f"opening_{c}") + F.sum(c).over(so_far)).alias(c) for c in now],
        "new_facilities", "new_defaults", "cured").withColumn("month", F.explode("months"))
    quiet = F.col("month") != F.col("restated")
    return book.select(
        "month", "facilities", "defaults", "exposure_usd", pct("defaults", "facilities").alias("default_rate_pct"),
        pct("bad_exposure", "exposure_usd").alias("exposure_weighted_rate_pct"),
        *[F.when(quiet, 0).otherwise(F.col(c)).alias(c) for c in ("new_facilities", "new_defaults", "cured")])
