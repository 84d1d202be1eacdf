"""A points scorecard: weights of evidence of four risk variables, added up per facility.

Every facility falls into one band of each variable.  The regression sees only how
often each combination of bands occurs with each status, which determines the
coefficients as fully as the facilities themselves do.
"""

from __future__ import annotations

from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import edges_band, right_closed_band
from ..functions.quantiles import exact_quantiles
from ..policy import DEFAULT_POLICY, RiskPolicy

VARIABLES = ("ltv", "dtir1", "income", "credit_score")
POINTS_TO_DOUBLE_ODDS = 20.0


def banded_facilities(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY, quintiles: int = 5) -> DataFrame:
    """Per facility: id, status and its band number of each variable (0 for a value without a band)."""
    edges = {f"_e{i}": i / quintiles for i in range(quintiles + 1)}
    bands = {
        "ltv": right_closed_band("ltv", policy.ltv_band_edges),
        "dtir1": right_closed_band("dtir1", policy.dti_band_edges),
        "income": edges_band("income", [F.col(e) for e in edges]),
        "credit_score": right_closed_band("credit_score", policy.score_band_edges),
    }
    return loans.crossJoin(F.broadcast(exact_quantiles(loans, "income", edges))).select(
        "id", "status", *[F.coalesce(bands[v], F.lit(0)).alias(v) for v in VARIABLES])


def band_combinations(banded: DataFrame) -> DataFrame:
    """How often each combination of status and bands occurs, in one partition.

    That is at most a few thousand rows, however many facilities there are.  They are
    exchanged once more when they are counted: one task that did the counting for all
    partitions would hold the memory of every one of them.
    """
    return banded.groupBy("status", *VARIABLES).agg(F.count(F.lit(1)).alias("n")).repartition(1)


def _evidence(cells: DataFrame) -> DataFrame:
    """Counts, weight of evidence and information value of each band of each variable."""
    bands = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("band_no")) for v in VARIABLES])
    counted = cells.select("status", "n", F.inline(bands)).groupBy("variable", "band_no").agg(
        F.sum("n").alias("facilities"), F.sum(F.when(F.col("status") == 1, F.col("n")).otherwise(0)).alias("defaults"))
    variable = Window.partitionBy("variable")  # a handful of bands

    def share(n: Column) -> Column:
        return (n + 0.5) / (F.sum(n).over(variable) + 0.5)

    good, bad = share(F.col("facilities") - F.col("defaults")), share(F.col("defaults"))
    return counted.withColumns({"woe": F.log(good / bad), "_part": (good - bad) * F.log(good / bad)}).select(
        "variable", "band_no", "facilities", "defaults", "woe",
        F.sum("_part").over(variable).alias("information_value"))


def _coefficients(cells: DataFrame, woe: dict[tuple[str, int], float]) -> dict[str, float]:
    """Unpenalised logistic regression of default on the weights of evidence; zeros for one class only."""
    if cells.agg(F.count_distinct("status")).first()[0] < 2:
        return dict.fromkeys(VARIABLES, 0.0)

    def evidence(variable: str) -> Column:
        of_band = [F.lit(x) for (v, band), value in woe.items() if v == variable for x in (band, value)]
        return F.create_map(*of_band)[F.col(variable)]

    # The share of defaults, weighted by the facilities: from rows of one status with large weights the fit diverges.
    shares = cells.groupBy(*VARIABLES).agg(
        (F.sum(F.when(F.col("status") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("label"),
        F.sum("n").cast("double").alias("weight")).repartition(1)
    rows = shares.select("label", "weight", *[evidence(v).alias(v) for v in VARIABLES])
    model = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="weight", regParam=0.0,
                                        maxIter=100, tol=1e-10).fit(
        VectorAssembler(inputCols=list(VARIABLES), outputCol="features").transform(rows))
    return dict(zip(VARIABLES, map(float, model.coefficients)))


def composite_scorecard(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """The scorecard (a row for each variable and band that occurs) and every facility's total points."""
    banded = banded_facilities(loans, policy)
    cells = band_combinations(banded).cache()
    evidence = _evidence(cells)
    woe = {(r["variable"], r["band_no"]): r["woe"] for r in evidence.collect()}
    beta = _coefficients(cells, woe)
    points = {key: -beta[key[0]] * value * POINTS_TO_DOUBLE_ODDS / log(2) for key, value in woe.items()}

    def points_of(variable: Column, band: Column) -> Column:
        if not points:
            return F.lit(None).cast("double")
        known = [F.lit(x) for (v, b), value in points.items() for x in (f"{v} {b}", value)]
        return F.create_map(*known)[F.concat_ws(" ", variable, band)]

    card = evidence.withColumn("points", points_of(F.col("variable"), F.col("band_no")))
    total = sum((points_of(F.lit(v), F.col(v)) for v in VARIABLES), F.lit(0.0))
    return card, banded.select("id", total.alias("total_points"))
