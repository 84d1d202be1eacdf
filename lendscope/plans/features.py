"""Risk features and model preparation.

The order matters: ratios and stress flags read the raw values, before any
imputation.  Statistics (quantiles, medians, category codes, class counts)
are fitted by aggregations whose results are tiny — one row, or one row per
category value — and are joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField, StructType

from ..functions.numeric import div, flag, pct
from ..functions.quantiles import exact_quantiles
from ..operators.lookup import fits_broadcast
from ..operators.ranking import with_row_number
from ..policy import DEFAULT_POLICY, RiskPolicy

RATIO_COLUMNS = ("loan_to_income_ratio", "income_per_unit", "upfront_to_loan", "property_to_income")
FLAG_COLUMNS = ("flag_high_ltv", "flag_high_dtir", "flag_low_score", "flag_low_income",
                "flag_high_rate")
NOT_FEATURES = ("id", "status")


def units_number(c="total_units"):
    """Unit count from its text; anything but a plain number (such as '1U') gives null."""
    return F.col(c).try_cast("double")


def with_risk_features(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the four ratios, five flags and the composite score to every facility."""
    q_inc = exact_quantiles(loans, "income", {"_p25_income": policy.low_income_quantile})
    q_rate = exact_quantiles(loans, "rate_of_interest", {"_p75_rate": policy.high_rate_quantile})
    x = loans.crossJoin(F.broadcast(q_inc)).crossJoin(F.broadcast(q_rate))
    x = x.withColumns({
        "units": units_number(),
        "loan_to_income_ratio": div("loan_amount", "income"),
        "upfront_to_loan": div("upfront_charges", "loan_amount"),
        "property_to_income": div("property_value", "income"),
        "flag_high_ltv": flag(F.col("ltv") > policy.high_ltv),
        "flag_high_dtir": flag(F.col("dtir1") > policy.high_dti),
        "flag_low_score": flag(F.col("credit_score") < policy.low_score),
        "flag_low_income": flag(F.col("income") < F.col("_p25_income")),
        "flag_high_rate": flag(F.col("rate_of_interest") > F.col("_p75_rate")),
    })
    x = x.withColumn("income_per_unit", div("income", "units"))
    score = F.col(FLAG_COLUMNS[0])
    for c in FLAG_COLUMNS[1:]:
        score = score + F.col(c)
    return x.withColumn("composite_risk_score", score.cast("int")).drop("_p25_income", "_p75_rate")


def risk_feature_table(loans: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per facility: ratios, flags and composite score."""
    return with_risk_features(loans, policy).select(
        "id", *RATIO_COLUMNS, *FLAG_COLUMNS, "composite_risk_score")


def default_by_composite_score(loans: DataFrame) -> DataFrame:
    """Count and default rate per composite risk score value."""
    return with_risk_features(loans).groupBy("composite_risk_score").agg(
        F.count(F.lit(1)).alias("facilities"),
        pct(F.sum("status"), F.count(F.lit(1))).alias("default_rate_pct"),
    ).orderBy("composite_risk_score")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame, exclude=NOT_FEATURES) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def category_code_map(loans: DataFrame, cols=None) -> DataFrame:
    """Codes 0..k−1 per text column, values sorted by code point ('nan' stands for null).

    Values are counted per (column, value) with a map-side partial
    aggregate; the code is a row number over the distinct values of one
    column, so a window partition never holds more than a column's
    cardinality.
    """
    cols = text_columns(loans) if cols is None else list(cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(c), F.lit("nan")).alias("value")) for c in cols])
    counts = loans.select(F.inline(pairs)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("facilities"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"), "facilities")


def apply_category_codes(df: DataFrame, code_map: DataFrame, cols) -> DataFrame:
    """Replace each text column by its integer code (unseen values get code k)."""
    if not fits_broadcast(code_map):
        return _join_category_codes(df, code_map, cols)
    known = {c: ([], []) for c in cols}
    for column, value, code in code_map.select("column_name", "value", "code").collect():
        if column in known:
            known[column][0].append(value)
            known[column][1].append(float(code))
    shared = df.sparkSession.sparkContext.broadcast(known)

    def code_of(column: pa.Array, values: list[str], codes: list[float]) -> pa.Array:
        at = pc.index_in(pc.fill_null(column, "nan"), pa.array(values, column.type))
        return pc.fill_null(pa.array(codes, pa.float64()).take(at), float(len(values)))

    def code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([
                code_of(column, *shared.value[name]) if name in shared.value else column
                for name, column in zip(names, batch.columns)], names)

    schema = StructType([StructField(f.name, DoubleType() if f.name in known else f.dataType) for f in df.schema])
    return df.mapInArrow(code_batches, schema)


def _join_category_codes(df: DataFrame, code_map: DataFrame, cols) -> DataFrame:
    """As apply_category_codes, for more values than a task should hold."""
    sizes = code_map.agg(*[F.count_if(F.col("column_name") == c).alias(f"_k_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(sizes))
    for c in cols:
        m = (code_map.where(F.col("column_name") == c)
             .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        out = (out.withColumn(f"_v_{c}", F.coalesce(F.col(c), F.lit("nan")))
               .join(m, on=f"_v_{c}", how="left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.col(f"_k_{c}")).cast("double"))
               .drop(f"_v_{c}", f"_c_{c}", f"_k_{c}"))
    return out


def column_medians(df: DataFrame, cols) -> DataFrame:
    """One row: the interpolated median of each column (null if it has no values).

    All columns are unpivoted into (column, value) and their exact medians
    found in one grouped, distributed pass.
    """
    cols = list(cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val"))
                      for c in cols])
    long = df.select(F.inline(pairs))
    med = exact_quantiles(long, "_val", {"_med": 0.5}, group_by=["_col"])
    return med.agg(*[F.max(F.when(F.col("_col") == c, F.col("_med"))).alias(c) for c in cols])


def median_impute(df: DataFrame, cols, medians: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``cols`` with their medians (as DOUBLE); other values unchanged."""
    cols = list(cols)
    medians = column_medians(df, cols) if medians is None else medians
    m = medians.select(*[F.col(c).alias(f"_m_{c}") for c in cols])
    x = df.crossJoin(F.broadcast(m))
    x = x.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")) for c in cols})
    return x.drop(*[f"_m_{c}" for c in cols])


def median_imputation(loans: DataFrame) -> DataFrame:
    """Every numeric loan column except id and status, nulls replaced by the column median."""
    cols = numeric_columns(loans)
    return median_impute(loans.select("id", *cols), cols).select(
        "id", *[F.col(c).cast("double").alias(c) for c in cols])


def constant_feature_audit(loans: DataFrame) -> DataFrame:
    """Distinct non-null values per candidate feature; one value or fewer is constant."""
    nums = numeric_columns(loans)
    texts = text_columns(loans)
    pairs = ([F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in nums]
             + [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("nan")).alias("v"))
                for c in texts])
    distinct = loans.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull()).groupBy(
        "feature", "v").agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    spark = loans.sparkSession
    names = spark.createDataFrame([(c,) for c in nums + texts], "feature string")
    return (F.broadcast(names).join(counts, "feature", "left")
            .select("feature", F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values"))
            .withColumn("is_constant", F.col("distinct_values") <= 1))


def class_counts(df: DataFrame, label: str = "status") -> dict[int, int]:
    """Rows per class (a two-row aggregate brought to the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}


def test_quotas(counts: dict[int, int], test_fraction=Fraction(1, 5)) -> dict[int, int]:
    """Test rows per class: ceil(f × n) in total, shared by largest remainder of f × n_c."""
    f = Fraction(test_fraction).limit_denominator(10**6)
    n = sum(counts.values())
    total = ceil(f * n)
    exact = {c: f * k for c, k in counts.items()}
    quota = {c: int(e.numerator // e.denominator) for c, e in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(loans: DataFrame, label: str = "status", test_fraction=Fraction(1, 5),
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping each class's share in the test part.

    Within each class rows are ordered by a seeded hash of the id (repeatable
    and independent of partitioning) and the first quota rows go to test.
    """
    quotas = test_quotas(class_counts(loans, label), test_fraction)
    keyed = loans.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id")))
    ranked = with_row_number(keyed, "_h", tie="id", partition_by=[label], out="_rn")
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == c, F.lit(q)).otherwise(quota_col)
    return ranked.withColumn(
        "split", F.when(F.col("_rn") <= quota_col, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_rn")


def stratified_holdout_split(loans: DataFrame, seed: int = 42) -> DataFrame:
    return stratified_split(loans.select("id", "status"), seed=seed).select("id", "status", "split")


def class_weight_table(loans: DataFrame) -> DataFrame:
    """Class weights of the 'pos_ratio' and 'balanced' schemes per status."""
    counts = loans.agg(
        F.count(F.when(F.col("status") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("status") == 1, 1)).alias("n1"))
    n = F.col("n0") + F.col("n1")

    def nz(c):
        return F.when(F.col(c) > 0, F.col(c))

    def row(scheme, status, n_rows, weight):
        return F.struct(F.lit(scheme).alias("scheme"), F.lit(status).alias("status"),
                        F.col(n_rows).alias("rows"), weight.cast("double").alias("weight"))

    rows = F.array(
        row("pos_ratio", 0, "n0", F.when(F.col("n0") > 0, F.lit(1.0))),
        row("pos_ratio", 1, "n1", F.try_divide(F.col("n0").cast("double"), nz("n1"))),
        row("balanced", 0, "n0", F.try_divide(n.cast("double"), F.lit(2.0) * nz("n0"))),
        row("balanced", 1, "n1", F.try_divide(n.cast("double"), F.lit(2.0) * nz("n1"))),
    )
    return counts.select(F.inline(rows)).select(
        "scheme", F.col("status").cast("int"), F.col("rows").cast("bigint"),
        F.col("weight").cast("double"))


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, defaults, default rate and imbalance ratio per part of a split."""
    agg = split.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("status") == 1, 1)).cast("bigint").alias("defaults"))
    return agg.select(
        "split", "rows", "defaults", pct("defaults", "rows").alias("default_rate_pct"),
        F.try_divide((F.col("rows") - F.col("defaults")).cast("double"),
                     F.when(F.col("defaults") > 0, F.col("defaults")).cast("double"))
        .alias("imbalance_ratio"))
