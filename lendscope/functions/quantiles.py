"""Exact and approximate quantiles as one-row DataFrames.

Exact quantiles use linear interpolation between order statistics (position
p × (n − 1), as numpy's default).  Spark's built-in ``percentile`` merges every
distinct value of a column into one task.  Here a first pass brackets each quantile
with KLL sketches, and a second counts the values below the bracket and sorts only
those inside it, a small share of the rows.  Sketches are merged in two stages, so no
task gets those of all input partitions.  The result is a one-row DataFrame, so a
caller cross-joins it (broadcast) and the whole report stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches of this size err by less than 0.07% of the rows in 99 of 100 cases.  Brackets reach
# five times as far, where the chance of a miss is beyond one in a billion.
SKETCH_SIZE = 8192
REACH = 0.0035
MERGED_AT_ONCE = 1024  # sketches of input partitions that one task of the first stage merges


def exact_quantiles(df: DataFrame, column: str, probs: Mapping[str, float],
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles of ``column``: one row (per group) with a column per name.

    Null values are ignored; a group with no values gives no row.  Groups must be
    few (columns, bands): their brackets are broadcast.
    """
    group_by = list(group_by)
    vals = df.select(*group_by, F.col(column).cast("double").alias("_qv")).where(F.col("_qv").isNotNull())
    edges = [F.lit(float(min(max(p + reach, 0), 1))) for p in probs.values() for reach in (-REACH, REACH)]
    some = vals.groupBy(*group_by, F.floor(F.spark_partition_id() / MERGED_AT_ONCE).alias("_qp")).agg(
        F.count(F.lit(1)).alias("_qn"), F.kll_sketch_agg_double("_qv", SKETCH_SIZE).alias("_qs"))
    brackets = some.groupBy(*group_by).agg(F.sum("_qn").alias("_qn"), F.kll_merge_agg_double("_qs", SKETCH_SIZE).alias("_qs"))
    brackets = brackets.where("_qn > 0").select(
        *group_by, "_qn", F.kll_sketch_get_quantile_double("_qs", F.array(*edges)).alias("_qe"))
    x = vals.join(F.broadcast(brackets), group_by) if group_by else vals.crossJoin(F.broadcast(brackets))
    sides = F.array(*[
        F.struct(F.lit(i).alias("_qi"), F.when(F.col("_qv") < F.col("_qe")[2 * i], -1)
                 .when(F.col("_qv") > F.col("_qe")[2 * i + 1], 1).otherwise(0).alias("_qs"))
        for i in range(len(probs))])
    # Values beside a bracket fold into one row, which stands for the nearest of them.
    cum = (x.select(*group_by, "_qn", "_qv", F.inline(sides))
           .groupBy(*group_by, "_qn", "_qi", "_qs", F.when(F.col("_qs") == 0, F.col("_qv")).alias("_qk"))
           .agg(F.count(F.lit(1)).alias("_qc"), F.min("_qv").alias("_qmin"), F.max("_qv").alias("_qmax"))
           .withColumn("_qv", F.when(F.col("_qs") < 0, F.col("_qmax")).otherwise(F.col("_qmin"))))
    running = Window.partitionBy(*group_by, "_qi").orderBy("_qv").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    x = cum.withColumn("_qc_cum", F.sum("_qc").over(running))
    aggs = []
    for i, (name, p) in enumerate(probs.items()):
        own = F.col("_qi") == i
        pos = (F.col("_qn") - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        before = F.col("_qc_cum") - F.col("_qc")
        at_lo = own & (before <= lo) & (lo < F.col("_qc_cum"))
        at_hi = own & (before <= hi) & (hi < F.col("_qc_cum"))
        aggs += [F.max(F.when(at_lo, F.col("_qv"))).alias(f"{name}__lo"),
                 F.max(F.when(at_hi, F.col("_qv"))).alias(f"{name}__hi"),
                 F.max(pos - lo).alias(f"{name}__f")]
    row = x.groupBy(*group_by).agg(*aggs)
    out = list(group_by)
    for name in probs:
        lo, hi, f = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__f")
        out.append(F.when(f == 0, lo).otherwise((1 - f) * lo + f * hi).alias(name))
    # Without groups, an empty input still yields one row of nulls.
    return row.select(*out)


def approximate_quantiles(df: DataFrame, column: str, probs: Mapping[str, float],
                          accuracy: int = 10000) -> DataFrame:
    """One-row DataFrame of ``percentile_approx`` values (rank error ≈ 1/accuracy)."""
    names = list(probs)
    arr = F.percentile_approx(F.col(column).cast("double"),
                              F.array(*[F.lit(float(probs[n])) for n in names]), accuracy)
    row = df.where(F.col(column).isNotNull()).agg(arr.alias("_qa"))
    return row.select(*[F.col("_qa")[i].alias(n) for i, n in enumerate(names)])
