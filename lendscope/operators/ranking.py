"""Exact portfolio-wide ranks, row numbers, tiles and running sums without a single partition.

A window with ORDER BY and no PARTITION BY moves every row into one task.  Here
the global order is cut into ranges instead:

1. Range boundaries come from ``approxQuantile`` on the ordering value.  They
   only balance the work; results are exact whatever boundaries are chosen.
2. A value that is itself a boundary gets a range of its own (odd range
   numbers); values between boundaries share the even range between them.
   A boundary value that repeats among the quantiles is a hot value holding a
   large share of rows, so its range is split again by quantiles of the
   tie-breaking column.
3. Rows are counted per range (a small table), running offsets are taken over
   that table, and the offsets are broadcast back.  A window partitioned by
   range then numbers rows inside each range, and the offset makes it global.

With ``partition_by`` the same happens independently per group (for example
per model), sharing the range boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _names(tag: str) -> dict:
    return {k: f"_ord{tag}_{k}" for k in ("key", "vb", "ib", "off", "vboff", "n", "le", "tb", "td")}


def _default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(parts, 4096))


def _bucket_index(df: DataFrame, src: str, out: str, bounds: Sequence[float]) -> DataFrame:
    """Add ``out`` = number of boundaries ≤ value (binary search, JVM-side)."""
    if not bounds:  # no values to take boundaries from: everything is one range
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    tmp = f"{out}_d"
    b = Bucketizer(splits=splits, inputCol=src, outputCol=tmp, handleInvalid="keep")
    return b.transform(df).withColumn(out, F.col(tmp).cast("int")).drop(tmp)


def range_quantiles(df: DataFrame, columns: Sequence[str],
                    buckets: int | None = None) -> dict[str, list[float]]:
    """Approximate quantiles of several columns in one pass, for sharing across rankings.

    Several rankings of the same rows (and their tie-breaking column) can
    reuse these, so the boundaries cost one scan instead of one per ranking.
    """
    buckets = buckets or _default_buckets(df)
    probs = [i / buckets for i in range(1, buckets)]
    cols = list(dict.fromkeys(columns))
    if not probs:
        return {c: [] for c in cols}
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    found = casted.approxQuantile(cols, probs, 1.0 / (4 * buckets))
    return dict(zip(cols, found))


def group_quantiles(df: DataFrame, column: str, group_by: Sequence[str]) -> dict[str, list[float]]:
    """Range boundaries that cut every one of a few groups evenly, however narrow its values are.

    The more groups, the fewer boundaries each gets: together they make as many ranges as
    one ordering of all rows has.
    """
    buckets = _default_buckets(df)
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    found = df.groupBy(*group_by).agg(F.percentile_approx(F.col(column).cast("double"), probs, 4 * buckets).alias("q")).collect()
    return {column: sorted({value for row in found for value in row["q"][len(found) // 2::len(found)]})}


def _with_ranges(df: DataFrame, value: str, descending: bool, tie: str | None,
                 buckets: int | None, shared: dict | None = None, tag: str = "") -> DataFrame:
    """Add the ordering key and (value range, tie range) columns for one ordering."""
    n = _names(tag)
    buckets = buckets or _default_buckets(df)
    keyed = df.withColumn(n["key"], (-F.col(value) if descending else F.col(value)).cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    if shared is not None and value in shared:
        raw = shared[value]
        quantiles = [-q for q in reversed(raw)] if descending else list(raw)
    else:
        quantiles = keyed.approxQuantile(n["key"], probs, 1.0 / (4 * buckets)) if probs else []
    share = Counter(quantiles)  # a value that repeats holds as many ranges' worth of rows
    bounds = sorted(share)

    keyed = _bucket_index(keyed, n["key"], n["le"], bounds)
    member, at = F.lit(False), F.greatest(F.col(n["le"]), F.lit(1))
    if bounds:
        found = F.element_at(F.array(*[F.lit(float(b)) for b in bounds]), at)
        member = (F.col(n["le"]) > 0) & (found == F.col(n["key"]))
    tie_range = F.lit(0)
    if tie is not None and len(bounds) < len(quantiles):
        if shared is not None and tie in shared:
            tie_q = shared[tie]
        else:
            tie_q = keyed.approxQuantile(tie, probs, 1.0 / (4 * buckets))
        tie_bounds = sorted(set(tie_q))
        keyed = keyed.withColumn(n["td"], F.col(tie).cast("double"))
        keyed = _bucket_index(keyed, n["td"], n["tb"], tie_bounds).drop(n["td"])
        parts = F.element_at(F.array(*[F.lit(share[b]) for b in bounds]), at)
        tie_range = F.when(member, F.floor(F.col(n["tb"]) * parts / (len(tie_bounds) + 1)).cast("int")).otherwise(0)
    keyed = keyed.withColumns({n["vb"]: F.col(n["le"]) * 2 - member.cast("int"), n["ib"]: tie_range})
    keyed = keyed.drop(n["le"], n["tb"])
    return keyed


def _offsets(keyed: DataFrame, partition_by: Sequence[str], tag: str = "") -> DataFrame:
    """Rows before each (group, range), the group size, and the offset of each value range.

    The table has one row per (group, range): bounded by the number of
    ranges, never by the number of facilities, so it is broadcast back.
    """
    n = _names(tag)
    counts = keyed.groupBy(*partition_by, n["vb"], n["ib"]).agg(F.count(F.lit(1)).alias("_ord_cnt"))
    w_prev = (Window.partitionBy(*partition_by).orderBy(n["vb"], n["ib"])
              .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*partition_by)
    counts = counts.select(
        *partition_by, n["vb"], n["ib"],
        F.coalesce(F.sum("_ord_cnt").over(w_prev), F.lit(0)).cast("bigint").alias(n["off"]),
        F.sum("_ord_cnt").over(w_all).cast("bigint").alias(n["n"]),
    )
    return counts.withColumn(
        n["vboff"], F.min(n["off"]).over(Window.partitionBy(*partition_by, n["vb"])))


def with_orderings(df: DataFrame, specs: Sequence[dict], shared: dict | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Add several global row numbers / ranks in one plan.

    Each spec has ``value``, ``out``, and optionally ``descending``, ``tie``
    (default 'id'), ``kind`` ('row_number' or 'rank'), ``partition_by`` and
    ``total``.  All range columns are derived in one projection of ``df`` and
    every offsets table aggregates that projection, so no ranking recomputes
    the windows of another.
    """
    if shared is None:
        cols = [sp["value"] for sp in specs] + [sp.get("tie", "id") for sp in specs
                                                  if sp.get("tie", "id")]
        shared = range_quantiles(df, cols, buckets)
    keyed = df
    for i, sp in enumerate(specs):
        keyed = _with_ranges(keyed, sp["value"], sp.get("descending", False), sp.get("tie", "id"),
                             buckets, shared, tag=str(i))
    x = keyed
    for i, sp in enumerate(specs):
        n = _names(str(i))
        part = list(sp.get("partition_by", ()))
        offsets = _offsets(keyed, part, tag=str(i))
        x = x.join(F.broadcast(offsets), on=[*part, n["vb"], n["ib"]], how="inner")
        tie = sp.get("tie", "id")
        if sp.get("kind", "row_number") == "row_number":
            w = Window.partitionBy(*part, n["vb"], n["ib"]).orderBy(F.col(n["key"]), F.col(tie))
            x = x.withColumn(sp["out"], (F.row_number().over(w) + F.col(n["off"])).cast("bigint"))
        else:
            w = Window.partitionBy(*part, n["vb"], n["ib"]).orderBy(F.col(n["key"]))
            single = (F.col(n["vb"]) % 2) == 1
            x = x.withColumn(sp["out"], F.when(single, F.col(n["vboff"]) + 1)
                             .otherwise(F.rank().over(w) + F.col(n["off"])).cast("bigint"))
        if sp.get("total"):
            x = x.withColumn(sp["total"], F.col(n["n"]))
    drop = [c for i in range(len(specs)) for c in _names(str(i)).values()]
    return x.drop(*drop)


def with_row_number(df: DataFrame, value: str, *, descending: bool = False, tie: str = "id",
                    partition_by: Sequence[str] = (), out: str = "row_number",
                    total: str | None = None, buckets: int | None = None,
                    shared: dict | None = None) -> DataFrame:
    """Add a 1-based row number in (value, tie) order, per ``partition_by`` group.

    Rows with a null ``value`` must be removed first.
    """
    spec = dict(value=value, descending=descending, tie=tie, partition_by=partition_by,
                out=out, total=total, kind="row_number")
    return with_orderings(df, [spec], shared, buckets)


def with_rank(df: DataFrame, value: str, *, descending: bool = False, tie: str | None = "id",
              partition_by: Sequence[str] = (), out: str = "rank",
              total: str | None = None, buckets: int | None = None,
              shared: dict | None = None) -> DataFrame:
    """Add RANK() semantics: 1 + rows strictly before in value order; ties share."""
    spec = dict(value=value, descending=descending, tie=tie, partition_by=partition_by,
                out=out, total=total, kind="rank")
    return with_orderings(df, [spec], shared, buckets)


def ntile_from_row_number(r, n, k: int):
    """NTILE(k) from a 1-based row number r among n rows (earlier tiles one larger)."""
    r = F.col(r) if isinstance(r, str) else r
    n = F.col(n) if isinstance(n, str) else n
    q = F.floor(n / k).cast("bigint")
    m = (n - q * k).cast("bigint")
    big = m * (q + 1)
    first = F.floor((r - 1) / (q + 1)) + 1
    second = m + F.floor((r - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(r <= big, first).otherwise(second).cast("int")


def with_running_sums(df: DataFrame, value: str, sums: Sequence[str], *, descending: bool = False,
                      tie: str | None = None, partition_by: Sequence[str] = (),
                      suffix: str = "_cum", buckets: int | None = None, shared: dict | None = None,
                      totals: str | None = None) -> DataFrame:
    """Inclusive running sums of ``sums`` in value order, per group.

    ``shared`` has range boundaries that are known already, as from ``group_quantiles``.
    With ``totals``, columns with that suffix hold the sums over the whole group.
    Rows tied on (value, tie) must not occur (aggregate them first): running
    sums are taken row by row.
    """
    partition_by = list(partition_by)
    n = _names("s")
    keyed = _with_ranges(df, value, descending, tie, buckets, shared, tag="s")
    ranges = keyed.groupBy(*partition_by, n["vb"], n["ib"]).agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sums])
    w_all = Window.partitionBy(*partition_by)
    w_prev = w_all.orderBy(n["vb"], n["ib"]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *partition_by, n["vb"], n["ib"],
        *[F.coalesce(F.sum(f"_bt_{c}").over(w_prev), F.lit(0)).alias(f"_bo_{c}") for c in sums],
        *[F.sum(f"_bt_{c}").over(w_all).alias(f"{c}{totals}") for c in sums if totals])
    # One row per (group, range): bounded by the number of ranges.
    x = keyed.join(F.broadcast(ranges), on=[*partition_by, n["vb"], n["ib"]], how="inner")
    order = [F.col(n["key"])] + ([F.col(tie)] if tie else [])
    w = (Window.partitionBy(*partition_by, n["vb"], n["ib"]).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sums:
        x = x.withColumn(f"{c}{suffix}", F.sum(c).over(w) + F.col(f"_bo_{c}"))
    return x.drop(*[f"_bo_{c}" for c in sums], n["key"], n["vb"], n["ib"])
