"""Banding expressions: fixed edges, labelled tiers and quantile edges.

All bands are plain ``CASE WHEN`` chains evaluated inside whole-stage code
generation.  ``Bucketizer`` is not used for reports because it is
left-closed, while most credit bands here are right-closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col


def right_closed_band(c: Column | str, edges: Sequence[float]) -> Column:
    """Band number 1..k for (edges[i-1], edges[i]]; null outside or for null input."""
    x = col(c)
    expr = None
    for i in range(1, len(edges)):
        lo, hi = edges[i - 1], edges[i]
        cond = x > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def upper_bound_tier(c: Column | str, tiers: Sequence[tuple]) -> Column:
    """Tier number for ``value <= bound`` tiers tried in order; the last bound may be None."""
    x = col(c)
    expr = None
    for i, (bound, _label) in enumerate(tiers, start=1):
        cond = F.lit(True) if bound is None else (x <= F.lit(bound))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(x.isNull(), F.lit(None)).otherwise(expr).cast("int")


def lower_bound_grade(c: Column | str, grades: Sequence[tuple]) -> Column:
    """Grade number for ``value >= bound`` grades tried in order; the last may be None."""
    x = col(c)
    expr = None
    for i, (bound, _label) in enumerate(grades, start=1):
        cond = F.lit(True) if bound is None else (x >= F.lit(bound))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(x.isNull(), F.lit(None)).otherwise(expr).cast("int")


def label_of(number: Column | str, labels: Sequence[str]) -> Column:
    """The label at a 1-based band number (null for a null number)."""
    arr = F.array(*[F.lit(s) for s in labels])
    n = col(number)
    return F.when(n.isNull(), F.lit(None)).otherwise(F.element_at(arr, n))


def edges_band(c: Column | str, edges: Sequence[Column]) -> Column:
    """Quantile band: 1 for [e0, e1], then k for (e[k-1], e[k]]; null outside."""
    x = col(c)
    expr = F.when((x >= edges[0]) & (x <= edges[1]), F.lit(1))
    for k in range(2, len(edges)):
        expr = expr.when((x > edges[k - 1]) & (x <= edges[k]), F.lit(k))
    return expr.cast("int")
