"""Column helpers for arithmetic that must not raise and must round alike everywhere.

Spark runs with ANSI mode on, where ``/`` by zero and bad casts raise.  Reports
divide with ``try_divide`` (null on a zero divisor) and round through a
decimal so that half-way cases round away from zero on the decimal value a
reader sees, the same way in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals; result is DOUBLE."""
    return F.round(col(c).cast("decimal(30,9)"), digits).cast("double")


def div(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE, null when den is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 × num / den, computed as (100 × num) / den; null on a zero divisor."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as BIGINT (0 on no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def rate_pct(status: Column | str = "status") -> Column:
    """100 × defaults / rows over a group, unrounded."""
    return pct(F.sum(col(status)), F.count(F.lit(1)))


def flag(cond: Column) -> Column:
    """1 when cond is true, else 0 (null input gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
