"""Size-checked broadcast of lookup tables.

A lookup derived from the data (category codes, per-value statistics) is small
for real portfolios, but nothing in the schema bounds it.  It is broadcast only
after counting at most ``max_rows + 1`` of its rows; a larger one is left to a
regular shuffle join so a runaway lookup never lands whole on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts no more than max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
