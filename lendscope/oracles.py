"""Reference SQL for the queries whose result SQL can state exactly.

Each ``.sql`` file beside a query's code computes that query's result over
the tables registered as views under their own names (``loan_book``,
``pd_scores`` …).  The test-suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text for query ``name``, or None when it has none."""
    for pkg in ("lendscope.plans",):
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def available() -> list[str]:
    files = resources.files("lendscope.plans").iterdir()
    return sorted(p.name[:-4] for p in files if p.name.endswith(".sql"))
