"""The counting and the regression behind the points scorecard."""

from itertools import product

import pytest

from lendscope.plans import scorecard


def test_combinations_are_counted_in_many_tasks_and_end_in_one_partition(spark):
    rows = [(n % 2, n % 3, n % 5, n % 4, n % 7) for n in range(1000)]
    found = scorecard.band_combinations(spark.createDataFrame(rows, ["status", *scorecard.VARIABLES]))
    assert "Coalesce" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.rdd.getNumPartitions() == 1
    assert {tuple(r)[:-1]: r["n"] for r in found.collect()} == {row: rows.count(row) for row in rows}


def test_a_book_of_any_size_gives_the_same_coefficients(spark):
    woe = {(v, band): value for v in scorecard.VARIABLES for band, value in enumerate((-0.4, 0.1, 0.3))}
    counts = [(status, *bands, 2 + (7 * sum(bands) + 3 * bands[0] + 5 * status * bands[1]) % 11)
              for status in (0, 1) for bands in product(range(3), repeat=4)]

    def fitted(times: int) -> dict[str, float]:
        cells = [(*row[:-1], row[-1] * times) for row in counts]
        return scorecard._coefficients(spark.createDataFrame(cells, ["status", *scorecard.VARIABLES, "n"]), woe)

    assert fitted(10_000) == pytest.approx(fitted(1), abs=1e-6)
