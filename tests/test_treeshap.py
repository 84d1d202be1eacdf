"""Attributions against Shapley's formula over all coalitions."""

from itertools import combinations
from math import comb

import numpy as np
import pytest

from lendscope.operators.treeshap import Tree, ensemble_shap, leaf_tables


def _expected(tree: Tree, row: np.ndarray, known: set[int], node: int = 0) -> float:
    if tree.left[node] < 0:
        return tree.value[node]
    sides = (tree.left[node], tree.right[node])
    if (f := tree.feature[node]) in known:
        return _expected(tree, row, known, sides[int(row[f] > tree.threshold[node])])
    return sum(tree.cover[s] / tree.cover[node] * _expected(tree, row, known, s) for s in sides)


def test_attributions_equal_the_sum_over_coalitions():
    # Feature 0 is asked twice on one path.
    tree = Tree(*map(np.array, ([1, 3, -1, 5, -1, -1, -1], [2, 4, -1, 6, -1, -1, -1], [0, 1, 0, 0, 0, 0, 0],
                                [0.5, 0.3, 0, 0.2, 0, 0, 0], [0, 0, 4.0, 0, -1.0, 2.5, 7.0], [10.0, 6, 4, 5, 1, 2, 3])), weight=0.3)
    rows = np.random.default_rng(1).random((40, 3))
    got, base = ensemble_shap([tree], rows, 2.0)
    for row, values in zip(rows, got):
        for f in range(3):
            others = [o for o in range(3) if o != f]
            want = sum((_expected(tree, row, {*c, f}) - _expected(tree, row, set(c))) / comb(2, n) / 3
                       for n in range(3) for c in combinations(others, n))
            assert values[f] == pytest.approx(0.6 * want, abs=1e-12)
    assert base == pytest.approx(0.6 * _expected(tree, rows[0], set()))


def test_a_leaf_is_worked_out_once_for_all_rows():
    stump = Tree(*map(np.array, ([1, -1, -1], [2, -1, -1], [0, 0, 0], [0.5, 0, 0], [0, 1.0, 2.0], [4.0, 1, 3])))
    tables = leaf_tables([stump])
    assert [leaf.values.shape for leaf in tables[0]] == [(1, 2), (1, 2)]
    few, many = (ensemble_shap([stump], np.linspace(0, 1, n)[:, None], tables=tables)[0] for n in (2, 10_001))
    assert few[0] == many[0] and few[-1] == many[-1]
