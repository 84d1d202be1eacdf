"""Path-dependent tree Shapley values for gradient-boosted tree ensembles.

The values are those of Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018).  What a leaf adds to them depends only on which
features of its path a row agrees with, at most 2^depth cases.  These are worked out once for
each leaf; explaining a row takes a look-up per leaf.  Spark runs it with ``mapInPandas`` over
the rows to explain; the tables (bounded by the model size) are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np


@dataclass
class Tree:
    """One regression tree in array form (children −1 at leaves)."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float = 1.0

    def expected_value(self) -> float:
        leaves = self.left < 0
        total = self.cover[leaves].sum()
        return float((self.value[leaves] * self.cover[leaves]).sum() / total) if total else float(self.value[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(64):
            internal = self.left[node] >= 0
            if not internal.any():
                break
            f = np.where(internal, self.feature[node], 0)
            go_left = x[np.arange(x.shape[0]), f] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(internal, nxt, node)
        return self.value[node]


def margins(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """The ensemble's score of each row: the sum of weight x tree(x)."""
    total = np.zeros(len(x))
    for tree in trees:
        total += tree.weight * tree.predict(x)
    return total


@dataclass
class LeafTable:
    """What a leaf adds to the values of the features on its path.

    Row n of *values* is for rows that agree with the path in the features whose bits n has.
    """
    nodes: list[list[tuple[int, bool]]]  # for each feature, its nodes on the path and whether the path goes left there
    features: list[int]
    values: np.ndarray


def _paths(tree: Tree) -> Iterator[tuple[int, dict[int, list[tuple[int, bool]]], dict[int, float]]]:
    """Each leaf with the nodes on its path and the share of rows that follow it, by feature."""
    waiting = [(0, {}, {})]
    while waiting:
        node, nodes, shares = waiting.pop()
        if tree.left[node] < 0:
            yield node, nodes, shares
            continue
        f = int(tree.feature[node])
        for child, left in ((int(tree.left[node]), True), (int(tree.right[node]), False)):
            waiting.append((child, nodes | {f: [*nodes.get(f, []), (node, left)]},
                            shares | {f: shares.get(f, 1.0) * tree.cover[child] / tree.cover[node]}))


def _leaf_values(shares: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Shapley values for leaves with k features each: leaves x 2^k x k.

    A leaf's game pays its value times, for every feature outside the coalition, the share of
    rows that follow the path there, and for every one inside, whether the row does.
    """
    k = shares.shape[1]
    agrees = (np.arange(2 ** k)[:, None] >> np.arange(k) & 1).astype(float)
    found = np.empty((len(leaf), 2 ** k, k))
    for i in range(k):
        # by_size[s]: the sum over coalitions of s other features
        by_size = np.zeros((k, len(leaf), 2 ** k))
        by_size[0] = 1
        for j in range(k):
            if j != i:
                outside = by_size * shares[:, j, None]
                outside[1:] += by_size[:-1] * agrees[:, j]
                by_size = outside
        weights = [factorial(s) * factorial(k - s - 1) / factorial(k) for s in range(k)]
        found[..., i] = np.tensordot(weights, by_size, 1) * (agrees[:, i] - shares[:, i, None]) * leaf[:, None]
    return found


def leaf_tables(trees: list[Tree], output_scale: float = 1.0) -> list[list[LeafTable]]:
    """For each tree, the tables of its leaves, scaled by the tree's weight."""
    by_size: dict[int, list] = {}
    for n, tree in enumerate(trees):
        for leaf, nodes, shares in _paths(tree):
            if nodes:
                by_size.setdefault(len(nodes), []).append(
                    (n, nodes, list(shares.values()), tree.value[leaf] * tree.weight * output_scale))
    tables: list[list[LeafTable]] = [[] for _ in trees]
    for leaves in by_size.values():
        values = _leaf_values(np.array([shares for _, _, shares, _ in leaves]), np.array([v for *_, v in leaves]))
        for (n, nodes, _, _), table in zip(leaves, values):
            tables[n].append(LeafTable(list(nodes.values()), list(nodes), np.ascontiguousarray(table.T)))
    return tables


def ensemble_shap(trees: list[Tree], x: np.ndarray, output_scale: float = 1.0, tables: list[list[LeafTable]] | None = None):
    """(phi n × m, base value) for an additive tree ensemble Σ weight × tree(x), scaled.

    *tables* are the trees' leaf_tables, for callers that explain many batches.
    """
    columns, phi = np.ascontiguousarray(x.T), np.zeros((x.shape[1], x.shape[0]))
    for tree, leaves in zip(trees, tables or leaf_tables(trees, output_scale)):
        goes_left = {n: columns[tree.feature[n]] <= tree.threshold[n] for n in np.flatnonzero(tree.left >= 0).tolist()}
        for leaf in leaves:
            agrees = np.zeros(len(x), np.uint64)
            for bit, nodes in enumerate(leaf.nodes):
                follows = np.logical_and.reduce([goes_left[n] == left for n, left in nodes])
                agrees |= follows.astype(np.uint64) << np.uint64(bit)
            agrees = agrees.astype(np.intp)
            for f, values in zip(leaf.features, leaf.values):
                phi[f] += values[agrees]
    return phi.T, sum(t.weight * output_scale * t.expected_value() for t in trees)
