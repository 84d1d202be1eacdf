"""Gradient-boosted trees, grown by Spark tasks over blocks of rows.

A boosted fit is a long chain of steps (400 trees of 5 levels).  In each step one job sums
up, for every node and feature, the residuals of the rows per range of values; the best splits
follow from the sums.  Several fits on parts of the same rows take each step together.  Few
rows need no exchange between the steps, so there each fit is one task that takes all its steps.

The method is the one of MLlib's GBTClassifier: log loss on labels -1 and 1, regression trees
on its gradient, a first tree that counts in full and later ones that count by the learning
rate.  Three things keep a step short:

* Features with few ranges share one code, which stands for a range of each of them; sums by
  code give the sums by range of every feature in it.
* Of two sibling nodes only the lighter one is summed up; the other has the rest of their parent.
* Every task adds up its blocks, so no more sums travel than there are tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .treeshap import Tree, margins

CHECKPOINT_TREES = 25  # trees after which the rows' scores are written to the checkpoint folder
MAX_CODES = 2048  # of features that share a code
FEW_TASKS = 32  # whose sums the driver adds up without a step between
_TINY = 1e-12


@dataclass(frozen=True)
class BoostedFit:
    """One fit: which part it leaves out, the weights of status 0 and 1, and its settings."""
    left_out: int
    weights: tuple[float, float]
    bins: int
    row_sample: float = 1.0
    feature_sample: float = 1.0


class Ranges(NamedTuple):
    """The value ranges of all features, numbered one after the other, and their codes."""
    edges: list[np.ndarray]  # for each feature, the values at which a range ends
    first: np.ndarray        # for each feature, the number of its first range
    feature: np.ndarray      # for each range, its feature
    last: np.ndarray         # for each range, whether it is its feature's last
    groups: list[list[int]]  # features that share a code
    group: np.ndarray        # for each feature, its group
    decode: list[np.ndarray]  # for each feature, its range (from 0) by code

    def sizes(self, group: int) -> list[int]:
        return [len(self.edges[f]) + 1 for f in self.groups[group]]

    def encode(self, values: list[np.ndarray]) -> np.ndarray:
        """The codes of rows, groups x rows."""
        codes = np.zeros((len(self.groups), len(values[0])), np.uint16)
        for code, group in zip(codes, self.groups):
            for f in group:
                code *= len(self.edges[f]) + 1
                code += np.searchsorted(self.edges[f], values[f]).astype(np.uint16)
        return codes

    def by_range(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums by range from those by code, which are 2 x nodes x codes for each group."""
        found = np.zeros((*sums[0].shape[:2], len(self.feature)))
        for n, (group, by_code) in enumerate(zip(self.groups, sums)):
            cube = by_code.reshape(*by_code.shape[:2], *self.sizes(n))
            for axis, f in enumerate(group, 2):
                others = tuple(a for a in range(2, cube.ndim) if a != axis)
                found[..., self.first[f]:self.first[f] + cube.shape[axis]] = cube.sum(others)
        return found


class Grown(NamedTuple):
    """A tree whose node n has children 2n + 1 and 2n + 2; split is the last range that goes left, -1 in a leaf."""
    split: np.ndarray
    value: np.ndarray
    cover: np.ndarray  # the weight of the rows in a node

    def lighter(self, level: int) -> list[int]:
        """The root, or on a later level the lighter child of each node that was split."""
        if level == 0:
            return [0]
        above = range(2 ** (level - 1) - 1, 2 ** level - 1)
        return [2 * n + (1 if self.cover[2 * n + 1] <= self.cover[2 * n + 2] else 2) for n in above if self.split[n] >= 0]


class Block(NamedTuple):
    """Some rows, and their scores so far from some of the fits."""
    number: int
    fits: range
    part: np.ndarray
    status: np.ndarray
    codes: dict[int, np.ndarray]  # by number of bins
    margin: np.ndarray  # fits x rows


def few_values(df: DataFrame, features: Sequence[str], most: int) -> list[np.ndarray | None]:
    """For each feature its different values, ascending, or None if there are more than *most*."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros(0)] * len(features)
        for batch in batches:
            found = [x if len(x) > most else np.union1d(x, batch[f].to_numpy(float))[:most + 1] for f, x in zip(features, found)]
        yield pd.DataFrame({"feature": range(len(found)), "found": found})

    parts = df.select(*features).mapInPandas(find, "feature int, found array<double>")
    values = F.sort_array(F.array_distinct(F.flatten(F.collect_list("found"))))
    merged = {r["feature"]: np.array(r["found"], float) for r in parts.groupBy("feature").agg(
        F.slice(values, 1, most + 1).alias("found")).collect()}
    return [x if len(x) <= most else None for x in (merged.get(n, np.zeros(0)) for n in range(len(features)))]


def value_ranges(df: DataFrame, features: Sequence[str], bins: int) -> Ranges:
    """At most *bins* ranges for each feature: one for each value, or about as many rows in each.

    A value that would fill a range has one of its own.
    """
    edges = [x if x is None else x[:-1] for x in few_values(df, features, bins)]
    many = [n for n, x in enumerate(edges) if x is None]
    found = df.approxQuantile([features[n] for n in many], [i / bins for i in range(1, bins)], 1 / (4 * bins)) if many else []
    for n, quantiles in zip(many, found):
        values, times = np.unique(np.array(quantiles, float), return_counts=True)
        edges[n] = np.unique(np.r_[values, np.nextafter(values[times > 1], -np.inf)])
    return number_ranges(edges)


def number_ranges(edges: list[np.ndarray]) -> Ranges:
    sizes = np.array([len(e) + 1 for e in edges])
    first = np.cumsum(sizes) - sizes
    feature = np.repeat(np.arange(len(edges)), sizes)
    groups: list[list[int]] = []
    for f in np.argsort(-sizes, kind="stable").tolist():
        room = (g for g in groups if prod(int(sizes[o]) for o in g) * sizes[f] <= MAX_CODES)
        if group := next(room, None):
            group.append(f)
        else:
            groups.append([f])
    place, decode = np.zeros(len(edges), int), [np.zeros(0)] * len(edges)
    for n, group in enumerate(groups):
        for f, ranges in zip(group, np.indices([sizes[f] for f in group])):
            place[f], decode[f] = n, ranges.ravel()
    return Ranges(edges, first, feature, np.r_[feature[1:] != feature[:-1], True], groups, place, decode)


def _to_blocks(features: Sequence[str], ranges: dict[int, Ranges]):
    """One row for each partition."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            values = [batch[f].to_numpy(float) for f in features]
            found.append([batch["part"].to_numpy(np.int32), batch["status"].to_numpy(np.int8),
                          *[r.encode(values) for r in ranges.values()]])
        if found:
            part, status, *codes = [np.concatenate(x, axis=-1).tobytes() for x in zip(*found)]
            yield pd.DataFrame({"part": [part], "status": [status], "codes": [codes]})
    return pack


def _best_splits(sums: np.ndarray, ranges: Ranges, features: np.ndarray) -> np.ndarray:
    """For each node: the split of greatest gain (-1: none), then mean and weight to the left, to the right and overall.

    *features* tells of each feature whether it may be used.
    """
    weight, total = sums
    start = ranges.first[ranges.feature]

    def to_the_left(x: np.ndarray) -> np.ndarray:
        so_far = np.cumsum(x, 1)
        return so_far - np.where(start > 0, so_far[:, start - 1], 0)

    left, left_sum = to_the_left(weight), to_the_left(total)
    all_, all_sum = left[:, -1:], left_sum[:, -1:]
    right, right_sum = all_ - left, all_sum - left_sum
    least = all_ * 1e-9 + _TINY  # what rounding may leave where there are no rows
    usable = (features[ranges.feature] & ~ranges.last) & (left > least) & (right > least)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(usable, left_sum ** 2 / left + right_sum ** 2 / right - all_sum ** 2 / all_, -1)
        best = np.argmax(gain, 1)[:, None]
        sides = [np.take_along_axis(x, best, 1) for s, w in ((left_sum, left), (right_sum, right)) for x in (s / w, w)]
        overall = all_sum / all_
    better = np.take_along_axis(gain, best, 1) > _TINY * np.maximum(1, all_)
    return np.hstack([np.where(better, best, -1), *sides, overall, all_])


@dataclass(frozen=True)
class Growth:
    """The steps of growing trees; everything a task needs beside its blocks."""
    fits: Sequence[BoostedFit]
    ranges: dict[int, Ranges]
    depth: int
    learning_rate: float
    seed: int

    def _descend(self, n: int, codes: np.ndarray, rows: np.ndarray, grown: Grown, levels: int) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves above a level and the nodes on it, each with its rows."""
        ranges, waiting = self.ranges[self.fits[n].bins], [(0, rows)]
        while waiting:
            node, rows = waiting.pop()
            split = grown.split[node]
            if split < 0 or node >= 2 ** levels - 1:
                yield node, rows
                continue
            f = ranges.feature[split]
            right = (ranges.decode[f] > split - ranges.first[f])[codes[ranges.group[f]][rows]]
            waiting += [(2 * node + 1, rows[~right]), (2 * node + 2, rows[right])]

    def sums(self, blocks: Iterable[Block], tree: int, level: int, grown: dict[int, Grown]) -> dict[int, np.ndarray]:
        """For each fit, weights and residuals of the rows by value range, in the lighter nodes of this level."""
        found: dict[int, list[np.ndarray]] = {}
        for block in blocks:
            for n, margin in zip(block.fits, block.margin):
                fit, codes = self.fits[n], block.codes[self.fits[n].bins]
                ranges, place = self.ranges[fit.bins], {node: i for i, node in enumerate(grown[n].lighter(level))}
                if n not in found:
                    found[n] = [np.zeros((2, len(place), prod(ranges.sizes(g)))) for g in range(len(ranges.groups))]
                used = block.part != fit.left_out
                if fit.row_sample < 1:
                    used &= np.random.default_rng([self.seed, tree, block.number]).random(len(used)) < fit.row_sample
                label = 2.0 * block.status - 1
                weight = np.array(fit.weights)[block.status]
                pull = weight * (label if tree == 0 else 4 * label / (1 + np.exp(2 * label * margin)))
                for node, rows in self._descend(n, codes, np.flatnonzero(used), grown[n], level):
                    if node not in place:
                        continue
                    w, p = weight[rows], pull[rows]
                    for code, by_code in zip(codes, found[n]):
                        at = code[rows].astype(np.intp)
                        by_code[0, place[node]] += np.bincount(at, w, by_code.shape[2])
                        by_code[1, place[node]] += np.bincount(at, p, by_code.shape[2])
        return {n: self.ranges[self.fits[n].bins].by_range(by_code) for n, by_code in found.items()}

    def grow(self, tree: int, fits: Iterable[int], level_sums: Callable[[int, dict[int, Grown]], dict[int, np.ndarray]]) -> dict[int, Grown]:
        """One tree for each fit; level_sums(level, trees so far) gives the sums of a level's lighter nodes."""
        size = 2 ** (self.depth + 1)
        grown = {n: Grown(np.full(size, -1), np.zeros(size), np.zeros(size)) for n in fits}
        above: dict[int, dict[int, np.ndarray]] = {n: {} for n in grown}
        for level in range(self.depth):
            if not any(t.lighter(level) for t in grown.values()):
                break
            for n, found in level_sums(level, grown).items():
                ranges, share, (split, value, cover) = self.ranges[self.fits[n].bins], self.fits[n].feature_sample, grown[n]
                here = dict(zip(grown[n].lighter(level), found.swapaxes(0, 1)))
                if not here:
                    continue
                if level:
                    for node, sums in list(here.items()):
                        rest = above[n][(node - 1) // 2] - sums
                        rest[:, rest[0] <= 1e-9 * cover[(node - 1) // 2]] = 0  # ranges without rows
                        here[node + 1 if node % 2 else node - 1] = rest
                above[n] = here
                drawn = np.random.default_rng([self.seed, tree]).permutation(len(ranges.edges))
                nodes = np.array(list(here))
                best = _best_splits(np.stack(list(here.values()), 1), ranges, drawn < np.ceil(share * len(drawn)))
                if level == 0:
                    value[0], cover[0] = best[0, 5:]
                nodes, best = nodes[best[:, 0] >= 0], best[best[:, 0] >= 0]
                split[nodes] = best[:, 0]
                for side in (1, 2):
                    value[2 * nodes + side], cover[2 * nodes + side] = best[:, 2 * side - 1], best[:, 2 * side]
        return grown

    def add(self, block: Block, tree: int, grown: dict[int, Grown]) -> Block:
        """The block with the new trees counted in its rows' scores."""
        margin = block.margin.copy()
        for mine, n in zip(margin, block.fits):
            for node, rows in self._descend(n, block.codes[self.fits[n].bins], np.arange(len(mine)), grown[n], self.depth):
                mine[rows] += (self.learning_rate if tree else 1.0) * grown[n].value[node]
        return block._replace(margin=margin)

    def finish(self, n: int, tree: int, grown: Grown) -> Tree:
        """The tree with thresholds for feature values in place of ranges."""
        ranges, inner, nodes = self.ranges[self.fits[n].bins], grown.split >= 0, np.arange(len(grown.split))
        split = np.where(inner, grown.split, 0)
        feature = ranges.feature[split]
        threshold = np.array([ranges.edges[f][s - ranges.first[f]] if i else 0.0 for f, s, i in zip(feature, split, inner)])
        return Tree(np.where(inner, 2 * nodes + 1, -1), np.where(inner, 2 * nodes + 2, -1), np.where(inner, feature, 0),
                    threshold, grown.value, grown.cover, self.learning_rate if tree else 1.0)


def _grow_in_one_task(growth: Growth, trees: int, block: Block) -> list[dict[int, Grown]]:
    found = []
    for tree in range(trees):
        found.append(growth.grow(tree, block.fits, lambda level, grown: growth.sums([block], tree, level, grown)))
        block = growth.add(block, tree, found[-1])
    return found


def _add_sums(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {n: a[n] + b[n] if n in a and n in b else a.get(n, b.get(n)) for n in sorted({*a, *b})}


def _grow_together(growth: Growth, shared: Broadcast, trees: int, blocks: RDD) -> list[dict[int, Grown]]:
    """One job for each level of all fits' next trees."""
    before, found = None, []
    steps = 1 if blocks.getNumPartitions() <= FEW_TASKS else 2
    for tree in range(trees):
        def level_sums(level: int, grown: dict[int, Grown], tree=tree, blocks=blocks) -> dict[int, np.ndarray]:
            sums = blocks.mapPartitions(lambda mine: [shared.value.sums(mine, tree, level, grown)])
            if steps == 1:
                total: dict[int, np.ndarray] = {}
                for part in sums.collect():  # in the order of the partitions, so that equal rows give equal trees
                    total = _add_sums(total, part)
                return total
            return sums.treeReduce(_add_sums, steps)

        found.append(growth.grow(tree, range(len(growth.fits)), level_sums))
        if before is not None:  # its successor is stored by now
            before.unpersist()
        before, blocks = blocks, blocks.map(lambda block, tree=tree, grown=found[-1]: shared.value.add(block, tree, grown))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if tree % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
            blocks.checkpoint()
    before.unpersist()
    blocks.unpersist()
    return found


def grow_trees(df: DataFrame, features: Sequence[str], fits: Sequence[BoostedFit], trees: int = 400, depth: int = 5,
               learning_rate: float = 0.05, seed: int = 42, rows_per_task: int = 100_000) -> list[list[Tree]]:
    """The trees of each fit.

    *df* has status (0 or 1), part and the numeric *features*, without nulls.  Row samples follow
    its partitions and the order of the rows in them.  Up to *rows_per_task* rows for each fit, a
    fit is a single task.
    """
    sc = df.sparkSession.sparkContext
    rows = df.select(F.col("part").cast("int"), F.col("status").cast("int"), *features)
    ranges = {bins: value_ranges(rows, features, bins) for bins in sorted({fit.bins for fit in fits})}
    growth = Growth(fits, ranges, depth, learning_rate, seed)
    shared = sc.broadcast(growth)  # bins x features numbers
    few = rows.count() <= rows_per_task * len(fits)
    packed = (rows.coalesce(1) if few else rows).mapInPandas(
        _to_blocks(features, ranges), "part binary, status binary, codes array<binary>").rdd.zipWithUniqueId()

    def unpack(row: tuple, served: range) -> Block:
        values, number = row
        part = np.frombuffer(values.part, np.int32)
        codes = {bins: np.frombuffer(data, np.uint16).reshape(-1, len(part)) for bins, data in zip(ranges, values.codes)}
        return Block(number, served, part, np.frombuffer(values.status, np.int8), codes, np.zeros((len(served), len(part))))

    if few:
        alone = packed.flatMap(lambda row: [(n, row) for n in range(len(fits))]).partitionBy(len(fits), int)
        each = alone.map(lambda row: _grow_in_one_task(shared.value, trees, unpack(row[1], range(row[0], row[0] + 1)))).collect()
        found = [{n: grown for one in same for n, grown in one.items()} for same in zip(*each)]
    else:
        blocks = packed.map(lambda row: unpack(row, range(len(fits)))).coalesce(sc.defaultParallelism)
        found = _grow_together(growth, shared, trees, blocks.persist(StorageLevel.MEMORY_AND_DISK))
    return [[growth.finish(n, tree, grown[n]) for tree, grown in enumerate(found)] for n in range(len(fits))]


def boost_together(df: DataFrame, features: Sequence[str], fits: Sequence[BoostedFit], trees: int = 400, depth: int = 5,
                   learning_rate: float = 0.05, seed: int = 42, rows_per_block: int = 100_000) -> DataFrame:
    """Each row's score (log-odds) from the fit or fits that left its part out: fit, status, score.

    *df* is as for grow_trees; fit is the place in *fits*.
    """
    names = list(features)
    grown = df.sparkSession.sparkContext.broadcast(
        grow_trees(df, names, fits, trees, depth, learning_rate, seed, rows_per_block))

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, fit in enumerate(fits):
                mine = batch[batch["part"] == fit.left_out]
                if len(mine):
                    yield pd.DataFrame({"fit": n, "status": mine["status"], "score": 2 * margins(grown.value[n], mine[names].to_numpy(float))})

    return df.select("part", "status", *names).mapInPandas(scores, "fit int, status int, score double")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble; its probability is sigmoid(2 x margin)."""
    trees: list[Tree]

    def probability(self, features: Sequence[str]) -> Column:
        """The probability of status 1 from the columns that the model was fitted on, in their order."""
        trees = self.trees

        @F.pandas_udf("double")
        def predict(x: pd.DataFrame) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-2 * margins(trees, x.to_numpy(float)))))

        return predict(F.struct(*features))

    def save(self, path: str) -> None:
        """Write one row for each tree."""
        rows = [(n, tree.weight, *[getattr(tree, c).tolist() for c in _NODE_COLUMNS]) for n, tree in enumerate(self.trees)]
        schema = "tree int, weight double, " + ", ".join(f"{c} array<{kind}>" for c, kind in _NODE_COLUMNS.items())
        SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        rows = sorted(SparkSession.active().read.parquet(path).collect(), key=lambda row: row["tree"])
        return cls([Tree(**{c: np.array(row[c]) for c in _NODE_COLUMNS}, weight=row["weight"]) for row in rows])


_NODE_COLUMNS = {"left": "int", "right": "int", "feature": "int", "threshold": "double", "value": "double", "cover": "double"}
