"""Boosted trees for a 0/1 label, grown from histograms that Spark tasks add up; an ensemble can be continued later.

Each column is cut into at most `MOST_RANGES` ranges, and the rows are written once as small range codes. For each level of a
tree, one pass over the codes adds up the residuals and rows of every range; the splits are picked from these sums.
Residuals are rounded so that their sums are exact: the trees depend neither on the order of the rows nor on their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.models import FEATURES, LABEL, WEIGHT, Node

MOST_RANGES = 32
#: Neighbouring columns share a code while their ranges combine to no more codes than this: fewer codes to count for each row.
MOST_CODES = 1024
#: About so many rows, drawn by the hash of their key, tell where to cut the columns.
CUT_ROWS = 10_000
#: After so many trees the rows' scores are stored again; until then each pass adds the newest trees itself.
STORED_EVERY = 25
#: A row counts 1, a default this much more: one exact sum holds both counts of a task.
DEFAULT = 2.0**26
#: A split that gains less is rounding.
LEAST_GAIN = 1e-12

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # codes (one row for each group of columns), labels, scores


def column_cuts(values: np.ndarray) -> np.ndarray:
    """Ascending thresholds between distinct values: between all, or so that about as many values lie in each range."""
    found, counts = np.unique(values, return_counts=True)
    last = np.arange(len(found) - 1)
    if len(found) > MOST_RANGES:
        wanted = np.arange(1, MOST_RANGES) * len(values) / MOST_RANGES
        last = np.intersect1d(last, np.searchsorted(np.cumsum(counts), wanted))
    return np.unique(found[last] / 2 + found[last + 1] / 2)


class Coding:
    """Design columns as range numbers, those of a group of neighbouring columns being the digits of one code."""

    def __init__(self, cuts: list[np.ndarray]):
        self.cuts = cuts
        self.ranges = [len(c) + 1 for c in cuts]
        self.groups: list[list[int]] = []
        self.sizes: list[int] = []  # codes of each group
        for column, n in enumerate(self.ranges):
            if self.groups and self.sizes[-1] * n <= MOST_CODES:
                self.groups[-1].append(column)
                self.sizes[-1] *= n
            else:
                self.groups.append([column])
                self.sizes.append(n)
        self.digit = {c: (g, math.prod(self.ranges[c + 1 : columns[-1] + 1])) for g, columns in enumerate(self.groups) for c in columns}

    def encode(self, x: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.groups), len(x)), np.uint16)
        for column, (group, unit) in self.digit.items():
            codes[group] += (np.searchsorted(self.cuts[column], x[:, column]) * unit).astype(np.uint16)
        return codes

    def by_column(self, group: int, sums: np.ndarray) -> list[np.ndarray]:
        """Sums by code (the last axis) as sums by range, for each column of the group."""
        found = []
        for column in self.groups[group]:
            digits = sums.reshape(*sums.shape[:-1], self.ranges[column], -1)
            found.append(digits.sum(axis=-1))
            sums = digits.sum(axis=-2)  # the column's digit is done with
        return found

    def steps(self, tree: list[Node]) -> list[tuple[int, int, np.ndarray]]:
        """The tree's splits, parents first: node, group of columns, and for each code how much higher the next node's number is."""
        found = []
        for node in tree:
            if node.left >= 0:
                group, unit = self.digit[node.feature]
                place = np.arange(self.sizes[group]) // unit % self.ranges[node.feature]
                right = place > np.searchsorted(self.cuts[node.feature], node.threshold)
                found.append((node.id, group, (np.where(right, node.right, node.left) - node.id).astype(np.int16)))
        return found


def _nodes(steps: list[tuple[int, int, np.ndarray]], codes: np.ndarray) -> np.ndarray:
    """The node that each row reaches."""
    at = np.zeros(codes.shape[1], np.int16)
    for node, group, ahead in steps:
        at += (at == node) * ahead.take(codes[group])
    return at


class _Scorer:
    """Adds the scores of weighted trees to those of coded rows."""

    def __init__(self, coding: Coding, trees: list[list[Node]], weights: list[float]):
        self.trees = [(coding.steps(t), np.array([n.prediction * w for n in t])) for t, w in zip(trees, weights)]

    def add(self, codes: np.ndarray, scores: np.ndarray) -> np.ndarray:
        for steps, values in self.trees:
            scores = scores + values.take(_nodes(steps, codes))
        return scores


def _encoded(coding: Coding):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                labels = batch.column("y").to_numpy(zero_copy_only=False).astype(np.int8)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in (coding.encode(x), labels)], ["codes", "labels"])

    return run


def _scored(coding: Coding, trees: list[list[Node]], weights: list[float]):
    def run(rows) -> Iterator[Block]:
        scorer = _Scorer(coding, trees, weights)
        for row in rows:
            labels = np.frombuffer(row["labels"], np.int8)
            codes = np.frombuffer(row["codes"], np.uint16).reshape(-1, len(labels))
            yield codes, labels, scorer.add(codes, np.zeros(len(labels)))

    return run


class _Grower:
    """Grows one tree after another on the same coded rows."""

    def __init__(self, coding: Coding, class_weights: tuple[float, float], unit: float, max_depth: int):
        self.coding, self.class_weights, self.unit, self.max_depth = coding, class_weights, unit, max_depth
        self.column = np.repeat(np.arange(len(coding.cuts)), coding.ranges)
        self.range = np.concatenate([np.arange(n) for n in coding.ranges])
        self.all_counts: np.ndarray | None = None  # rows and defaults of a root, the same for every tree

    def sums(self, blocks: RDD, newest: tuple[list, list], first: bool, tree: list[Node], nodes: list[int]) -> list[np.ndarray]:
        """For each of the `nodes` of the unfinished `tree`: residuals (in units), rows and defaults by column and range."""
        coding, class_weights, unit = self.coding, self.class_weights, self.unit
        counting = bool(tree) or self.all_counts is None

        def run(part: Iterable[Block]) -> Iterator[np.ndarray]:
            scorer, steps = _Scorer(coding, *newest), coding.steps(tree)
            totals = [np.zeros((2, len(nodes) * size)) for size in coding.sizes]
            slots = np.full(max(len(tree), 1), -1)
            slots[nodes] = np.arange(len(nodes))
            for codes, labels, scores in part:
                sign = 2.0 * labels - 1.0
                residual = sign if first else 4.0 * sign / (1.0 + np.exp(2.0 * sign * scorer.add(codes, scores)))
                residual = np.rint(residual * np.where(labels == 1, class_weights[1], class_weights[0]) / unit)
                count, slot = 1.0 + DEFAULT * labels, slots[_nodes(steps, codes)]
                if len(tree) > 1:
                    wanted = np.flatnonzero(slot >= 0)
                    codes, residual, count, slot = codes[:, wanted], residual[wanted], count[wanted], slot[wanted]
                for total, size, code in zip(totals, coding.sizes, codes):
                    place = slot * size + code
                    total[0] += np.bincount(place, residual, total.shape[1])
                    if counting:
                        total[1] += np.bincount(place, count, total.shape[1])
            by_column = [c for g, t in enumerate(totals) for c in coding.by_column(g, t.reshape(2, len(nodes), -1))]
            residuals, counts = np.concatenate(by_column, axis=2)
            defaults = np.floor(counts / DEFAULT)
            yield np.stack([residuals, counts - DEFAULT * defaults, defaults], axis=1)

        total = sum(blocks.mapPartitions(run).collect())
        if not counting:
            total[:, 1:] = self.all_counts
        elif not tree:
            self.all_counts = total[:, 1:]
        wide = np.zeros((len(nodes), 3, len(coding.cuts), max(coding.ranges)))
        wide[:, :, self.column, self.range] = total
        return list(wide)

    def node(self, number: int, sums: np.ndarray) -> Node:
        residual, rows, cover = self._measured(sums)
        return Node(number, float(residual / cover), float(cover), int(rows), 0.0, -1, -1, -1, 0.0)

    def _measured(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted residuals, rows and weight."""
        residual, rows, defaults = sums
        return residual * self.unit, rows, self.class_weights[0] * (rows - defaults) + self.class_weights[1] * defaults

    def split(self, tree: list[Node], node: Node, sums: np.ndarray, allowed: np.ndarray) -> bool:
        """Give the node the two children that lower the variance most, if any do; ties go to the first column and range."""
        lower = np.cumsum(sums, axis=2)
        whole = lower[:, :1, -1:]
        (left, rows, weight), (right, others, other_weight) = self._measured(lower), self._measured(whole - lower)
        possible = allowed[:, None] & (rows > 0) & (others > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = left**2 / weight + right**2 / other_weight
        gain = np.where(possible, parts / node.cover - node.prediction**2, -np.inf)
        column, last = np.unravel_index(np.argmax(gain), gain.shape)
        if not gain[column, last] > LEAST_GAIN:
            return False
        node.gain, node.feature, node.threshold = float(gain[column, last]), int(column), float(self.coding.cuts[column][last])
        node.left, node.right = len(tree), len(tree) + 1
        below = lower[:, column, last]
        tree += [self.node(node.left, below), self.node(node.right, whole[:, 0, 0] - below)]
        return True

    def grow(self, blocks: RDD, newest: tuple[list, list], first: bool, allowed: np.ndarray) -> list[Node]:
        """One tree. Of two siblings only the smaller is counted: the other has what remains of their parent's sums."""
        (root,) = self.sums(blocks, newest, first, [], [0])
        tree, level = [self.node(0, root[:, 0].sum(axis=1))], {0: root}
        for depth in range(1, self.max_depth + 1):
            parents = [i for i, sums in level.items() if self.split(tree, tree[i], sums, allowed)]
            if not parents or depth == self.max_depth:
                break
            pairs = [sorted((tree[i].left, tree[i].right), key=lambda child: tree[child].rows) for i in parents]
            counted = self.sums(blocks, newest, first, tree, [smaller for smaller, _ in pairs])
            below = {}
            for i, (smaller, larger), sums in zip(parents, pairs, counted):
                below |= {smaller: sums, larger: level[i] - sums}
            level = dict(sorted(below.items()))
        return tree


def grow_boosted_trees(
    df: DataFrame, path: str, rounds: int, rate: float, max_depth: int, column_share: float, earlier: Sequence[list[Node]] = (),
    key: str = "SK_ID_CURR", label: str = LABEL, weight: str = WEIGHT, seed: int = 42,
) -> tuple[list[list[Node]], list[float]]:
    """Boosted regression trees for the logistic loss: (trees, weight of each), `rounds` in all with the `earlier` ones.

    The first tree is fitted to the labels (-1 and 1) and counts whole; the others are fitted to the residuals and count by `rate`.
    Each tree may use a seeded `column_share` of the columns. `earlier` trees must have been grown on the same rows. All rows of a
    class must weigh the same. The coded rows are written to the new folder `path`.
    """
    classes = {int(y): (n, float(w)) for y, n, w in df.groupBy(label).agg(F.count(F.lit(1)), F.max(weight)).collect()}
    if not classes:
        raise ValueError("there are no rows to learn from")
    n = sum(rows for rows, _ in classes.values())
    class_weights = tuple(classes[y][1] if y in classes else 0.0 for y in (0, 1))
    # A residual is at most 4. In these units no sum exceeds 2^52, up to where whole numbers add up exactly.
    unit = 2.0 ** (math.ceil(math.log2(4.0 * n * max(class_weights))) - 52)
    class_weights = tuple(round(w / unit) * unit for w in class_weights)  # so leaves of one class tie exactly

    vectors = df.select(key, vector_to_array(F.col(FEATURES)).alias("x"), F.col(label).cast("int").alias("y"))
    drawn = vectors.where(F.pmod(F.xxhash64(key), F.lit(n)) < CUT_ROWS).limit(2 * CUT_ROWS).select("x").toArrow()
    x = (drawn if len(drawn) else vectors.select("x").limit(CUT_ROWS).toArrow()).column("x").combine_chunks()
    coding = Coding([column_cuts(c) for c in x.flatten().to_numpy().reshape(len(x), -1).T])
    vectors.select("x", "y").mapInArrow(_encoded(coding), "codes binary, labels binary").write.parquet(path)
    coded = df.sparkSession.read.parquet(path).rdd

    grower = _Grower(coding, class_weights, unit, max_depth)
    columns = len(coding.cuts)
    trees = list(earlier)
    weights = [1.0] + [rate] * (max(rounds, len(trees)) - 1)
    stored, blocks = len(trees), None
    for t in range(len(trees), rounds):
        if blocks is None or t - stored == STORED_EVERY:
            if blocks is not None:
                blocks.unpersist()
            stored, blocks = t, coded.mapPartitions(_scored(coding, trees[:t], weights[:t])).persist(StorageLevel.MEMORY_AND_DISK)
        allowed = np.zeros(columns, bool)
        allowed[np.random.default_rng([seed, t]).permutation(columns)[: math.ceil(column_share * columns)]] = True
        trees.append(grower.grow(blocks, (trees[stored:t], weights[stored:t]), t == 0, allowed))
    if blocks is not None:
        blocks.unpersist()
    return trees, weights
