"""Credit-default models on a design vector: logistic, segmentation tree, piecewise logistic, boosted trees.

Fitting uses Spark ML estimators; the fitted models are reduced to small
coefficient and node tables, so that scoring, explanation and persistence
work from plain data and stay JVM-side (array expressions) or vectorised
(Arrow batches) on the executors.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.newton import newton_logistic, newton_logistic_groups

LABEL = "TARGET"
WEIGHT = "__weight"
FEATURES = "features"
INTERCEPT = "(intercept)"


# --- class weights ------------------------------------------------------------------------


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """n / (2 * n_class) for each class present: both classes then weigh n / 2 in total."""
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items()}


def with_weights(df: DataFrame, weights: dict[int, float], label: str = LABEL, out: str = WEIGHT) -> DataFrame:
    expr = F.lit(0.0)
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(w)).otherwise(expr)
    return df.withColumn(out, expr)


# --- linear models ------------------------------------------------------------------------


@dataclass
class LinearEquation:
    coefficients: list[float]
    intercept: float

    def margin(self, features: Column) -> Column:
        """intercept + coefficients . features, as an array expression on the vector column."""
        coef = F.array(*[F.lit(float(c)) for c in self.coefficients])
        products = F.zip_with(vector_to_array(features), coef, lambda x, w: x * w)
        return F.aggregate(products, F.lit(float(self.intercept)), lambda acc, v: acc + v)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def fit_logistic(
    df: DataFrame,
    C: float = 1.0,
    penalize_intercept: bool = False,
    label: str = LABEL,
    weight: str = WEIGHT,
    max_iter: int = 100,
    tol: float = 1e-10,
    start: list[float] | None = None,
) -> LinearEquation:
    """Minimise sum_i w_i logloss_i + ||b||^2 / (2C), the intercept penalised too when asked.

    Solved by distributed Newton steps (see `riskweave.operators.newton`):
    the same minimiser as Spark's `LogisticRegression` with
    regParam = 1 / (C * sum_w) and standardisation off, but reached in a
    dozen passes instead of hundreds of L-BFGS iterations, fewer from a near `start` (intercept last).
    """
    data = df.select(FEATURES, label, weight).persist()
    try:
        coef, intercept = newton_logistic(data, FEATURES, label, weight, 1.0 / C, penalize_intercept, max_iter, tol, start)
    finally:
        data.unpersist()
    return LinearEquation([float(x) for x in coef], intercept)


def fit_logistic_groups(
    df: DataFrame, group: str, C: float = 1.0, penalize_intercept: bool = False, label: str = LABEL, weight: str = WEIGHT
) -> dict[int, LinearEquation]:
    """`fit_logistic` on the rows of each value of `group` (a few dozen at most), all in the same passes over the data."""
    data = df.select(FEATURES, label, weight, group).persist()
    try:
        fits = newton_logistic_groups(data, FEATURES, label, weight, group, 1.0 / C, penalize_intercept)
    finally:
        data.unpersist()
    return {g: LinearEquation([float(x) for x in coef], intercept) for g, (coef, intercept) in fits.items()}


def with_group_weights(df: DataFrame, group: str, label: str = LABEL, out: str = WEIGHT) -> DataFrame:
    """Rows of the groups that hold both classes, with balanced class weights worked out within each group."""
    counts: dict[int, dict[int, int]] = {}
    for r in df.groupBy(group, label).count().collect():
        counts.setdefault(r[0], {})[int(r[1])] = int(r[2])
    weight = F.lit(None).cast("double")
    for g, by_class in counts.items():
        if len(by_class) == 2:
            for c, w in balanced_weights(by_class).items():
                weight = F.when((F.col(group) == F.lit(g)) & (F.col(label) == F.lit(c)), F.lit(w)).otherwise(weight)
    return df.withColumn(out, weight).where(F.col(out).isNotNull())


# --- tree node tables ---------------------------------------------------------------------


@dataclass
class Node:
    id: int
    prediction: float
    cover: float
    rows: int
    gain: float
    left: int
    right: int
    feature: int
    threshold: float


def read_nodes(spark, model_path: str) -> dict[int, list[Node]]:
    """Node tables of a saved Spark tree model (one tree, or an ensemble by tree id)."""
    data = spark.read.parquet(os.path.join(model_path, "data"))
    tree_col = F.col("treeID") if "treeID" in data.columns else F.lit(0)
    node = F.col("nodeData") if "nodeData" in data.columns else F.struct(*[F.col(c) for c in data.columns])
    rows = data.select(
        tree_col.alias("tree"),
        node["id"].alias("id"),
        node["prediction"].alias("prediction"),
        F.get(node["impurityStats"], 0).alias("cover"),
        node["rawCount"].alias("rows"),
        node["gain"].alias("gain"),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"),
        F.coalesce(F.get(node["split"]["leftCategoriesOrThreshold"], 0), F.lit(0.0)).alias("threshold"),
    ).collect()
    trees: dict[int, list[Node]] = {}
    for r in rows:
        trees.setdefault(r["tree"], []).append(
            Node(r["id"], r["prediction"], r["cover"], r["rows"], r["gain"], r["left"], r["right"], r["feature"], r["threshold"])
        )
    return {t: sorted(ns, key=lambda n: n.id) for t, ns in trees.items()}


def leaf_expression(nodes: list[Node], features: Column, value=lambda n: F.lit(n.id)) -> Column:
    """Nested CASE routing a design vector to a leaf (x <= threshold goes left)."""
    by_id = {n.id: n for n in nodes}
    arr = vector_to_array(features)

    def build(i: int) -> Column:
        n = by_id[i]
        if n.left < 0:
            return value(n)
        return F.when(arr[n.feature] <= F.lit(n.threshold), build(n.left)).otherwise(build(n.right))

    return build(nodes[0].id if nodes else 0)


def leaf_paths(nodes: list[Node], names: list[str]) -> dict[int, str]:
    """The conditions from the root to each leaf, in full precision; empty for a single leaf."""
    by_id = {n.id: n for n in nodes}
    out: dict[int, str] = {}

    def walk(i: int, path: list[str]):
        n = by_id[i]
        if n.left < 0:
            out[n.id] = " and ".join(path)
            return
        walk(n.left, path + [f"{names[n.feature]} <= {n.threshold!r}"])
        walk(n.right, path + [f"{names[n.feature]} > {n.threshold!r}"])

    if nodes:
        walk(nodes[0].id, [])
    return out


def impurity_importances(nodes: list[Node], names: list[str]) -> dict[str, float]:
    """Total weighted impurity decrease per feature, normalised to sum 1 (empty for a single leaf)."""
    by_id = {n.id: n for n in nodes}
    total: dict[str, float] = {}
    for n in nodes:
        if n.left < 0:
            continue
        gain = n.cover * n.gain
        total[names[n.feature]] = total.get(names[n.feature], 0.0) + gain
    s = sum(total.values())
    return {k: v / s for k, v in total.items()} if s > 0 else {}


# --- segmentation tree and piecewise model ------------------------------------------------


def fit_segment_tree(
    df: DataFrame, work_path: str, min_leaf_rows: int = 270_000, max_depth: int = 3, max_bins: int = 128,
    label: str = LABEL, weight: str = WEIGHT,
) -> list[Node]:
    """Balanced weighted-variance tree on the 0/1 label (variance is half the Gini impurity).

    A regression tree keeps sibling leaves that a classifier would merge, so
    every segment survives.
    """
    dt = DecisionTreeRegressor(
        featuresCol=FEATURES, labelCol="__y", weightCol=weight, maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows, maxBins=max_bins, seed=42,
    )
    model = dt.fit(df.select(FEATURES, F.col(label).cast("double").alias("__y"), weight))
    model.write().save(work_path)
    return read_nodes(df.sparkSession, work_path)[0]


@dataclass
class PiecewiseModel:
    nodes: list[Node]
    leaves: dict[int, LinearEquation]  # leaves with their own equation
    fallback: LinearEquation

    def leaf(self, features: Column) -> Column:
        return leaf_expression(self.nodes, features)

    def equation_column(self, features: Column, pick) -> Column:
        leaf = self.leaf(features)
        expr = pick(self.fallback)
        for lf, eq in self.leaves.items():
            expr = F.when(leaf == F.lit(lf), pick(eq)).otherwise(expr)
        return expr

    def margin(self, features: Column) -> Column:
        leaf = self.leaf(features)
        expr = self.fallback.margin(features)
        for lf, eq in self.leaves.items():
            expr = F.when(leaf == F.lit(lf), eq.margin(features)).otherwise(expr)
        return expr


def fit_piecewise(
    df: DataFrame, nodes: list[Node], fallback: LinearEquation, C: float = 0.1, label: str = LABEL
) -> PiecewiseModel:
    """One logistic equation per leaf holding both classes, rebalanced within the leaf, intercept penalised; all fitted in one go."""
    routed = df.withColumn("__leaf", leaf_expression(nodes, F.col(FEATURES)))
    leaves = fit_logistic_groups(with_group_weights(routed, "__leaf", label), "__leaf", C, penalize_intercept=True, label=label)
    return PiecewiseModel(nodes, dict(sorted(leaves.items())), fallback)


# --- boosted trees ------------------------------------------------------------------------


@dataclass
class BoostedModel:
    trees: list[list[Node]]
    weights: list[float]
    rounds: int  # trees kept after early stopping
    feature_count: int
    curve: list[tuple[int, float | None, float | None]] = field(default_factory=list)  # round, training and validation AUC

    def arrays(self):
        """Flat node arrays for vectorised evaluation: per tree, per node id."""
        trees = self.trees[: self.rounds]
        depth = max(len(t) for t in trees) if trees else 1
        shape = (len(trees), depth)
        feat = np.zeros(shape, dtype=np.int64)
        thr = np.zeros(shape)
        left = -np.ones(shape, dtype=np.int64)
        right = -np.ones(shape, dtype=np.int64)
        value = np.zeros(shape)
        cover = np.zeros(shape)
        for t, nodes in enumerate(trees):
            scale = 2.0 * self.weights[t]
            for n in nodes:
                feat[t, n.id] = max(n.feature, 0)
                thr[t, n.id] = n.threshold
                left[t, n.id] = n.left
                right[t, n.id] = n.right
                value[t, n.id] = n.prediction * scale
                cover[t, n.id] = n.cover
        return feat, thr, left, right, value, cover


def tree_leaves(x: np.ndarray, feat, thr, left, right, t: int) -> np.ndarray:
    """Leaf node id of every row of x in tree t."""
    node = np.zeros(x.shape[0], dtype=np.int64)
    while True:
        is_split = left[t, node] >= 0
        if not is_split.any():
            return node
        go_left = x[np.arange(x.shape[0]), feat[t, node]] <= thr[t, node]
        nxt = np.where(go_left, left[t, node], right[t, node])
        node = np.where(is_split, nxt, node)


def staged_log_odds(x: np.ndarray, arrays) -> np.ndarray:
    """Log-odds after each tree: shape (rows, trees)."""
    feat, thr, left, right, value, _ = arrays
    out = np.zeros((x.shape[0], feat.shape[0]))
    for t in range(feat.shape[0]):
        out[:, t] = value[t, tree_leaves(x, feat, thr, left, right, t)]
    return np.cumsum(out, axis=1)


def fit_gbt(
    df: DataFrame, work_path: str, max_iter: int, step_size: float = 0.085, max_depth: int = 3,
    feature_fraction: float = 0.8, label: str = LABEL, weight: str = WEIGHT, seed: int = 42, max_bins: int = 32,
) -> tuple[list[list[Node]], list[float]]:
    gbt = GBTClassifier(
        featuresCol=FEATURES, labelCol="__y", weightCol=weight, maxIter=max_iter, stepSize=step_size,
        maxDepth=max_depth, featureSubsetStrategy=str(feature_fraction), subsamplingRate=1.0, seed=seed,
        maxBins=max_bins, lossType="logistic",
    )
    model = gbt.fit(df.select(FEATURES, F.col(label).cast("double").alias("__y"), weight))
    model.write().save(work_path)
    trees = read_nodes(df.sparkSession, work_path)
    return [trees[t] for t in sorted(trees)], [float(w) for w in model.treeWeights]


def to_json(obj) -> str:
    def enc(o):
        if isinstance(o, Node):
            return o.__dict__
        if isinstance(o, LinearEquation):
            return o.__dict__
        raise TypeError(type(o))

    return json.dumps(obj, default=enc)


def nodes_from(d) -> list[Node]:
    return [Node(**n) for n in d]


def equation_from(d) -> LinearEquation:
    return LinearEquation(d["coefficients"], d["intercept"])
