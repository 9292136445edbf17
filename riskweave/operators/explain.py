"""Explanations as long tables: coefficient reports, per-feature impacts, Shapley values and top drivers."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.models import FEATURES, BoostedModel, LinearEquation, Node, PiecewiseModel, tree_leaves

KEY = "SK_ID_CURR"
# Impacts at or below this magnitude are not reported as drivers.
MIN_DRIVER_IMPACT = 1e-5
TOP_DRIVERS = 10


def coefficient_table(spark: SparkSession, names: list[str], eq: LinearEquation, with_intercept: bool = True) -> DataFrame:
    rows = list(zip(names, [float(c) for c in eq.coefficients]))
    if with_intercept:
        rows.append(("(intercept)", float(eq.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def rank_by_magnitude(df: DataFrame, value: str, partition: list[str] | None = None, name: str = "feature") -> DataFrame:
    """Add `rank`: position by absolute value descending, ties by name, from 1."""
    w = Window.partitionBy(*(partition or [])).orderBy(F.abs(F.col(value)).desc(), F.col(name))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _names_array(names: list[str]):
    return F.array(*[F.lit(n) for n in names])


def design_values(design: DataFrame, names: list[str], key: str = KEY) -> DataFrame:
    """(key, feature, scaled_value) for every design feature."""
    zipped = F.arrays_zip(_names_array(names).alias("f"), vector_to_array(F.col(FEATURES)).alias("x"))
    return design.select(key, F.explode(zipped).alias("e")).select(
        key, F.col("e.f").alias("feature"), F.col("e.x").alias("scaled_value")
    )


def linear_impacts(design: DataFrame, names: list[str], eq: LinearEquation, key: str = KEY) -> DataFrame:
    """(key, feature, scaled_value, weight, impact = weight * scaled_value) for every design feature."""
    coef = F.array(*[F.lit(float(c)) for c in eq.coefficients])
    zipped = F.arrays_zip(_names_array(names).alias("f"), vector_to_array(F.col(FEATURES)).alias("x"), coef.alias("w"))
    return design.select(key, F.explode(zipped).alias("e")).select(
        key,
        F.col("e.f").alias("feature"),
        F.col("e.x").alias("scaled_value"),
        F.col("e.w").alias("weight"),
        (F.col("e.w") * F.col("e.x")).alias("impact"),
    )


def segment_impacts(design: DataFrame, names: list[str], model: PiecewiseModel, key: str = KEY) -> DataFrame:
    """Impacts under each applicant's own leaf equation (the fallback where the leaf has none)."""
    feats = F.col(FEATURES)
    coef = model.equation_column(feats, lambda eq: F.array(*[F.lit(float(c)) for c in eq.coefficients]))
    zipped = F.arrays_zip(_names_array(names).alias("f"), vector_to_array(feats).alias("x"), coef.alias("w"))
    return design.select(key, model.leaf(feats).cast("int").alias("leaf"), F.explode(zipped).alias("e")).select(
        key,
        "leaf",
        F.col("e.f").alias("feature"),
        F.col("e.x").alias("scaled_value"),
        F.col("e.w").alias("weight"),
        (F.col("e.w") * F.col("e.x")).alias("impact"),
    )


# --- path-dependent TreeSHAP ---------------------------------------------------------------


def _leaf_paths(nodes: list[Node]):
    """For each leaf: value, and the path as (node, went_left) pairs from the root."""
    by_id = {n.id: n for n in nodes}
    out = []

    def walk(i, path):
        n = by_id[i]
        if n.left < 0:
            out.append((n, list(path)))
            return
        walk(n.left, path + [(n, True)])
        walk(n.right, path + [(n, False)])

    walk(nodes[0].id, [])
    return out


def _shapley_weight(size: int, m: int) -> float:
    return factorial(size) * factorial(m - size - 1) / factorial(m)


def tree_shap_batch(x: np.ndarray, trees: list[list[Node]], scales: list[float], n_features: int):
    """Shapley values (rows x features) and the base value of an ensemble, path-dependent expectation.

    Each leaf's contribution depends only on the distinct features on its path
    (at most the tree depth), so its Shapley values come from the subsets of
    those few features: exact, and linear in the number of leaves.
    """
    rows = x.shape[0]
    phi = np.zeros((rows, n_features))
    base = 0.0
    for nodes, scale in zip(trees, scales):
        by_id = {n.id: n for n in nodes}
        for leaf, path in _leaf_paths(nodes):
            v = leaf.prediction * scale
            if not path:
                base += v
                continue
            feats = sorted({n.feature for n, _ in path})
            m = len(feats)
            ind = []
            ratio = []
            for n, went_left in path:
                child = by_id[n.left if went_left else n.right]
                go = x[:, n.feature] <= n.threshold
                ind.append(go if went_left else ~go)
                ratio.append(child.cover / n.cover if n.cover > 0 else 0.0)

            def term(subset: frozenset) -> np.ndarray:
                out = np.full(rows, v)
                for (n, _), i_arr, r in zip(path, ind, ratio):
                    out = out * (i_arr if n.feature in subset else r)
                return out

            terms = {}
            for size in range(m + 1):
                for s in combinations(feats, size):
                    terms[frozenset(s)] = term(frozenset(s))
            base += float(terms[frozenset()][0]) if rows else 0.0
            for f in feats:
                others = [g for g in feats if g != f]
                for size in range(len(others) + 1):
                    w = _shapley_weight(size, m)
                    for s in combinations(others, size):
                        s = frozenset(s)
                        phi[:, f] += w * (terms[s | {f}] - terms[s])
    return phi, base


def tree_shap(
    design: DataFrame, model: BoostedModel, names: list[str], key: str = KEY, with_values: bool = False
) -> DataFrame:
    """(key, feature, shap, base_value) for every applicant and design feature, in log-odds.

    Runs on Arrow batches: each task evaluates its rows against the (small)
    kept trees, which travel with the function. With `with_values`, each row
    also carries the feature's design value as `scaled_value`.
    """
    trees = model.trees[: model.rounds]
    scales = [2.0 * w for w in model.weights[: model.rounds]]
    n_features = len(names)
    names_arr = np.array(names, dtype=object)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            phi, base = tree_shap_batch(x, trees, scales, n_features)
            out = {
                key: np.repeat(pdf[key].to_numpy(), n_features),
                "feature": np.tile(names_arr, len(pdf)),
                "shap": phi.reshape(-1),
                "base_value": base,
            }
            if with_values:
                out["scaled_value"] = x.reshape(-1)
            yield pd.DataFrame(out)

    src = design.select(key, vector_to_array(F.col(FEATURES)).alias("x"))
    schema = f"{key} long, feature string, shap double, base_value double"
    return src.mapInPandas(run, schema + (", scaled_value double" if with_values else ""))


def boosted_log_odds(design: DataFrame, model: BoostedModel, key: str = KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """(key, extra..., log_odds, probability) of the kept trees, on Arrow batches."""
    arrays = model.arrays()
    feat, thr, left, right, value, _ = arrays
    n_trees = feat.shape[0]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            margin = np.zeros(len(pdf))
            for t in range(n_trees):
                margin += value[t, tree_leaves(x, feat, thr, left, right, t)]
            out = pdf[[key, *extra]].copy()
            out["log_odds"] = margin
            out["probability"] = 1.0 / (1.0 + np.exp(-margin))
            yield out

    fields = {f.name: f.dataType.simpleString() for f in design.schema.fields}
    schema = ", ".join([f"{key} long"] + [f"`{c}` {fields[c]}" for c in extra] + ["log_odds double", "probability double"])
    src = design.select(key, *extra, vector_to_array(F.col(FEATURES)).alias("x"))
    return src.mapInPandas(run, schema)


# --- additivity ---------------------------------------------------------------------------


def additivity(impacts: DataFrame, base: DataFrame, scores: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant: base + sum of impacts, the model's log-odds, and the gap between them.

    `base` has (key, base) and `scores` has (key, log_odds).
    """
    sums = impacts.groupBy(key).agg(F.sum("impact").alias("__sum"))
    return (
        sums.join(base, key)
        .join(scores, key)
        .select(
            key,
            (F.col("base") + F.col("__sum")).alias("reconstructed"),
            F.col("log_odds").alias("model_log_odds"),
            F.abs(F.col("base") + F.col("__sum") - F.col("log_odds")).alias("gap"),
        )
    )
