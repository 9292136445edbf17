"""Model fits against small NumPy solutions, exact metrics against brute force, and sampling laws."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskweave.operators.explain import tree_shap_batch
from riskweave.operators.models import (
    LinearEquation,
    Node,
    balanced_weights,
    fit_logistic,
    with_weights,
)
from riskweave.operators.sampling import exact_sample, stratified_folds, stratified_quotas, stratified_split


def _numpy_logistic(X, y, w, C, penalize_intercept):
    n, p = X.shape
    xa = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(p + 1)
    pen = np.full(p + 1, 1.0 / C)
    if not penalize_intercept:
        pen[-1] = 0.0
    for _ in range(100):
        mu = 1 / (1 + np.exp(-(xa @ beta)))
        g = xa.T @ (w * (mu - y)) + pen * beta
        h = (xa.T * (w * mu * (1 - mu))) @ xa + np.diag(pen)
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-14:
            break
    return beta


@pytest.mark.parametrize("C,penalize", [(1.0, False), (0.1, True)])
def test_logistic_matches_newton(spark, C, penalize):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 4)) * np.array([1.0, 10.0, 0.1, 1.0])
    X[:, 3] = 2.0  # a constant column, which only the penalised intercept case can use
    y = (rng.random(300) < 1 / (1 + np.exp(-(X[:, 0] - 0.2 * X[:, 1])))).astype(float)
    weights = balanced_weights({0: int((y == 0).sum()), 1: int((y == 1).sum())})
    w = np.where(y == 1, weights[1], weights[0])
    df = with_weights(
        spark.createDataFrame([(Vectors.dense(x), int(t)) for x, t in zip(X, y)], ["features", "TARGET"]), weights
    ).repartition(3)
    eq = fit_logistic(df, C=C, penalize_intercept=penalize)
    expected = _numpy_logistic(X, y, w, C, penalize)
    assert np.allclose(eq.coefficients, expected[:-1], atol=1e-8)
    assert eq.intercept == pytest.approx(expected[-1], abs=1e-8)


def test_balanced_weights():
    assert balanced_weights({1: 2, 0: 8}) == {1: 2.5, 0: 0.625}
    assert balanced_weights({0: 5}) == {0: 0.5}


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_stratified_split_quotas_and_determinism(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    a = {r[0]: r[2] for r in stratified_split(df, "SK_ID_CURR", "TARGET").collect()}
    b = {r[0]: r[2] for r in stratified_split(df.repartition(7).orderBy(F.rand(1)), "SK_ID_CURR", "TARGET").collect()}
    assert a == b
    n_valid = sum(a.values())
    assert n_valid == math.ceil(0.15 * 2000)
    pos = sum(1 for i, t in rows if t == 1)
    pos_valid = sum(1 for i, t in rows if t == 1 and a[i])
    assert pos_valid in (math.floor(n_valid * pos / 2000), math.ceil(n_valid * pos / 2000))
    assert stratified_quotas({0: 667, 1: 71}, 0.15) == {0: 100, 1: 11}


def test_folds_and_sample(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    folds = stratified_folds(df, "SK_ID_CURR", "TARGET").groupBy("fold", "TARGET").count().collect()
    for t in (0, 1):
        sizes = [r["count"] for r in folds if r["TARGET"] == t]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    s1 = {r[0] for r in exact_sample(df, "SK_ID_CURR", 100).collect()}
    s2 = {r[0] for r in exact_sample(df.repartition(5), "SK_ID_CURR", 100).collect()}
    assert len(s1) == 100 and s1 == s2
    assert exact_sample(df, "SK_ID_CURR", 5000).count() == 1000


# --- Shapley values of a small tree, checked against the definition ------------------------


def _tree():
    # depth-2 tree over features 0 and 1, with cover counts
    return [
        Node(0, 0.0, 10.0, 10, 0.1, 1, 4, 0, 0.5),
        Node(1, 0.0, 6.0, 6, 0.1, 2, 3, 1, 1.5),
        Node(2, 1.0, 2.0, 2, -1, -1, -1, -1, 0.0),
        Node(3, -2.0, 4.0, 4, -1, -1, -1, -1, 0.0),
        Node(4, 3.0, 4.0, 4, -1, -1, -1, -1, 0.0),
    ]


def _expectation(nodes, x, subset):
    by_id = {n.id: n for n in nodes}

    def walk(i):
        n = by_id[i]
        if n.left < 0:
            return n.prediction
        if n.feature in subset:
            return walk(n.left if x[n.feature] <= n.threshold else n.right)
        l, r = by_id[n.left], by_id[n.right]
        return (l.cover * walk(n.left) + r.cover * walk(n.right)) / n.cover

    return walk(0)


def test_tree_shap_matches_brute_force_and_adds_up():
    nodes = _tree()
    xs = np.array([[0.2, 1.0, 9.0], [0.2, 2.0, 0.0], [0.9, 0.0, 1.0]])
    phi, base = tree_shap_batch(xs, [nodes, nodes], [1.0, 0.5], 3)
    m = 3
    for row, x in enumerate(xs):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            expected = 0.0
            for size in range(m):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    expected += w * 1.5 * (_expectation(nodes, x, set(s) | {i}) - _expectation(nodes, x, set(s)))
            assert phi[row, i] == pytest.approx(expected, abs=1e-12)
        full = 1.5 * _expectation(nodes, x, {0, 1, 2})
        assert base + phi[row].sum() == pytest.approx(full, abs=1e-12)
    assert phi[:, 2].tolist() == [0.0, 0.0, 0.0]


def test_linear_equation_margin(spark):
    eq = LinearEquation([1.0, -2.0], 0.5)
    df = spark.createDataFrame([(Vectors.dense([3.0, 1.0]),)], ["features"])
    assert df.select(eq.margin(F.col("features"))).first()[0] == pytest.approx(1.5)


def test_newton_does_not_depend_on_the_block_size(spark, monkeypatch):
    from riskweave.operators import newton

    rng = np.random.default_rng(2)
    X = rng.normal(size=(200, 3))
    y = (rng.random(200) < 0.4).astype(int)
    df = spark.createDataFrame([(Vectors.dense(x), int(t), 1.0) for x, t in zip(X, y)], ["features", "TARGET", "w"]).repartition(6)
    a = newton.newton_logistic(df, "features", "TARGET", "w", 1.0)
    monkeypatch.setattr(newton, "BLOCK", 5)
    b = newton.newton_logistic(df, "features", "TARGET", "w", 1.0)
    assert np.allclose(a[0], b[0], atol=1e-10) and abs(a[1] - b[1]) < 1e-10


def test_groups_share_their_passes(spark, monkeypatch):
    from riskweave.operators import newton

    rng = np.random.default_rng(4)
    rows = []
    for group, width in ((1, 2), (2, 4), (7, 3)):  # vectors of different length
        for x in rng.normal(size=(150, width)) * group:
            rows.append((group, Vectors.dense(x), int(rng.random() < 1 / (1 + np.exp(-x[0]))), float(rng.integers(1, 4))))
    df = spark.createDataFrame(rows, ["g", "features", "TARGET", "w"]).repartition(5)
    passes, real = [], newton._pass
    monkeypatch.setattr(newton, "_pass", lambda data, betas: passes.append(sorted(betas)) or real(data, betas))
    options = ("features", "TARGET", "w")
    together = newton.newton_logistic_groups(df, *options, "g", 0.5)
    shared = len(passes)
    assert sorted(together) == [1, 2, 7]
    alone = []
    for g, (coefficients, intercept) in together.items():
        passes.clear()
        expected = newton.newton_logistic(df.where(F.col("g") == g), *options, 0.5)
        alone.append(len(passes))
        assert np.allclose(coefficients, expected[0], atol=1e-9) and intercept == pytest.approx(expected[1], abs=1e-9)
    assert shared == max(alone)

    passes.clear()
    start = [*expected[0], expected[1]]
    again = newton.newton_logistic(df.where("g = 7"), *options, 0.5, start=start)
    assert np.allclose(again[0], expected[0], atol=1e-9) and len(passes) <= 3 < max(alone)
    with pytest.raises(ValueError):
        newton.newton_logistic(df.where("g = 5"), *options, 0.5)


def test_newton_does_not_depend_on_the_rows_held_at_once(spark, monkeypatch):
    from riskweave.operators import newton

    rng = np.random.default_rng(6)
    rows = [(g, Vectors.dense(x), int(rng.random() < 0.4), 1.0) for g in (1, 2) for x in rng.normal(size=(150, 1 + g))]
    df = spark.createDataFrame(rows, ["g", "features", "TARGET", "w"]).repartition(3)
    whole = newton.newton_logistic_groups(df, "features", "TARGET", "w", "g", 1.0)
    monkeypatch.setattr(newton, "ROWS_AT_ONCE", 7)
    parts = newton.newton_logistic_groups(df, "features", "TARGET", "w", "g", 1.0)
    for g in (1, 2):
        assert np.allclose(whole[g][0], parts[g][0], atol=1e-10) and abs(whole[g][1] - parts[g][1]) < 1e-10


def test_counting_for_quantiles_holds_one_column_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from riskweave.operators import quantiles

    columns, rows = 60, 20_000
    values = np.random.default_rng(9).integers(0, 9, rows).astype(float)
    batch = pa.RecordBatch.from_arrays([pa.array(values)] * columns, [f"c{i}" for i in range(columns)])
    count = quantiles._counted([(i, i, -(2**63), 2**63 - 1, quantiles.FIRST_SHIFT) for i in range(columns)])
    tracemalloc.start()
    found = sum(sum(bins.column("n").to_pylist()) for bins in count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == columns * rows
    assert peak < columns * rows * 8 / 4
