"""Laws of the tree models, feature elimination and driver ranking on small generated data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from riskweave.operators.models import balanced_weights, fit_logistic, fit_piecewise, fit_segment_tree, with_weights
from riskweave.plans.end_to_end import recursive_feature_elimination
from riskweave.plans.training import BoostedModel, fit_boosted_model
from riskweave.session import work_folder


def _design(spark, n=400, p=5, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    logit = 2.0 * X[:, 0] - 1.5 * (X[:, 1] > 0.3) + 0.5 * X[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    valid = rng.random(n) < 0.3
    rows = [(i, int(t), bool(v), Vectors.dense(x)) for i, (x, t, v) in enumerate(zip(X, y, valid))]
    return spark.createDataFrame(rows, ["SK_ID_CURR", "TARGET", "is_validation", "features"]), X, y


def test_segment_tree_and_piecewise_laws(spark):
    design, X, y = _design(spark, n=600, seed=3)
    train = design.where(~F.col("is_validation"))
    counts = {r[0]: r[1] for r in train.groupBy("TARGET").count().collect()}
    w = with_weights(train, balanced_weights(counts))
    nodes = fit_segment_tree(w, work_folder(spark, "test-tree"), min_leaf_rows=60, max_depth=2)
    leaves = [n for n in nodes if n.left < 0]
    assert 2 <= len(leaves) <= 4 and all(n.rows >= 60 for n in leaves)
    assert sum(n.rows for n in leaves) == train.count()
    fallback = fit_logistic(w, C=1.0)
    model = fit_piecewise(train, nodes, fallback, C=0.1)
    # each fitted leaf equation is the penalised minimiser over its own rows, reweighted within the leaf
    routed = train.withColumn("leaf", model.leaf(F.col("features"))).collect()
    for leaf, eq in model.leaves.items():
        part = [r for r in routed if r["leaf"] == leaf]
        Xl = np.array([r["features"].toArray() for r in part])
        yl = np.array([r["TARGET"] for r in part], dtype=float)
        cw = balanced_weights({c: int((yl == c).sum()) for c in (0, 1) if (yl == c).any()})
        wl = np.array([cw[int(t)] for t in yl])
        xa = np.hstack([Xl, np.ones((len(Xl), 1))])
        beta = np.zeros(xa.shape[1])
        for _ in range(100):
            mu = 1 / (1 + np.exp(-(xa @ beta)))
            g = xa.T @ (wl * (mu - yl)) + beta / 0.1
            h = (xa.T * (wl * mu * (1 - mu))) @ xa + np.eye(len(beta)) / 0.1
            beta -= np.linalg.solve(h, g)
        assert np.allclose(eq.coefficients + [eq.intercept], beta, atol=1e-7)


def test_recursive_elimination_laws(spark):
    design, _, _ = _design(spark, p=9)
    names = [f"f{i}" for i in range(9)]
    ranking = recursive_feature_elimination(design.where(~F.col("is_validation")), names, target=4, step=0.25)
    assert sorted(ranking) == sorted(names)
    assert sum(1 for r in ranking.values() if r == 1) == 4
    assert ranking["f0"] == 1
    # 9 columns, 2 dropped per round (25% of 9, rounded down): 9 -> 7 -> 5 -> 4
    assert sorted(ranking.values()) == [1, 1, 1, 1, 2, 3, 3, 4, 4]


def test_patience_keeps_the_peak_before_a_long_plateau():
    from riskweave.plans.training import best_round

    curve = [(r, None, 0.7 if r == 20 else 0.9 if r > 89 else 0.6) for r in range(1, 151)]
    assert best_round(curve, 50) == 20
    assert best_round(curve, 80) == 90


def test_each_round_is_scored_once_and_right(spark, monkeypatch):
    from riskweave.operators.models import staged_log_odds
    from riskweave.plans import training

    design, X, y = _design(spark)
    valid = np.array([r[0] for r in design.orderBy("SK_ID_CURR").select("is_validation").collect()])
    scored, real = [], training._scored_rounds
    monkeypatch.setattr(training, "_scored_rounds", lambda rows, trees, weights: scored.append(len(trees)) or real(rows, trees, weights))
    model = fit_boosted_model(design, max_rounds=40, patience=40, first_budget=10)
    assert scored == [10, 30]  # the second budget only scores its new trees
    curve = training.learning_curve(design, model)
    staged = staged_log_odds(X, BoostedModel(model.trees, model.weights, 40, 5).arrays())
    for r, train_auc, valid_auc in curve:
        for auc, part in ((train_auc, ~valid), (valid_auc, valid)):
            good, bad = staged[part & (y == 0), r - 1], staged[part & (y == 1), r - 1]
            difference = np.round(bad[:, None] - good, 9)
            assert auc == pytest.approx(((difference > 0) + 0.5 * (difference == 0)).mean(), abs=2e-3)
    assert len(curve) == 40


def test_a_rising_curve_is_not_fitted_again_for_every_budget(spark, monkeypatch):
    from riskweave.plans import training

    rows, _, _ = _design(spark)
    learned = rows.withColumn("is_validation", F.lit(False))
    design = learned.unionByName(rows.withColumn("is_validation", F.lit(True)))  # the same rows held out: each round does better
    budgets, real = [], training.fit_gbt
    monkeypatch.setattr(training, "fit_gbt", lambda train, path, rounds, *rest: budgets.append(rounds) or real(train, path, rounds, *rest))
    model = fit_boosted_model(design, max_rounds=60, patience=5, first_budget=6)
    assert budgets == [6, 60]
    assert model.rounds == training.best_round(model.curve, 5)
    assert len(model.curve) == min(60, model.rounds + 5)


def test_the_booster_deals_its_rows_to_no_more_tasks_than_help(spark, monkeypatch):
    from riskweave.plans import training

    assert [training.booster_tasks(n, 12) for n in (0, 600, 60_000, 600_000, 3_600_000)] == [1, 1, 3, 12, 36]
    design, _, _ = _design(spark)
    tasks, real = [], training.fit_gbt
    monkeypatch.setattr(training, "fit_gbt", lambda train, *rest: tasks.append(train.rdd.getNumPartitions()) or real(train, *rest))
    fit_boosted_model(design.repartition(40), max_rounds=2)
    assert tasks == [1]


def test_round_aucs_are_exact_when_a_round_is_cut_into_ranges(spark, monkeypatch):
    from riskweave.plans import training

    rng = np.random.default_rng(8)
    scores = np.round(rng.normal(size=(700, 3)), 1)  # many ties
    label = (rng.random(700) < 0.2).astype(int)
    rows = [(int(y) if i else None, [float(v) for v in s]) for i, (y, s) in enumerate(zip(label, scores))]
    scored = spark.createDataFrame(rows, "TARGET int, scores array<double>").repartition(5)
    monkeypatch.setattr(training, "RANKED_ROWS", 60)
    got = training._round_aucs(scored, 11, len(rows))
    assert sorted(got) == [11, 12, 13]
    for place in range(3):
        good, bad = (scores[1:, place][label[1:] == y] for y in (0, 1))
        difference = bad[:, None] - good
        assert got[11 + place] == pytest.approx(((difference > 0) + 0.5 * (difference == 0)).mean(), abs=1e-12)
    assert training._round_aucs(scored.where("TARGET = 0"), 1, len(rows)) == {1: None, 2: None, 3: None}


def test_boosted_trees_equal_sparks_and_can_be_continued(spark):
    """With all columns for every tree, on values few enough that both boosters cut between all of them."""
    from riskweave.operators.boosting import grow_boosted_trees
    from riskweave.operators.models import class_counts, fit_gbt, staged_log_odds

    rng = np.random.default_rng(3)
    X = np.column_stack([rng.integers(0, most, 600) for most in (20, 2, 12, 2, 30)]).astype(float)
    y = (rng.random(600) < 1 / (1 + np.exp(2 - X[:, 0] / 5 - X[:, 1] + X[:, 4] / 15))).astype(int)
    rows = spark.createDataFrame([(i, int(t), Vectors.dense(x)) for i, (x, t) in enumerate(zip(X, y))], ["SK_ID_CURR", "TARGET", "features"])
    rows = with_weights(rows, balanced_weights(class_counts(rows)))

    def grown(part, rounds, *earlier):
        return grow_boosted_trees(part, work_folder(spark, "test-boosted"), rounds, 0.085, 3, 1.0, *earlier)

    trees, weights = grown(rows.repartition(3), 6)
    expected = fit_gbt(rows, work_folder(spark, "test-gbt"), 6, feature_fraction=1.0)
    log_odds, wanted = (staged_log_odds(X, BoostedModel(t, w, 6, 5).arrays()) for t, w in ((trees, weights), expected))
    assert np.allclose(log_odds, wanted, atol=1e-9)
    # in other partitions, and in two goes: the very same trees
    assert grown(rows.repartition(2), 6, grown(rows.coalesce(1), 2)[0]) == (trees, weights)
