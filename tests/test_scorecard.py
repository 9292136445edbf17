"""Scorecard and drift against direct calculations on small made-up rows, and the jobs on the provided tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators.scorecard import fit_scorecard, population_drift
from riskweave.plans import preprocess_jobs, scorecard_jobs
from riskweave.plans.modeling import labelled_features_reused

SCHEMA = "id long, TARGET int, age double, noise double, kind string"


def made_up_rows(spark, n=400, seed=3, shift=0.0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        age = None if i % 17 == 0 else float(rng.integers(20, 70) + shift)
        kind = rng.choice(["a", "b", "it's, odd"]) if i % 11 else None
        risk = 0.1 + 0.5 * ((age or 30) < 40) + 0.3 * (kind == "b")
        rows.append((i, int(rng.random() < risk), age, float(i % 2), None if kind is None else str(kind)))
    rows.append((n, 0, 50.0, 0.0, "once"))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_scorecard_is_the_penalised_minimiser_on_weights_of_evidence(spark):
    rows, df = made_up_rows(spark)
    card = fit_scorecard(df, ["age", "noise"], ["kind"])
    assert list(card.woe) == ["age", "kind"]  # noise tells nothing
    assert set(card.woe["kind"]) == {"a", "b", "it's, odd", "missing", "once"} and card.woe["kind"]["once"] == 0.0

    y = np.array([r[1] for r in rows])
    ages = np.array([np.nan if r[2] is None else r[2] for r in rows])
    cuts = np.unique(np.quantile(ages[~np.isnan(ages)], np.arange(1, 10) / 10))
    bins = [0 if np.isnan(a) else int(np.searchsorted(cuts, a)) + 1 for a in ages]
    kinds = ["missing" if r[4] is None else r[4] for r in rows]

    def woe(groups):
        pos, neg = Counter(g for g, t in zip(groups, y) if t), Counter(g for g, t in zip(groups, y) if not t)
        p, n = y.sum() + 2, (1 - y).sum() + 2
        return {g: math.log((pos[g] + 1) / p / ((neg[g] + 1) / n)) for g in set(groups)}

    by_age, by_kind = woe(bins), woe(kinds) | {"once": 0.0}
    assert card.woe["age"] == pytest.approx({str(g): w for g, w in by_age.items()})
    x = np.array([[by_age[b], by_kind[k], 1.0] for b, k in zip(bins, kinds)])
    weights = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    beta = np.array([*card.equation.coefficients, card.equation.intercept])
    gradient = x.T @ (weights * (1 / (1 + np.exp(-x @ beta)) - y)) + beta * [1, 1, 0]
    assert np.abs(gradient).max() < 1e-7

    points = {(c, b): p for c, b, *_, p in card.points()}
    for (i, *_), b, k, r in zip(rows, bins, kinds, card.score(df, "id").orderBy("id").collect()):
        assert r["log_odds"] == pytest.approx(points["(intercept)", ""] + points["age", str(b)] + points["kind", k], abs=1e-12)
    with pytest.raises(ValueError):
        fit_scorecard(df.where("TARGET = 0"), ["age"], ["kind"])


def test_drift_matches_a_direct_count(spark):
    old_rows, old = made_up_rows(spark)
    new_rows, new = made_up_rows(spark, 150, seed=8, shift=9.0)
    new_rows += [(900, 0, 1.0, 1.0, "new"), (901, 0, 1.0, 1.0, "new")]
    new = spark.createDataFrame(new_rows, SCHEMA)
    got = {r["column_name"]: r for r in population_drift(old, new, ["age", "noise"], ["kind"]).collect()}
    a, b = (Counter("missing" if r[4] is None else r[4] for r in rows) for rows in (old_rows, new_rows))
    k = len(a | b)
    shares = [((a[g] + 1) / (len(old_rows) + k), (b[g] + 1) / (len(new_rows) + k)) for g in a | b]
    assert got["kind"]["psi"] == pytest.approx(sum((n - o) * math.log(n / o) for o, n in shares))
    assert got["kind"]["unseen_rows"] == 2 and got["age"]["unseen_rows"] is None
    assert got["kind"]["new_missing"] == pytest.approx(sum(r[4] is None for r in new_rows) / len(new_rows))
    assert got["age"]["labelled_missing"] == pytest.approx(sum(r[2] is None for r in old_rows) / len(old_rows))
    assert got["age"]["psi"] > 0.1 > got["noise"]["psi"] >= 0
    same = population_drift(old, old, ["age", "noise"], ["kind"]).collect()
    assert all(r["psi"] == pytest.approx(0, abs=1e-12) for r in same)
    empty = population_drift(old, old.limit(0), ["age"], ["kind"]).collect()
    assert all(r["new_missing"] is None and r["psi"] >= 0 for r in empty)


def test_jobs_agree_with_the_binning_reports(spark, sf001):
    card, output = scorecard_jobs.woe_scorecard(spark, sf001)
    bins = preprocess_jobs.numeric_woe_binning_job(spark, sf001)
    kept = {(r["column_name"], str(r["bin"])): r["woe"] for r in bins.where("keep").collect()}
    rows = {(r["column_name"], r["bin"]): r for r in card.collect()}
    levels = {(r["column_name"], r["level"]): r["woe"] for r in preprocess_jobs.woe_encoding_job(spark, sf001).collect()}
    numeric = {r["column_name"] for r in bins.select("column_name").distinct().collect()}
    assert {k for k in rows if k[0] in numeric} == set(kept)
    for key, row in rows.items():
        if key[0] != "(intercept)":
            assert row["woe"] == pytest.approx(kept[key] if key in kept else levels[key], abs=1e-12)
    auc = spark.read.option("header", True).csv(os.path.join(output, "holdout_auc")).first()["auc"]
    features = labelled_features_reused(spark, sf001)
    learned = features.where("not is_validation").drop("is_validation")
    columns = pp.feature_types(learned, pp.fit_feature_filter(learned).kept(learned))
    held = fit_scorecard(learned, *columns).score(features.where("is_validation"), "TARGET").collect()
    good, bad = (np.array([r["log_odds"] for r in held if r["TARGET"] == t]) for t in (0, 1))
    difference = bad[:, None] - good
    assert float(auc) == pytest.approx(((difference > 0) + 0.5 * (difference == 0)).mean())
    drift = scorecard_jobs.scoring_population_drift_job(spark, sf001)
    assert drift.count() == preprocess_jobs.feature_type_job(spark, sf001).count()
    assert drift.where(F.col("psi") < 0).count() == 0
