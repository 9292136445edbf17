"""A fitted bundle saved, reloaded and replayed gives the same scores; a missing bundle fails."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskweave.plans.bundle import Bundle, check_model_type
from riskweave.plans.modeling import KEY, prepare
from riskweave.plans.training import fit_model


def test_roundtrip_and_missing(spark, sf001):
    md = prepare(spark, sf001)
    bundle = fit_model(md, "piecewise")
    path = os.path.join(tempfile.mkdtemp(prefix="bundle-"), "bundle")
    bundle.save(spark, path)
    again = Bundle.load(spark.newSession(), path)
    a = {r[KEY]: r["probability"] for r in bundle.score(md.features).collect()}
    b = {r[KEY]: r["probability"] for r in again.score(md.features).collect()}
    assert a.keys() == b.keys() and len(a) == md.features.count()
    assert all(abs(a[k] - b[k]) <= 1e-12 * max(1.0, abs(a[k])) for k in a)
    with pytest.raises(Exception):
        Bundle.load(spark, path + "-missing")
    with pytest.raises(ValueError):
        check_model_type("forest")


def test_unseen_levels_score(spark, sf001):
    md = prepare(spark, sf001)
    bundle = fit_model(md, "logistic")
    odd = md.features.withColumn("NAME_INCOME_TYPE", F.lit("a level never seen in training"))
    scores = bundle.score(odd).select("probability").collect()
    assert all(0.0 <= r[0] <= 1.0 for r in scores)


def test_shapley_values_add_up_to_log_odds(spark, sf001):
    from riskweave.operators.explain import tree_shap

    md = prepare(spark, sf001)
    bundle = fit_model(md, "boosted")
    shap = tree_shap(md.design, bundle.model, md.names)
    sums = shap.groupBy(KEY).agg(F.sum("shap").alias("s"), F.first("base_value").alias("b"))
    scores = bundle.score_design(md.design).select(KEY, "log_odds")
    gaps = sums.join(scores, KEY).select(F.abs(F.col("b") + F.col("s") - F.col("log_odds")).alias("gap"))
    assert gaps.count() == md.design.count()
    assert gaps.agg(F.max("gap")).first()[0] <= 1e-6
