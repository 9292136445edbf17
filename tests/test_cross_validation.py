"""Fold reports and the search for boosting settings, with few rounds, against fits made one by one."""

from __future__ import annotations

from functools import partial
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from riskweave.plans import end_to_end
from riskweave.plans.bundle import Bundle
from riskweave.plans.training import fit_boosted_model
from riskweave.sources.tables import load_table

KEY = "SK_ID_CURR"


@pytest.fixture(scope="module")
def folds(spark, sf001):
    return end_to_end.cross_validation_folds(spark, sf001, 3)


def test_folds_share_out_all_applicants(spark, sf001, folds):
    applicants = load_table(spark, sf001, "application_train").count()
    sizes = folds.designs.groupBy("left_out", "fold").agg(F.count("*").alias("n"), F.countDistinct(KEY).alias("ids")).collect()
    assert len(sizes) == 9 and all(r["n"] == r["ids"] for r in sizes)
    assert {k: sum(r["n"] for r in sizes if r["left_out"] == k) for k in (1, 2, 3)} == dict.fromkeys((1, 2, 3), applicants)
    held = folds.designs.where("is_validation is null").select("fold", "left_out").distinct().collect()
    assert sorted(map(tuple, held)) == [(1, 1), (2, 2), (3, 3)]


def test_search_reports_fold_means_and_saves_the_best(spark, sf001, folds, monkeypatch):
    monkeypatch.setattr(end_to_end, "fit_boosted_model", partial(fit_boosted_model, max_rounds=3))
    monkeypatch.setattr(end_to_end, "cross_validation_folds", lambda *_: folds)
    report, path = end_to_end.tune_boosted_model(spark, sf001, depths=(1, 3), rates=(0.085,), folds=3)
    rows = {r["max_depth"]: r for r in report.collect()}
    aucs = [r["auc"] for r in end_to_end.cross_validated_auc_boosted_job(spark, sf001, 3).collect()]
    assert rows[3]["mean_auc"] == pytest.approx(mean(aucs), abs=1e-6)
    assert rows[3]["sd_auc"] == pytest.approx(stdev(aucs), abs=1e-6)
    best = max(rows.values(), key=lambda r: (r["mean_auc"], -r["max_depth"]))
    assert [r["max_depth"] for r in rows.values() if r["is_best"]] == [best["max_depth"]]
    model = Bundle.load(spark, path).model
    assert max(len(tree) for tree in model.trees) <= 2 ** (best["max_depth"] + 1) - 1
