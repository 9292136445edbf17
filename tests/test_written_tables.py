"""Finished tables are found again after a restart, and only for the same inputs and options."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskweave.plans import end_to_end, feature_jobs, modeling
from riskweave.plans.written_tables import find_table, input_versions, record_table
from riskweave.session import work_folder

KEY = "SK_ID_CURR"


@pytest.fixture
def folder(sf001, tmp_path):
    return str(shutil.copytree(sf001, tmp_path / "tables", copy_function=shutil.copyfile))  # writable, unlike the originals


def rows(df):
    return sorted(map(str, df.collect()))


def test_records(spark):
    first, second = work_folder(spark, "one"), work_folder(spark, "two")
    assert find_table(spark, "made", a=1) is None
    for path, n in ((first, 1), (second, 2)):
        spark.range(n).write.parquet(path)
        record_table(spark, "made", path, a=n)
    assert [find_table(spark.newSession(), "made", a=n).count() for n in (1, 2)] == [1, 2]
    assert find_table(spark, "made", a=3) is None and find_table(spark, "other", a=1) is None
    record_table(spark, "made", first + "-moved-away", a=1)
    assert find_table(spark, "made", a=1).count() == 1


def test_versions_follow_files(spark, folder):
    before = input_versions(spark, folder, ["bureau", "application_train"])
    assert input_versions(spark, folder, ["application_train", "bureau"]) == before
    os.utime(os.path.join(folder, "bureau.parquet"), (1, 1))
    after = input_versions(spark, folder, ["bureau", "application_train"])
    assert after["bureau"] != before["bureau"] and after["application_train"] == before["application_train"]


def test_sample_and_training_reuse_the_feature_table_until_inputs_change(spark, folder, monkeypatch):
    table = feature_jobs.applicant_feature_table_job(spark, folder)
    with monkeypatch.context() as patch:
        patch.setattr(modeling, "feature_table", None)  # a rollup would fail
        assert rows(modeling.labelled_features_reused(spark, folder).drop("is_validation")) == rows(table)
        sample = end_to_end.audit_sample(spark, folder, rows=20)
        assert sample.count() == 20 and set(rows(sample)) <= set(rows(table))
        patch.setattr(end_to_end, "exact_sample", None)  # so would a second draw
        assert rows(end_to_end.audit_sample(spark.newSession(), folder, rows=20)) == rows(sample)

    path = os.path.join(folder, "application_train.parquet")
    changed = spark.read.parquet(path).withColumn("AMT_CREDIT", F.lit(1.0)).toPandas()
    changed.to_parquet(path)
    fresh = end_to_end.audit_sample(spark, folder, rows=20)
    assert fresh.select("AMT_CREDIT").distinct().collect() == [(1.0,)]
