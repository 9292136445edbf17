"""Preprocessing fits and the design matrix against their reference SQL over the training feature table."""

from __future__ import annotations

import pytest

from riskweave.plans import model_jobs, preprocess_jobs
from riskweave.plans.sql import reference_sql, training_fit_sql
from tests.compare import assert_same_rows

JOBS = {
    "feature_filter_fit": preprocess_jobs.feature_filter_job,
    "feature_type_split": preprocess_jobs.feature_type_job,
    "median_imputation_fit": preprocess_jobs.median_imputation_job,
    "robust_scaler_fit": preprocess_jobs.robust_scaler_job,
    "categorical_level_catalog": preprocess_jobs.categorical_level_job,
    "woe_encoding_fit": preprocess_jobs.woe_encoding_job,
    "preprocessing_feature_catalog": preprocess_jobs.feature_catalog_job,
    "design_matrix": preprocess_jobs.design_matrix_job,
    "numeric_woe_binning": preprocess_jobs.numeric_woe_binning_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fit_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, path), path, training_fit_sql(name), rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_class_weights_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(model_jobs.class_balance_weights_job(spark, path), path, reference_sql("class_balance_weights"))
