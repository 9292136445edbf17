"""The feature recipes against their reference SQL, on generated tables and on odd rows."""

from __future__ import annotations

import pytest

from riskweave.plans import feature_jobs as fj
from riskweave.plans.sql import feature_table_sql
from tests.compare import assert_same_rows

JOBS = {
    "bureau_balance_status_features": fj.bureau_balance_status_job,
    "bureau_credit_enrichment": fj.bureau_credit_enrichment_job,
    "bureau_applicant_features": fj.bureau_applicant_job,
    "previous_application_features": fj.previous_application_job,
    "previous_application_summary": fj.previous_application_summary_job,
    "previous_application_sentinel_cleanup": fj.previous_application_cleanup_job,
    "pos_cash_features": fj.pos_cash_job,
    "card_level_rollup": fj.card_level_job,
    "credit_card_features": fj.credit_card_job,
    "loan_repayment_rollup": fj.loan_repayment_job,
    "installment_features": fj.installment_job,
    "load_applications_clean": fj.load_applications_job,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = fj.applicant_feature_table_job(spark, path)
    assert_same_rows(df, path, feature_table_sql("application_train"))
    assert len(df.columns) == len(spark.read.parquet(f"{path}/application_train.parquet").columns) + 96


def test_scoring_feature_table_matches_sql(spark, sf001):
    assert_same_rows(fj.scoring_feature_table_job(spark, sf001), sf001, feature_table_sql("application_test"))
