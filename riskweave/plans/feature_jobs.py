"""Jobs that roll the history tables up into applicant features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import history_features as hf
from riskweave.plans.inputs import history_tables, scoring_spine, training_spine
from riskweave.plans.materialize import written
from riskweave.plans.modeling import labelled_features
from riskweave.sources.tables import clean_previous_application_days, load_table


def bureau_balance_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nine monthly-status features per bureau credit."""
    return hf.bureau_balance_status_features(load_table(spark, folder, "bureau_balance"))


def bureau_credit_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau rows with their monthly status summary attached."""
    return hf.bureau_credit_enrichment(load_table(spark, folder, "bureau"), load_table(spark, folder, "bureau_balance"))


def bureau_applicant_job(spark: SparkSession, folder: str) -> DataFrame:
    """34 bureau features per applicant."""
    return hf.bureau_applicant_features(
        load_table(spark, folder, "bureau"), load_table(spark, folder, "bureau_balance")
    )


def previous_application_job(spark: SparkSession, folder: str) -> DataFrame:
    """32 features of earlier applications per applicant."""
    return hf.previous_application_features(load_table(spark, folder, "previous_application"))


def previous_application_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The older seven-feature summary of earlier applications."""
    return hf.previous_application_summary(load_table(spark, folder, "previous_application"))


def previous_application_cleanup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier applications with the 'never' day placeholder nulled."""
    return clean_previous_application_days(load_table(spark, folder, "previous_application"))


def pos_cash_job(spark: SparkSession, folder: str) -> DataFrame:
    """13 POS and cash loan features per applicant."""
    return hf.pos_cash_features(load_table(spark, folder, "pos_cash_balance"))


def card_level_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-card summary, the first step of the card rollup."""
    return hf.card_level_rollup(load_table(spark, folder, "credit_card_balance"))


def credit_card_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight card features per applicant."""
    return hf.credit_card_features(load_table(spark, folder, "credit_card_balance"))


def loan_repayment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-loan repayment summary, the first step of the instalment rollup."""
    return hf.loan_repayment_rollup(load_table(spark, folder, "installments_payments"))


def installment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nine repayment features per applicant."""
    return hf.installment_features(load_table(spark, folder, "installments_payments"))


def applicant_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled applicants with all 96 history features, written for reuse by training, audit and profiling."""
    return labelled_features(spark, folder).drop("is_validation")


def scoring_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants to score with the same 96 history features, written for the scoring job."""
    return written(hf.feature_table(scoring_spine(spark, folder), history_tables(spark, folder)), "scoring-features")


def load_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled application file with declared types and the employment placeholder nulled."""
    return training_spine(spark, folder)


def card_balance_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant, the trend of total card balance over the months before the application."""
    from riskweave.operators.history_signals import balance_trend_slope

    return balance_trend_slope(load_table(spark, folder, "credit_card_balance"))


def decayed_late_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant, a late-payment rate that favours recent instalments."""
    from riskweave.operators.history_signals import decayed_late_rate

    return decayed_late_rate(load_table(spark, folder, "installments_payments"))
