"""Feature recipes: each history table rolled up to one row per key.

Every recipe is a set of row rules (derived columns) followed by one rollup
spec. The two-step recipes aggregate per account first and per applicant
second, so each account weighs the same in the applicant's averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import (
    capped_ratio,
    category_flag,
    clip_upper,
    difference,
    flag,
    null_sentinel,
    presence_flag,
    safe_ratio,
    threshold_flag,
)
from riskweave.operators.rollup import rollup, rollup_columns, subset_ratio
from riskweave.sources.tables import clean_previous_application_days

KEY = "SK_ID_CURR"

# Bureau month statuses: 'C' closed, 'X' unknown, '0'..'5' days-past-due buckets.
STATUS_CLOSED = "C"
STATUS_UNKNOWN = "X"
SEVERE_DPD_STATUSES = ("2", "3", "4", "5")
# Bureau end dates above this many days are placeholders for open-ended credit.
OPEN_ENDED_DAYS = 10000
# A credit opened within this many days before the application is recent.
RECENT_LOAN_DAYS = -180
# Days past due beyond which a delinquency is severe.
SEVERE_LATE_DAYS = 30
# Caps of the ratio features.
APPLICATION_CREDIT_RATIO_CAP = 5
CARD_RATIO_CAP = 1.5
PAYMENT_FRACTION_CAP = 5
# A payment below this fraction of the due amount is an underpayment.
UNDERPAID_FRACTION = 0.99
# Days added to the due day when the payment day is missing.
MISSING_ENTRY_DAYS = 365
# Seller area code that stands for "unknown".
AREA_PLACEHOLDER = -1


# --- bureau_balance → one row per bureau credit -------------------------------------------

BUREAU_BALANCE_SPEC = [
    ("MONTHS_BALANCE", ["min", "max", "size"]),
    ("STATUS_CLOSED", ["sum"]),
    ("STATUS_UNKNOWN", ["mean"]),
    ("STATUS_SEVERE_DPD", ["sum", "max"]),
    ("STATUS_NUMERIC", ["max", "mean"]),
]


def bureau_balance_rows(bureau_balance: DataFrame) -> DataFrame:
    status = F.col("STATUS")
    return bureau_balance.select(
        "SK_ID_BUREAU",
        "MONTHS_BALANCE",
        category_flag(status, STATUS_CLOSED).alias("STATUS_CLOSED"),
        category_flag(status, STATUS_UNKNOWN).alias("STATUS_UNKNOWN"),
        category_flag(status, SEVERE_DPD_STATUSES).alias("STATUS_SEVERE_DPD"),
        F.when(status.isin(STATUS_CLOSED, STATUS_UNKNOWN), F.lit(0))
        .otherwise(F.expr("try_cast(STATUS AS INT)"))
        .alias("STATUS_NUMERIC"),
    )


def bureau_balance_status_features(bureau_balance: DataFrame) -> DataFrame:
    """Nine monthly-status features per bureau credit (BUREAU_BAL_*)."""
    return rollup(bureau_balance_rows(bureau_balance), "SK_ID_BUREAU", BUREAU_BALANCE_SPEC, "BUREAU_BAL")


def bureau_credit_enrichment(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Every bureau row with its credit's monthly summary; credits without months get nulls."""
    return bureau.join(bureau_balance_status_features(bureau_balance), "SK_ID_BUREAU", "left")


# --- bureau → one row per applicant -------------------------------------------------------


def bureau_applicant_features(bureau: DataFrame, bureau_balance: DataFrame | None = None) -> DataFrame:
    """34 bureau features per applicant (16 when no monthly table is given)."""
    df = bureau if bureau_balance is None else bureau_credit_enrichment(bureau, bureau_balance)
    cols = df.columns
    derived = [F.col(c) for c in cols if c != "DAYS_CREDIT_ENDDATE"]
    spec: list[tuple[str, Sequence[str]]] = [
        ("SK_ID_BUREAU", ["count"]),
        ("DAYS_CREDIT", ["mean", "min", "max"]),
        ("AMT_CREDIT_SUM", ["sum", "mean"]),
        ("AMT_CREDIT_SUM_DEBT", ["sum", "mean"]),
    ]
    if "DAYS_CREDIT_ENDDATE" in cols:
        end = F.col("DAYS_CREDIT_ENDDATE")
        open_ended = end > OPEN_ENDED_DAYS
        derived += [
            F.when(~open_ended | end.isNull(), end).alias("DAYS_CREDIT_ENDDATE"),
            flag(open_ended).alias("IS_OPEN_ENDED_CREDIT"),
        ]
        spec += [("DAYS_CREDIT_ENDDATE", ["mean", "max"]), ("IS_OPEN_ENDED_CREDIT", ["sum", "max"])]
    derived.append(threshold_flag(F.col("DAYS_CREDIT"), ">", RECENT_LOAN_DAYS).alias("RECENT_LOAN_FLAG"))
    spec.append(("RECENT_LOAN_FLAG", ["sum"]))
    if "AMT_CREDIT_MAX_OVERDUE" in cols:
        derived.append(threshold_flag(F.col("AMT_CREDIT_MAX_OVERDUE"), ">", 0).alias("HAS_BEEN_OVERDUE"))
        spec.append(("HAS_BEEN_OVERDUE", ["max"]))
    spec += [(c, ["mean", "sum"]) for c in cols if c.startswith("BUREAU_BAL")]

    rows = df.select(*derived).where(F.col(KEY).isNotNull())
    debt, credit = F.col("AMT_CREDIT_SUM_DEBT"), F.col("AMT_CREDIT_SUM")
    ratios = [
        safe_ratio(F.coalesce(F.sum(debt), F.lit(0.0)), F.coalesce(F.sum(credit), F.lit(0.0))).alias(
            "BUREAU_DEBT_CREDIT_RATIO"
        )
    ]
    if "CREDIT_ACTIVE" in cols:
        ratios.append(
            subset_ratio(F.col("CREDIT_ACTIVE") == F.lit("Active"), debt, credit).alias("BUREAU_ACTIVE_DEBT_RATIO")
        )
    return rows.groupBy(KEY).agg(*rollup_columns(spec, "BUREAU"), *ratios)


# --- previous_application → one row per applicant -----------------------------------------

PREVIOUS_APPLICATION_SPEC = [
    ("SK_ID_PREV", ["count"]),
    ("AMT_APPLICATION", ["min", "max", "mean"]),
    ("AMT_CREDIT", ["min", "max", "mean"]),
    ("AMT_DOWN_PAYMENT", ["max", "mean"]),
    ("APPLICATION_CREDIT_RATIO", ["max", "mean"]),
    ("PREV_IS_APPROVED", ["sum", "mean"]),
    ("PREV_IS_REFUSED", ["sum", "mean"]),
    ("PREV_IS_CANCELED", ["sum", "mean"]),
    ("YIELD_HIGH", ["sum", "mean"]),
    ("DAYS_DECISION", ["min", "max", "mean"]),
    ("CNT_PAYMENT", ["max", "mean"]),
    ("NFLAG_INSURED_ON_APPROVAL", ["sum", "mean"]),
    ("AREA_WAS_NEGATIVE", ["mean"]),
    ("HAS_DISBURSEMENT_INFO", ["mean"]),
    ("HAS_DOWN_PAYMENT", ["mean"]),
    ("HAS_INTEREST_RATE", ["mean"]),
    ("SELLERPLACE_AREA", ["max", "median"]),
]


def previous_application_features(previous_application: DataFrame) -> DataFrame:
    """32 features of earlier applications per applicant (PREV_*)."""
    df = clean_previous_application_days(previous_application)
    status = F.col("NAME_CONTRACT_STATUS")
    area = F.col("SELLERPLACE_AREA")
    rows = df.select(
        KEY,
        "SK_ID_PREV",
        "AMT_APPLICATION",
        "AMT_CREDIT",
        "AMT_DOWN_PAYMENT",
        capped_ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT"), APPLICATION_CREDIT_RATIO_CAP).alias(
            "APPLICATION_CREDIT_RATIO"
        ),
        category_flag(status, "Approved").alias("PREV_IS_APPROVED"),
        category_flag(status, "Refused").alias("PREV_IS_REFUSED"),
        category_flag(status, "Canceled").alias("PREV_IS_CANCELED"),
        category_flag(F.col("NAME_YIELD_GROUP"), "high").alias("YIELD_HIGH"),
        "DAYS_DECISION",
        "CNT_PAYMENT",
        "NFLAG_INSURED_ON_APPROVAL",
        flag(area == F.lit(AREA_PLACEHOLDER)).alias("AREA_WAS_NEGATIVE"),
        presence_flag(F.col("DAYS_FIRST_DRAWING")).alias("HAS_DISBURSEMENT_INFO"),
        presence_flag(F.col("AMT_DOWN_PAYMENT")).alias("HAS_DOWN_PAYMENT"),
        presence_flag(F.col("RATE_INTEREST_PRIMARY")).alias("HAS_INTEREST_RATE"),
        null_sentinel(area, AREA_PLACEHOLDER).alias("SELLERPLACE_AREA"),
    )
    return rollup(rows, KEY, PREVIOUS_APPLICATION_SPEC, "PREV")


PREVIOUS_APPLICATION_SUMMARY_SPEC = [
    ("SK_ID_PREV", ["count"]),
    ("AMT_APPLICATION", ["mean", "max"]),
    ("IS_APPROVED", ["mean", "sum"]),
    ("IS_REFUSED", ["mean", "sum"]),
]


def previous_application_summary(previous_application: DataFrame) -> DataFrame:
    """The older seven-feature summary of earlier applications."""
    status = F.col("NAME_CONTRACT_STATUS")
    rows = previous_application.select(
        KEY,
        "SK_ID_PREV",
        "AMT_APPLICATION",
        category_flag(status, "Approved").alias("IS_APPROVED"),
        category_flag(status, "Refused").alias("IS_REFUSED"),
    )
    return rollup(rows, KEY, PREVIOUS_APPLICATION_SUMMARY_SPEC, "PREV")


# --- pos_cash_balance → one row per applicant ---------------------------------------------

POS_CASH_SPEC = [
    ("MONTHS_BALANCE", ["max", "min", "size"]),
    ("SK_DPD_DEF", ["max", "mean"]),
    ("POS_IS_LATE", ["sum", "mean"]),
    ("POS_IS_SEVERE_LATE", ["sum"]),
    ("CNT_INSTALMENT", ["mean", "max"]),
    ("CNT_INSTALMENT_FUTURE", ["mean"]),
    ("POS_IS_COMPLETED", ["sum"]),
    ("POS_IS_ACTIVE", ["sum"]),
]


def pos_cash_features(pos_cash_balance: DataFrame) -> DataFrame:
    """13 delinquency and term features per applicant (POS_*), over all its months."""
    dpd = F.col("SK_DPD_DEF")
    status = F.col("NAME_CONTRACT_STATUS")
    rows = pos_cash_balance.select(
        KEY,
        "MONTHS_BALANCE",
        "SK_DPD_DEF",
        threshold_flag(dpd, ">", 0).alias("POS_IS_LATE"),
        threshold_flag(dpd, ">", SEVERE_LATE_DAYS).alias("POS_IS_SEVERE_LATE"),
        "CNT_INSTALMENT",
        "CNT_INSTALMENT_FUTURE",
        category_flag(status, "Completed").alias("POS_IS_COMPLETED"),
        category_flag(status, "Active").alias("POS_IS_ACTIVE"),
    )
    return rollup(rows, KEY, POS_CASH_SPEC, "POS")


# --- credit_card_balance → per card → per applicant ---------------------------------------

CARD_SPEC = [
    ("MONTHS_BALANCE", ["size"]),
    ("CC_UTILIZATION", ["max", "mean"]),
    ("CC_ATM_DRAWING_RATIO", ["max"]),
    ("CC_IS_LATE", ["sum"]),
    ("CC_IS_SEVERE_LATE", ["sum"]),
    ("AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING", ["sum"]),
]
CARD_CLIENT_SPEC = [
    ("SK_ID_PREV", ["count"]),
    ("CARD_MONTHS_BALANCE_SIZE", ["sum"]),
    ("CARD_CC_UTILIZATION_MAX", ["max"]),
    ("CARD_CC_UTILIZATION_MEAN", ["mean"]),
    ("CARD_CC_ATM_DRAWING_RATIO_MAX", ["max"]),
    ("CARD_CC_IS_LATE_SUM", ["sum"]),
    ("CARD_CC_IS_SEVERE_LATE_SUM", ["sum"]),
    ("CARD_AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING_SUM", ["sum"]),
]


def card_rows(credit_card_balance: DataFrame) -> DataFrame:
    atm = F.col("AMT_DRAWINGS_ATM_CURRENT")
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    dpd = F.col("SK_DPD_DEF")
    return credit_card_balance.select(
        KEY,
        "SK_ID_PREV",
        "MONTHS_BALANCE",
        capped_ratio(F.col("AMT_BALANCE"), limit, CARD_RATIO_CAP).alias("CC_UTILIZATION"),
        clip_upper(safe_ratio(F.coalesce(atm, F.lit(0.0)), limit), CARD_RATIO_CAP).alias("CC_ATM_DRAWING_RATIO"),
        threshold_flag(dpd, ">", 0).alias("CC_IS_LATE"),
        threshold_flag(dpd, ">", SEVERE_LATE_DAYS).alias("CC_IS_SEVERE_LATE"),
        presence_flag(atm, present=False).alias("AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING"),
    )


def card_level_rollup(credit_card_balance: DataFrame) -> DataFrame:
    """Per-card utilisation and lateness summary (CARD_*)."""
    return rollup(card_rows(credit_card_balance), [KEY, "SK_ID_PREV"], CARD_SPEC, "CARD")


def credit_card_features(credit_card_balance: DataFrame) -> DataFrame:
    """Eight card features per applicant (CLIENT_*): per card first, then per applicant."""
    return rollup(card_level_rollup(credit_card_balance), KEY, CARD_CLIENT_SPEC, "CLIENT")


# --- installments_payments → per loan → per applicant -------------------------------------

LOAN_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("PAYMENT_DELAY", ["max", "mean", "sum"]),
    ("PAYMENT_FRACTION", ["mean", "min"]),
    ("IS_LATE", ["sum", "mean"]),
    ("IS_SEVERE_LATE", ["sum"]),
    ("IS_UNDERPAID", ["sum"]),
    ("IS_MISSED_PAYMENT", ["sum"]),
]
LOAN_CLIENT_SPEC = [
    ("SK_ID_PREV", ["count"]),
    ("LOAN_NUM_INSTALMENT_VERSION_NUNIQUE", ["sum"]),
    ("LOAN_PAYMENT_DELAY_MAX", ["max"]),
    ("LOAN_PAYMENT_DELAY_MEAN", ["mean"]),
    ("LOAN_PAYMENT_FRACTION_MIN", ["min"]),
    ("LOAN_IS_LATE_SUM", ["sum"]),
    ("LOAN_IS_SEVERE_LATE_SUM", ["sum"]),
    ("LOAN_IS_UNDERPAID_SUM", ["sum"]),
    ("LOAN_IS_MISSED_PAYMENT_SUM", ["sum"]),
]


def instalment_rows(installments_payments: DataFrame) -> DataFrame:
    """Row rules of the repayment features: fills, delay, paid fraction and flags."""
    paid = F.col("AMT_PAYMENT")
    due_day = F.col("DAYS_INSTALMENT")
    entry_day = F.coalesce(F.col("DAYS_ENTRY_PAYMENT"), due_day + F.lit(MISSING_ENTRY_DAYS))
    delay = difference(entry_day, due_day)
    fraction = capped_ratio(F.coalesce(paid, F.lit(0.0)), F.col("AMT_INSTALMENT"), PAYMENT_FRACTION_CAP)
    return installments_payments.select(
        KEY,
        "SK_ID_PREV",
        "NUM_INSTALMENT_VERSION",
        "DAYS_INSTALMENT",
        delay.alias("PAYMENT_DELAY"),
        fraction.alias("PAYMENT_FRACTION"),
        threshold_flag(delay, ">", 0).alias("IS_LATE"),
        threshold_flag(delay, ">", SEVERE_LATE_DAYS).alias("IS_SEVERE_LATE"),
        threshold_flag(fraction, "<", UNDERPAID_FRACTION).alias("IS_UNDERPAID"),
        presence_flag(paid, present=False).alias("IS_MISSED_PAYMENT"),
    )


def loan_repayment_rollup(installments_payments: DataFrame) -> DataFrame:
    """Per-loan repayment summary (LOAN_*)."""
    return rollup(instalment_rows(installments_payments), [KEY, "SK_ID_PREV"], LOAN_SPEC, "LOAN")


def installment_features(installments_payments: DataFrame) -> DataFrame:
    """Nine repayment features per applicant (CLIENT_INST_*): per loan first, then per applicant."""
    return rollup(loan_repayment_rollup(installments_payments), KEY, LOAN_CLIENT_SPEC, "CLIENT_INST")


# --- the feature table --------------------------------------------------------------------


def merge_features(spine: DataFrame, feature_tables: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each keyed feature table onto the spine, in order.

    The spine's rows are kept as they are; an applicant with no history in a
    table gets null in all of that table's columns, counts included.
    """
    out = spine
    for table in feature_tables:
        out = out.join(table, key, "left")
    return out


def history_feature_tables(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The five applicant-level feature tables, in the order they join the spine."""
    return [
        bureau_applicant_features(tables["bureau"], tables["bureau_balance"]),
        previous_application_features(tables["previous_application"]),
        pos_cash_features(tables["pos_cash_balance"]),
        credit_card_features(tables["credit_card_balance"]),
        installment_features(tables["installments_payments"]),
    ]


def feature_table(spine: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Applications plus 96 history features (bureau, earlier applications, POS, cards, instalments)."""
    return merge_features(spine, history_feature_tables(tables))
