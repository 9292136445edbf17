"""Small cases worked out by hand from the feature rules, including nulls, zeros and caps."""

from __future__ import annotations

import pytest

from riskweave.operators import history_features as hf


def test_instalment_rollup_by_hand(spark):
    rows = [
        (1, 10, 1.0, 1, -100.0, -105.0, 100.0, 100.0),
        (1, 10, 1.0, 2, -70.0, -39.0, 100.0, 50.0),
        (1, 10, 2.0, 3, -40.0, None, 100.0, None),
        (1, 11, 1.0, 1, -20.0, -20.0, 0.0, 10.0),
        (1, 11, 1.0, 2, -10.0, -9.0, 10.0, 100.0),
    ]
    df = spark.createDataFrame(
        rows,
        "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    r = hf.installment_features(df).first()
    assert r["CLIENT_INST_SK_ID_PREV_COUNT"] == 2
    assert r["CLIENT_INST_LOAN_NUM_INSTALMENT_VERSION_NUNIQUE_SUM"] == 3
    assert r["CLIENT_INST_LOAN_PAYMENT_DELAY_MAX_MAX"] == 365
    assert r["CLIENT_INST_LOAN_PAYMENT_DELAY_MEAN_MEAN"] == pytest.approx(65.416667, abs=1e-6)
    assert r["CLIENT_INST_LOAN_PAYMENT_FRACTION_MIN_MIN"] == 0
    assert r["CLIENT_INST_LOAN_IS_LATE_SUM_SUM"] == 3
    assert r["CLIENT_INST_LOAN_IS_SEVERE_LATE_SUM_SUM"] == 2
    assert r["CLIENT_INST_LOAN_IS_UNDERPAID_SUM_SUM"] == 2
    assert r["CLIENT_INST_LOAN_IS_MISSED_PAYMENT_SUM_SUM"] == 1


def test_card_rollup_by_hand(spark):
    rows = [
        (1, 20, -2, 500.0, 1000.0, None, 0),
        (1, 20, -1, 2000.0, 1000.0, 300.0, 31),
        (1, 21, -1, 100.0, 0.0, None, 30),
    ]
    df = spark.createDataFrame(
        rows,
        "SK_ID_CURR long, SK_ID_PREV long, MONTHS_BALANCE long, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, SK_DPD_DEF long",
    )
    r = hf.credit_card_features(df).first()
    assert r["CLIENT_SK_ID_PREV_COUNT"] == 2
    assert r["CLIENT_CARD_MONTHS_BALANCE_SIZE_SUM"] == 3
    assert r["CLIENT_CARD_CC_UTILIZATION_MAX_MAX"] == 1.5
    assert r["CLIENT_CARD_CC_UTILIZATION_MEAN_MEAN"] == pytest.approx(1.0)
    assert r["CLIENT_CARD_CC_ATM_DRAWING_RATIO_MAX_MAX"] == pytest.approx(0.3)
    assert r["CLIENT_CARD_CC_IS_LATE_SUM_SUM"] == 2
    assert r["CLIENT_CARD_CC_IS_SEVERE_LATE_SUM_SUM"] == 1
    assert r["CLIENT_CARD_AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING_SUM_SUM"] == 2


def test_bureau_rollup_and_merge_by_hand(spark):
    bureau = spark.createDataFrame(
        [
            (100, 1, "Active", -179, 31199.0, 1000.0, 400.0, None),
            (101, 1, "Closed", -180, -30.0, 3000.0, None, 5.0),
            (102, 2, "Closed", -900, None, 0.0, None, 0.0),
        ],
        "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, DAYS_CREDIT long, DAYS_CREDIT_ENDDATE double, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_MAX_OVERDUE double",
    )
    months = spark.createDataFrame(
        [(100, 0, "0"), (100, -1, "2"), (100, -2, "X"), (100, -3, "C")],
        "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string",
    )
    spine = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    merged = {r["SK_ID_CURR"]: r for r in hf.merge_features(spine, [hf.bureau_applicant_features(bureau, months)]).collect()}
    a1, a2, a3 = merged[1], merged[2], merged[3]
    assert a1["BUREAU_SK_ID_BUREAU_COUNT"] == 2
    assert a1["BUREAU_RECENT_LOAN_FLAG_SUM"] == 1
    assert a1["BUREAU_IS_OPEN_ENDED_CREDIT_SUM"] == 1
    assert a1["BUREAU_DAYS_CREDIT_ENDDATE_MAX"] == -30
    assert a1["BUREAU_HAS_BEEN_OVERDUE_MAX"] == 1
    assert a1["BUREAU_DEBT_CREDIT_RATIO"] == pytest.approx(0.1)
    assert a1["BUREAU_ACTIVE_DEBT_RATIO"] == pytest.approx(0.4)
    assert a1["BUREAU_BUREAU_BAL_STATUS_NUMERIC_MEAN_MEAN"] == pytest.approx(0.5)
    assert a2["BUREAU_AMT_CREDIT_SUM_DEBT_SUM"] == 0
    assert a2["BUREAU_AMT_CREDIT_SUM_DEBT_MEAN"] is None
    assert a2["BUREAU_DEBT_CREDIT_RATIO"] is None and a2["BUREAU_ACTIVE_DEBT_RATIO"] is None
    assert a2["BUREAU_BUREAU_BAL_MONTHS_BALANCE_SIZE_SUM"] == 0
    assert a2["BUREAU_BUREAU_BAL_MONTHS_BALANCE_SIZE_MEAN"] is None
    assert all(a3[c] is None for c in a3.asDict() if c != "SK_ID_CURR")
    assert len(a3.asDict()) == 35


def test_select_applicants(spark):
    from riskweave.sources.tables import select_applicants

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "SK_ID_CURR long, v string")
    ids = spark.createDataFrame([(2,), (2,), (9,)], "SK_ID_CURR long")
    assert [r["v"] for r in select_applicants(df, ids).collect()] == ["b"]
