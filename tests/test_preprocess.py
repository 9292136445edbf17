"""Fitted preprocessing on small frames with known statistics, names and encodings."""

from __future__ import annotations

import math

import pytest

from riskweave.operators import preprocess as pp


def _frame(spark):
    rows = [
        (1, 1, 1.0, "A", 7.0, 5.0, "y z"),
        (2, 1, 2.0, "A", 7.0, 5.0, None),
        (3, 0, 3.0, "A", None, 5.0, "x"),
        (4, 0, 4.0, "B", 7.0, 5.0, "x"),
        (5, 0, 10.0, "B", 7.0, 5.0, "x"),
        (6, 0, 50.0, "B", 7.0, 5.0, "x"),
        (7, 0, None, "B", 7.0, 5.0, "x"),
        (8, 1, None, "C", 7.0, 5.0, "x"),
    ]
    return spark.createDataFrame(
        rows,
        "SK_ID_CURR long, TARGET int, AMT double, KIND string, CONST_WITH_NULL double, APARTMENTS_AVG double, "
        "SUITE_TYPE string",
    )


def test_filter_drops_suffix_and_constants(spark):
    ff = pp.fit_feature_filter(_frame(spark))
    assert ff.drops == [("CONST_WITH_NULL", "constant"), ("APARTMENTS_AVG", "suffix")]
    assert "SUITE_TYPE" not in ff.dropped


def test_statistics_encodings_and_names(spark):
    df = _frame(spark)
    pre = pp.Preprocessor().fit(df)
    m = pre.model
    assert m.numeric == ["AMT"] and m.categorical == ["KIND", "SUITE_TYPE"]
    assert m.medians["AMT"] == pytest.approx(3.5)
    assert m.null_counts["AMT"] == 2
    # imputed values: 1, 2, 3, 4, 10, 50, 3.5, 3.5
    q1, centre, q3, scale = m.scaler["AMT"]
    assert (q1, centre, q3) == pytest.approx((2.75, 3.5, 5.5))
    assert scale == pytest.approx(2.75)
    # the indicator has two ones among eight rows; its IQR is 0.25, so it is scaled by it
    assert m.scaler["missingindicator_AMT"] == pytest.approx((0.0, 0.0, 0.25, 0.25))
    assert pp.Preprocessor().fit(df).model.feature_names == [
        "num__AMT",
        "num__missingindicator_AMT",
        "cat__KIND_A",
        "cat__KIND_B",
        "cat__KIND_C",
        "cat__SUITE_TYPE_missing",
        "cat__SUITE_TYPE_x",
        "cat__SUITE_TYPE_y_z",
        "cat__missingindicator_SUITE_TYPE_False",
        "cat__missingindicator_SUITE_TYPE_True",
    ]
    out = {r["SK_ID_CURR"]: r for r in pre.transform(df).collect()}
    assert out[7]["num__AMT"] == pytest.approx(0.0)
    assert out[6]["num__AMT"] == pytest.approx((50 - 3.5) / 2.75)
    assert out[2]["cat__SUITE_TYPE_missing"] == 1.0 and out[2]["cat__missingindicator_SUITE_TYPE_True"] == 1.0


def test_transform_before_fit_raises(spark):
    with pytest.raises(RuntimeError):
        pp.Preprocessor().transform(_frame(spark))


def test_zero_iqr_keeps_rare_flags():
    q = pp._indicator_quartiles(10, 1)
    assert q == (0.0, 0.0, 0.0)


def test_woe_values():
    # A: 2 positive, 1 negative; B: 4 negative; C: 1 positive; totals P = 3, N = 5
    assert pp.woe_value(2, 1, 3, 5) == pytest.approx(0.741937, abs=1e-6)
    assert pp.woe_value(0, 4, 3, 5) == pytest.approx(-1.272966, abs=1e-6)
    assert pp.woe_value(1, 0, 3, 5) == 0.0


def test_woe_fit_and_unseen_levels(spark):
    rows = [(1, 1, "A"), (2, 1, "A"), (3, 0, "A"), (4, 0, "B"), (5, 0, "B"), (6, 0, "B"), (7, 0, "B"), (8, 1, "C")]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, LEVEL string")
    pre = pp.Preprocessor(use_woe=True).fit(df)
    assert pre.model.woe["LEVEL"]["A"][2] == pytest.approx(math.log((3 / 5) / (2 / 7)))
    unseen = spark.createDataFrame([(9, 0, "Z")], "SK_ID_CURR long, TARGET int, LEVEL string")
    assert pre.transform(unseen).first()["cat__LEVEL"] == 0.0


def test_clean_names():
    assert pp.clean_name('cat__A [b]{c},d:e"f g/h-i') == "cat__A__b__c__d_e_f_g/h-i"


def test_model_roundtrip_json(spark):
    m = pp.Preprocessor().fit(_frame(spark)).model
    again = pp.PreprocessorModel.from_json(m.to_json())
    assert again.feature_names == m.feature_names and again.scaler == m.scaler


def test_levels_that_differ_in_case_or_replaced_characters(spark):
    rows = [(1, 0, "Working"), (2, 1, "working"), (3, 0, "a b"), (4, 1, "a_b"), (5, 0, "a b")]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, KIND string")
    model = pp.fit_preprocessor(df, [], ["KIND"])
    assert model.feature_names == ["cat__KIND_Working", "cat__KIND_a_b", "cat__KIND_a_b_2", "cat__KIND_working"]
    long = pp.to_long(model.transform(df), model.feature_names)
    ones = {(r["SK_ID_CURR"], r["feature"]) for r in long.where("value = 1").collect()}
    assert ones == {
        (1, "cat__KIND_Working"), (2, "cat__KIND_working"), (3, "cat__KIND_a_b"), (4, "cat__KIND_a_b_2"), (5, "cat__KIND_a_b"),
    }
