"""Jobs that expose the fitted preprocessing: drop list, types, statistics, levels and the design matrix.

These fit on every row of the training feature table they are given; the
model jobs fit the same operators on the training part of the holdout only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators.sampling import stratified_split
from riskweave.plans.inputs import training_spine
from riskweave.session import work_folder
from riskweave.plans.modeling import (
    KEY,
    LABEL,
    SEED,
    VALIDATION_SHARE,
    input_snapshot,
    fit_preprocessing,
    labelled_features_reused,
)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table (written once per input snapshot), without the holdout flag."""
    return labelled_features_reused(spark, folder).drop("is_validation")


# Preprocessing fitted on all training rows, by input snapshot and encoding: the
# reports of one fit reuse it.
_FITS: dict[tuple, tuple] = {}


def _fitted(spark: SparkSession, folder: str, use_woe: bool = False):
    features = _features(spark, folder)
    key = (input_snapshot(spark, folder), use_woe)
    if key not in _FITS:
        _FITS[key] = fit_preprocessing(features, use_woe)
    ff, pre = _FITS[key]
    return features, ff, pre


def stratified_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled applicant with its seeded, class-balanced 15% holdout flag."""
    spine = training_spine(spark, folder).select(KEY, LABEL)
    return stratified_split(spine, KEY, LABEL, VALIDATION_SHARE, SEED)


def feature_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns the filter drops, with the reason."""
    ff = pp.fit_feature_filter(_features(spark, folder))
    return spark.createDataFrame(ff.drops, "column_name string, reason string")


def feature_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept feature columns as numeric or categorical, with their position within the kind."""
    features = _features(spark, folder)
    ff = pp.fit_feature_filter(features)
    numeric, categorical = pp.feature_types(features, ff.kept(features))
    rows = [(c, "numeric", i) for i, c in enumerate(numeric, 1)] + [
        (c, "categorical", i) for i, c in enumerate(categorical, 1)
    ]
    return spark.createDataFrame(rows, "column_name string, kind string, position int")


def median_imputation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value and missing-indicator need per numeric feature."""
    _, _, pre = _fitted(spark, folder)
    rows = [(c, pre.medians[c], pre.null_counts[c], pre.null_counts[c] > 0) for c in pre.numeric]
    return spark.createDataFrame(rows, "column_name string, median double, null_count bigint, has_indicator boolean")


def robust_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and spread of each imputed numeric feature and missing indicator."""
    _, _, pre = _fitted(spark, folder)
    names = pre.numeric + [pp.INDICATOR_PREFIX + c for c in pre.numeric if pre.null_counts[c] > 0]
    rows = [(c, *pre.scaler[c]) for c in names]
    return spark.createDataFrame(rows, "column_name string, q1 double, centre double, q3 double, scale double")


def categorical_level_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot levels of each categorical feature and indicator, with training row counts."""
    _, _, pre = _fitted(spark, folder)
    rows = []
    for c in pre.categorical:
        for col in (c, pp.INDICATOR_PREFIX + c):
            for pos, (lv, n) in enumerate(pre.levels.get(col, []), 1):
                rows.append((col, lv, pos, n))
    return spark.createDataFrame(rows, "column_name string, level string, level_position int, rows bigint")


def woe_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of each categorical level."""
    _, _, pre = _fitted(spark, folder, use_woe=True)
    rows = [(c, lv, *pre.woe[c][lv]) for c in pre.categorical for lv, _ in pre.levels[c]]
    return spark.createDataFrame(rows, "column_name string, level string, pos bigint, neg bigint, woe double")


def feature_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model's input columns in order, with generated and source names."""
    _, _, pre = _fitted(spark, folder)
    rows = [(i, dc.name, dc.source) for i, dc in enumerate(pre.columns, 1)]
    return spark.createDataFrame(rows, "ordinal int, feature string, source_column string")


def design_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled applicant's model inputs, one row per (applicant, feature); the fitted state is saved."""
    features, ff, pre = _fitted(spark, folder)
    save_preprocessing(spark, ff, pre, work_folder(spark, "preprocessing"))
    return pp.to_long(pre.transform(features, keep=(KEY,)), pre.feature_names)


def save_preprocessing(spark: SparkSession, ff: pp.FeatureFilterModel, pre: pp.PreprocessorModel, path: str) -> None:
    """Write the drop list and fitted statistics as one JSON text file."""
    import json

    state = json.dumps({"drops": ff.drops, "preprocessor": json.loads(pre.to_json())})
    spark.createDataFrame([(state,)], "value string").coalesce(1).write.text(path)


def numeric_woe_binning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decile weight-of-evidence bins of every kept numeric feature, with information values."""
    from riskweave.operators.binning import numeric_woe_bins

    features = _features(spark, folder)
    ff = pp.fit_feature_filter(features)
    numeric, _ = pp.feature_types(features, ff.kept(features))
    return numeric_woe_bins(features, numeric, LABEL)
