"""Jobs around weights of evidence: the credit scorecard, and how far new applicants have drifted from the labelled ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import preprocess as pp
from riskweave.operators.history_features import feature_table
from riskweave.operators.metrics import exact_auc
from riskweave.operators.scorecard import Scorecard, fit_scorecard, population_drift
from riskweave.plans.inputs import history_tables, scoring_spine
from riskweave.plans.modeling import LABEL, labelled_features_reused
from riskweave.session import work_folder


def _kept_columns(rows: DataFrame) -> tuple[list[str], list[str]]:
    """The numeric and the categorical columns that the feature filter keeps, learned from `rows`."""
    rows = rows.drop("is_validation")
    return pp.feature_types(rows, pp.fit_feature_filter(rows).kept(rows))


def _fitted(rows: DataFrame) -> Scorecard:
    return fit_scorecard(rows, *_kept_columns(rows))


def woe_scorecard(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The scorecard of all labelled applicants, and the folder with it (`scorecard/`) and its holdout AUC (`holdout_auc/`), as headed CSV.

    The AUC is that of a second scorecard, learned without the stratified holdout that it is measured on.
    """
    output = work_folder(spark, "scorecard")
    features = labelled_features_reused(spark, folder)
    held = _fitted(features.where("not is_validation")).score(features.where("is_validation"), LABEL)
    exact_auc(held, "probability", LABEL).write.option("header", True).csv(os.path.join(output, "holdout_auc"))
    card = spark.createDataFrame(
        _fitted(features).points(), "column_name string, bin string, woe double, coefficient double, points double"
    )
    card.coalesce(1).write.option("header", True).csv(os.path.join(output, "scorecard"))
    return card, output


def woe_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every bin and level of the features that tell defaults apart, and the intercept."""
    return woe_scorecard(spark, folder)[0]


def scoring_population_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the applicants to score has moved from the labelled ones (population stability index)."""
    labelled = labelled_features_reused(spark, folder)
    new = feature_table(scoring_spine(spark, folder), history_tables(spark, folder))
    return population_drift(labelled, new, *_kept_columns(labelled))
