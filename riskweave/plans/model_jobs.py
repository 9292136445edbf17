"""Jobs that fit, score, evaluate and explain the default models."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import explain as ex
from riskweave.operators.drivers import strongest_drivers, with_descriptions
from riskweave.operators.glossary import describe_columns, parse_feature_dictionary
from riskweave.operators.metrics import exact_auc, threshold_decisions
from riskweave.operators.models import (
    FEATURES,
    INTERCEPT,
    LABEL,
    BoostedModel,
    PiecewiseModel,
    balanced_weights,
    class_counts,
    impurity_importances,
    leaf_expression,
    leaf_paths,
)
from riskweave.operators.sampling import exact_sample
from riskweave.plans.bundle import Bundle
from riskweave.plans.modeling import FEATURE_INPUTS, KEY, ModelingData, prepare
from riskweave.plans.training import fit_model, fit_piecewise_model, learning_curve
from riskweave.plans.written_tables import input_versions, record_table
from riskweave.session import work_folder
from riskweave.sources.tables import load_table

SHAP_SAMPLE = 10_000
SEED = 42


# --- class weights and the logistic baseline ----------------------------------------------


def class_balance_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over all labelled applicants."""
    counts = class_counts(load_table(spark, folder, "application_train"))
    weights = balanced_weights(counts)
    return spark.createDataFrame(
        [(c, counts[c], weights[c]) for c in sorted(counts)], "TARGET int, rows bigint, weight double"
    )


def _logistic(spark, folder, use_woe=False):
    md = prepare(spark, folder, use_woe=use_woe)
    return md, fit_model(md, "logistic").model


def logistic_default_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the balanced L2 logistic baseline."""
    md, eq = _logistic(spark, folder)
    Bundle("logistic", md.feature_filter, md.preprocessor, md.names, eq).save(spark, work_folder(spark, "bundle"))
    return ex.coefficient_table(spark, md.names, eq)


def logistic_coefficient_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic coefficients by magnitude, written as a headed CSV report too."""
    md, eq = _logistic(spark, folder)
    report = ex.rank_by_magnitude(ex.coefficient_table(spark, md.names, eq, with_intercept=False), "coefficient")
    report.coalesce(1).write.option("header", True).csv(work_folder(spark, "coefficient-report"))
    return report


def linear_feature_impacts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and feature, coefficient times preprocessed value."""
    md, eq = _logistic(spark, folder)
    return ex.linear_impacts(md.design, md.names, eq)


# --- segmentation tree and piecewise model ------------------------------------------------


def _piecewise(spark, folder) -> tuple[ModelingData, PiecewiseModel]:
    md = prepare(spark, folder)
    return md, fit_model(md, "piecewise").model


def segment_tree_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of the segmentation tree: rows, default rate and path."""
    return _segments(spark, *_piecewise(spark, folder))


def _segments(spark, md, pw) -> DataFrame:
    paths = leaf_paths(pw.nodes, md.names)
    stats = (
        md.train()
        .select(leaf_expression(pw.nodes, F.col(FEATURES)).cast("int").alias("leaf"), F.col(LABEL))
        .groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("default_rate"))
    )
    path_df = spark.createDataFrame(list(paths.items()), "leaf int, path string")
    return stats.join(path_df, "leaf").select("leaf", "rows", "default_rate", "path")


def small_segments_job(spark: SparkSession, folder: str, least_share: float = 0.05) -> DataFrame:
    """The segmentation tree with leaves of at least `least_share` of the training rows, so that segments can be compared.

    Each leaf gets its own equation. The tree's importances and both leaf comparisons are written as headed CSV reports.
    """
    md = prepare(spark, folder)
    least_rows = math.ceil(least_share * md.train().count() - 1e-9)
    pw = fit_piecewise_model(md.train(), least_rows, fallback=fit_model(md, "logistic").model)
    output = work_folder(spark, "segment-reports")
    for report in (segment_tree_importances, leaf_comparison, leaf_ten_feature_comparison):
        report(spark, md, pw).coalesce(1).write.option("header", True).csv(os.path.join(output, report.__name__))
    return _segments(spark, md, pw)


def segment_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The segment leaf of every labelled applicant."""
    md, pw = _piecewise(spark, folder)
    return md.design.select(KEY, pw.leaf(F.col(FEATURES)).cast("int").alias("leaf"))


def _piecewise_rows(spark, md, pw) -> DataFrame:
    leaves = sorted({n.id for n in pw.nodes if n.left < 0})
    rows = []
    for lf in leaves:
        eq = pw.leaves.get(lf, pw.fallback)
        fallback = lf not in pw.leaves
        rows += [(lf, f, float(c), fallback) for f, c in zip(md.names, eq.coefficients)]
        rows.append((lf, INTERCEPT, float(eq.intercept), fallback))
    return spark.createDataFrame(rows, "leaf int, feature string, coefficient double, is_fallback boolean")


def piecewise_segment_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-leaf logistic equations, with the fallback for single-class leaves."""
    md, pw = _piecewise(spark, folder)
    Bundle("piecewise", md.feature_filter, md.preprocessor, md.names, pw).save(spark, work_folder(spark, "bundle"))
    return _piecewise_rows(spark, md, pw)


def piecewise_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled applicant scored with its own segment's equation."""
    md, pw = _piecewise(spark, folder)
    feats = F.col(FEATURES)
    return md.design.select(
        KEY, pw.leaf(feats).cast("int").alias("leaf"), (1.0 / (1.0 + F.exp(-pw.margin(feats)))).alias("probability")
    )


def segment_coefficient_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each fitted leaf's coefficients by magnitude (fallback leaves left out)."""
    md, pw = _piecewise(spark, folder)
    rows = _piecewise_rows(spark, md, pw).where(~F.col("is_fallback") & (F.col("feature") != INTERCEPT))
    return ex.rank_by_magnitude(rows.drop("is_fallback"), "coefficient", ["leaf"])


def segment_tree_importances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 features of the segmentation tree by impurity importance."""
    return segment_tree_importances(spark, *_piecewise(spark, folder))


def segment_tree_importances(spark: SparkSession, md: ModelingData, pw: PiecewiseModel) -> DataFrame:
    imp = impurity_importances(pw.nodes, md.names)
    ranked = sorted(((f, v) for f, v in imp.items() if v > 0), key=lambda x: (-x[1], x[0]))[:15]
    return spark.createDataFrame([(f, v, i) for i, (f, v) in enumerate(ranked, 1)], "feature string, importance double, rank int")


def _first_two_leaves(spark, md, pw):
    report = ex.rank_by_magnitude(
        _piecewise_rows(spark, md, pw).where(~F.col("is_fallback") & (F.col("feature") != INTERCEPT)).drop("is_fallback"),
        "coefficient",
        ["leaf"],
    )
    return sorted(pw.leaves)[:2], report


def leaf_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first two fitted leaves on the union of their top five features."""
    return leaf_comparison(spark, *_piecewise(spark, folder))


def leaf_comparison(spark: SparkSession, md: ModelingData, pw: PiecewiseModel) -> DataFrame:
    leaves, report = _first_two_leaves(spark, md, pw)
    empty = spark.createDataFrame([], "segment string, feature string, coefficient double")
    if len(leaves) < 2:
        return empty
    both = report.where(F.col("leaf").isin(leaves))
    top = both.where(F.col("rank") <= 5).select("feature").distinct()
    return both.join(top, "feature", "left_semi").select(
        F.concat(F.lit("Leaf "), F.col("leaf").cast("string")).alias("segment"), "feature", "coefficient"
    )


def leaf_ten_feature_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first leaf's ten strongest features, with the second leaf's coefficients for them."""
    return leaf_ten_feature_comparison(spark, *_piecewise(spark, folder))


def leaf_ten_feature_comparison(spark: SparkSession, md: ModelingData, pw: PiecewiseModel) -> DataFrame:
    leaves, report = _first_two_leaves(spark, md, pw)
    if len(leaves) < 2:
        return spark.createDataFrame([], "segment string, feature string, coefficient double")
    top = report.where((F.col("leaf") == leaves[0]) & (F.col("rank") <= 10)).select("feature")
    return report.where(F.col("leaf").isin(leaves)).join(top, "feature", "left_semi").select(
        F.concat(F.lit("Leaf "), F.col("leaf").cast("string")).alias("segment"), "feature", "coefficient"
    )


def segment_feature_impacts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and feature, the impact under the applicant's own segment equation."""
    md, pw = _piecewise(spark, folder)
    return ex.segment_impacts(md.design, md.names, pw)


# --- boosted trees ------------------------------------------------------------------------


def _boosted(spark, folder) -> tuple[ModelingData, BoostedModel]:
    md = prepare(spark, folder)
    return md, fit_model(md, "boosted").model


def boosted_tree_default_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validation probabilities of the early-stopped boosted trees."""
    md, bm = _boosted(spark, folder)
    bundle = Bundle("boosted", md.feature_filter, md.preprocessor, md.names, bm)
    bundle.save(spark, work_folder(spark, "bundle"))
    return bundle.score_design(md.valid()).select(KEY, "probability")


def boosting_learning_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation AUC per boosting round, and the round kept."""
    md, bm = _boosted(spark, folder)
    rows = [(r, t, v, r == bm.rounds) for r, t, v in learning_curve(md.design, bm)]
    return spark.createDataFrame(rows, "round int, train_auc double, valid_auc double, is_best boolean")


def tree_shap_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley contributions of every feature to every labelled applicant's boosted log-odds."""
    md, bm = _boosted(spark, folder)
    return ex.tree_shap(md.design, bm, md.names)


def global_shap_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean |Shapley value| over a seeded sample of up to 10,000 applicants."""
    md, bm = _boosted(spark, folder)
    sample = exact_sample(md.design, KEY, SHAP_SAMPLE, SEED)
    shap = ex.tree_shap(sample, bm, md.names)
    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    return ex.rank_by_magnitude(agg, "mean_abs_shap")


# --- scoring and evaluation ---------------------------------------------------------------


# The model type of the default bundle: boosted trees.
DEFAULT_MODEL = "boosted"


def _fitted_bundle(spark, folder, model_type=DEFAULT_MODEL, use_woe=False) -> tuple[ModelingData, Bundle]:
    md = prepare(spark, folder, use_woe=use_woe)
    return md, fit_model(md, model_type)


def score_labelled_applicants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled applicant scored by a saved and reloaded bundle, with its holdout flag."""
    md, bundle = _fitted_bundle(spark, folder)
    path = work_folder(spark, "bundle")
    bundle.save(spark, path)
    reloaded = Bundle.load(spark, path)
    scored = reloaded.score(md.features, extra=(LABEL, "is_validation"))
    return scored.select(KEY, LABEL, "probability", "is_validation")


def holdout_roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the validation scores."""
    scores = score_labelled_applicants_job(spark, folder)
    return exact_auc(scores.where(F.col("is_validation")), "probability", LABEL)


def threshold_decision_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decision outcomes at thresholds 0.00 to 1.00 over all scored labelled applicants."""
    return threshold_decisions(score_labelled_applicants_job(spark, folder), "probability", LABEL)


def contribution_additivity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept plus linear impacts against each applicant's model log-odds."""
    md, eq = _logistic(spark, folder)
    bundle = Bundle("logistic", md.feature_filter, md.preprocessor, md.names, eq)
    impacts = ex.linear_impacts(md.design, md.names, eq)
    scores = bundle.score_design(md.design).select(KEY, "log_odds")
    base = md.design.select(KEY, F.lit(float(eq.intercept)).alias("base"))
    return ex.additivity(impacts, base, scores)


def feature_descriptions(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    glossary = parse_feature_dictionary(load_table(spark, folder, "feature_dictionary"))
    return describe_columns(spark, names, glossary)


def top_risk_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each applicant's ten strongest signed drivers under the logistic model, with descriptions."""
    md, eq = _logistic(spark, folder)
    drivers = with_descriptions(strongest_drivers(md.design, eq, md.names), feature_descriptions(spark, folder, md.names))
    direction = F.when(F.col("impact") > 0, F.lit("raises risk")).otherwise(F.lit("lowers risk"))
    return drivers.select(KEY, "rank", "feature", "impact", direction.alias("direction"), "description")


def audit_inputs(spark: SparkSession, folder: str, model_type: str, threshold: float) -> dict:
    """What an audit table is made from; the glossary counts, since its descriptions are part of it."""
    inputs = input_versions(spark, folder, (*FEATURE_INPUTS, "feature_dictionary"))
    return {"inputs": inputs, "model_type": model_type, "threshold": threshold}


def applicant_audit_job(spark: SparkSession, folder: str, model_type: str = DEFAULT_MODEL, threshold: float = 0.5) -> DataFrame:
    """Audit rows: score, decision, correctness, segment and the ten strongest drivers, written for lookups.

    Files are sorted by applicant and carry a Bloom filter on the id, so that a lookup reads little of them.
    """
    md, bundle = _fitted_bundle(spark, folder, model_type)
    drivers = strongest_drivers(md.design, bundle.model, md.names, keep=(LABEL,))
    decision = F.when(F.col("probability") >= F.lit(threshold), F.lit("Default")).otherwise(F.lit("Good Payer"))
    audit = (
        with_descriptions(drivers, feature_descriptions(spark, folder, md.names))
        .withColumn("decision", decision)
        .withColumn("correct", (F.col("decision") == "Default") == (F.col(LABEL) == 1))
        .select(KEY, "probability", "decision", "correct", "segment", "rank", "feature", "scaled_value", "weight", "impact", "description")
    )
    made_from = audit_inputs(spark, folder, model_type, threshold)
    path = work_folder(spark, "audit")
    audit.sortWithinPartitions(KEY, "rank").write.option(f"parquet.bloom.filter.enabled#{KEY}", True).parquet(path)
    record_table(spark, "audit", path, **made_from)
    return spark.read.parquet(path)
