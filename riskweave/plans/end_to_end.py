"""End-to-end jobs: train and save a bundle, batch scoring, model comparison, cross-validation,
explanation reports, the audit sample and recursive feature elimination."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from statistics import mean, stdev

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import explain as ex
from riskweave.operators import preprocess as pp
from riskweave.operators.history_features import feature_table
from riskweave.operators.metrics import auc_value, grouped_auc
from riskweave.operators.models import (
    FEATURES,
    LABEL,
    BoostedModel,
    PiecewiseModel,
    fit_logistic,
    fit_logistic_groups,
    impurity_importances,
    with_group_weights,
)
from riskweave.operators.sampling import exact_sample, stratified_folds, stratified_split
from riskweave.plans.bundle import Bundle, check_model_type
from riskweave.plans.inputs import history_tables, scoring_spine, training_spine
from riskweave.plans.materialize import written
from riskweave.plans.modeling import (
    FEATURE_INPUTS,
    KEY,
    VALIDATION_SHARE,
    ModelingData,
    assemble,
    fit_preprocessing,
    labelled_features_reused,
    prepare,
)
from riskweave.plans.training import (
    BOOST_DEPTH,
    BOOST_RATE,
    LOGISTIC_C,
    fit_boosted_model,
    fit_logistic_model,
    fit_model,
    fit_piecewise_model,
    weighted,
)
from riskweave.plans.written_tables import find_table, input_versions, record_table
from riskweave.session import work_folder

AUDIT_SAMPLE_ROWS = 50_000
SHAP_SAMPLE_ROWS = 10_000
RFE_TARGET = 250
RFE_STEP = 0.1
RFE_C = 0.1
SEED = 42
#: Model fits of one search that share the cluster at a time.
CONCURRENT_FITS = 4


# --- reports by model type ----------------------------------------------------------------


def interpretability_reports(
    spark: SparkSession, md: ModelingData, bundle: Bundle, shap: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The report set for the model type: Shapley summary, coefficients, or segment importances and leaves.

    The summary takes its applicants' values from `shap` if all of them have been worked out before.
    """
    m = bundle.model
    names = bundle.selected
    if isinstance(m, BoostedModel):
        sample = exact_sample(md.design, KEY, SHAP_SAMPLE_ROWS, SEED)
        shap = ex.tree_shap(sample, m, names) if shap is None else shap.join(sample.select(KEY), KEY, "left_semi")
        importance = ex.rank_by_magnitude(
            shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap")), "mean_abs_shap"
        )
        return {"global_shap_importance": importance}
    if isinstance(m, PiecewiseModel):
        imp = impurity_importances(m.nodes, names)
        top = sorted(((f, v) for f, v in imp.items() if v > 0), key=lambda x: (-x[1], x[0]))[:15]
        importances = spark.createDataFrame(
            [(f, v, i) for i, (f, v) in enumerate(top, 1)], "feature string, importance double, rank int"
        )
        rows = [(lf, f, float(c)) for lf, eq in sorted(m.leaves.items()) for f, c in zip(names, eq.coefficients)]
        leaf_coef = ex.rank_by_magnitude(
            spark.createDataFrame(rows, "leaf int, feature string, coefficient double"), "coefficient", ["leaf"]
        )
        first_two = sorted(m.leaves)[:2]
        reports = {"segment_tree_importances": importances, "segment_coefficient_report": leaf_coef}
        if len(first_two) == 2:
            both = leaf_coef.where(F.col("leaf").isin(first_two))
            top5 = both.where(F.col("rank") <= 5).select("feature").distinct()
            reports["leaf_comparison"] = both.join(top5, "feature", "left_semi").select(
                F.concat(F.lit("Leaf "), F.col("leaf").cast("string")).alias("segment"), "feature", "coefficient"
            )
        return reports
    coef = ex.rank_by_magnitude(ex.coefficient_table(spark, names, m, with_intercept=False), "coefficient")
    return {"logistic_coefficient_report": coef}


def interpretability_reports_job(spark: SparkSession, folder: str, model_type: str = "boosted") -> DataFrame:
    """All reports for the model type in one long table (report, rank, feature, value)."""
    md = prepare(spark, folder)
    bundle = fit_model(md, model_type)
    parts = []
    for name, df in interpretability_reports(spark, md, bundle).items():
        value = next(c for c in ("mean_abs_shap", "importance", "coefficient") if c in df.columns)
        seg = F.col("segment") if "segment" in df.columns else (
            F.concat(F.lit("Leaf "), F.col("leaf").cast("string")) if "leaf" in df.columns else F.lit(None).cast("string")
        )
        rank = F.col("rank") if "rank" in df.columns else F.lit(None).cast("int")
        parts.append(
            df.select(F.lit(name).alias("report"), seg.alias("segment"), rank.alias("rank"), "feature", F.col(value).alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- training and batch scoring -----------------------------------------------------------


def train_default_model(
    spark: SparkSession,
    folder: str,
    model_type: str = "boosted",
    output: str | None = None,
    use_woe: bool = False,
    use_rfe: bool = False,
) -> tuple[DataFrame, str]:
    """Features, stratified holdout, preprocessing fitted on the training part, the model, reports, bundle.

    With `use_rfe`, the design is first shrunk by recursive feature
    elimination and the bundle keeps the selected names. Returns the
    validation rows (key, label, probability) and the output folder, which
    holds `bundle/`, `reports/<name>/` (headed CSV), `validation/` and, for
    boosted trees, `tree_shap_values/` with every applicant's Shapley values.
    """
    check_model_type(model_type)
    output = output or work_folder(spark, "training")
    md = prepare(spark, folder, use_woe=use_woe)
    if use_rfe:
        md = select_features(md, recursive_feature_elimination(md.train(), md.names))
    bundle = fit_model(md, model_type)
    bundle.save(spark, os.path.join(output, "bundle"))
    shap = None
    if isinstance(bundle.model, BoostedModel):
        shap_path = os.path.join(output, "tree_shap_values")
        ex.tree_shap(md.design, bundle.model, bundle.selected).write.parquet(shap_path)
        shap = spark.read.parquet(shap_path)
    for name, report in interpretability_reports(spark, md, bundle, shap).items():
        report.coalesce(1).write.option("header", True).csv(os.path.join(output, "reports", name))
    scored = bundle.score_design(md.valid(), extra=(LABEL,)).select(KEY, LABEL, "probability")
    scored.write.parquet(os.path.join(output, "validation"))
    return spark.read.parquet(os.path.join(output, "validation")), output


def select_features(md: ModelingData, ranking: dict[str, int]) -> ModelingData:
    """Modelling data restricted to the design columns ranked 1, in design order."""
    keep = [i for i, n in enumerate(md.names) if ranking.get(n) == 1]
    arr = vector_to_array(F.col(FEATURES))
    design = md.design.withColumn(FEATURES, array_to_vector(F.array(*[arr[i] for i in keep])))
    narrowed = ModelingData(md.features, md.feature_filter, md.preprocessor, written(design, "selected-design"))
    narrowed.selected = [md.names[i] for i in keep]
    return narrowed


def train_default_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end training of the default boosted model; validation probabilities."""
    return train_default_model(spark, folder, "boosted")[0]


def batch_score(spark: SparkSession, folder: str, bundle_path: str, output: str) -> DataFrame:
    """Score every applicant of the test file with a saved bundle and write a headed CSV (SK_ID_CURR, TARGET)."""
    bundle = Bundle.load(spark, bundle_path)
    features = feature_table(scoring_spine(spark, folder), history_tables(spark, folder))
    scores = bundle.score(features).select(KEY, F.col("probability").alias("TARGET"))
    scores.write.option("header", True).csv(output)
    return spark.read.schema("SK_ID_CURR bigint, TARGET double").option("header", True).csv(output)


def batch_score_test_applicants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the default bundle, then score the test applicants from the saved bundle."""
    _, out = train_default_model(spark, folder)
    return batch_score(spark, folder, os.path.join(out, "bundle"), work_folder(spark, "submission"))


def model_bundle_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores before saving and after reloading the bundle in a new session."""
    md = prepare(spark, folder)
    bundle = fit_model(md, "boosted")
    before = bundle.score(md.features).select(KEY, F.col("probability").alias("probability_saved"))
    path = work_folder(spark, "bundle")
    bundle.save(spark, path)
    fresh = spark.newSession()
    reloaded = Bundle.load(fresh, path)
    after = reloaded.score(fresh.read.parquet(*md.features.inputFiles())).select(
        KEY, F.col("probability").alias("probability_reloaded")
    )
    return before.join(after, KEY)


# --- comparison and cross-validation ------------------------------------------------------


def compare_three_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic, boosted and piecewise models on one weight-of-evidence split: validation AUC each."""
    md = prepare(spark, folder, use_woe=True)
    train, valid = md.train(), md.valid()
    logistic = fit_logistic_model(train)
    results = []
    for name, model in (
        ("logistic", logistic),
        ("boosted", fit_boosted_model(md.design)),
        ("piecewise", fit_piecewise_model(train, fallback=logistic)),
    ):
        bundle = Bundle(name, md.feature_filter, md.preprocessor, md.names, model)
        auc = auc_value(bundle.score_design(valid, extra=(LABEL,)), "probability", LABEL)
        results.append((name, auc))
    return spark.createDataFrame(results, "model string, validation_auc double")


@dataclass
class Folds:
    """Written designs for cross-validation: the rows once for each fold left out, with preprocessing learned without that fold."""

    designs: DataFrame  # left_out, fold, key, label, is_validation (null in the fold left out), features
    fitted: dict[int, tuple[pp.FeatureFilterModel, pp.PreprocessorModel]]

    def rest(self, k: int | None = None) -> DataFrame:
        """Rows to learn from, without fold `k`, or for all folds."""
        rows = self.designs.where("fold <> left_out")
        return rows if k is None else rows.where(F.col("left_out") == k)

    def aucs(self, model_type: str, models: dict[int, object]) -> list[tuple[int, int, int, float | None]]:
        """(fold, rows, positives, AUC) of each fold under the model that was fitted without it; no AUC where there is none."""
        held = self.designs.where("fold = left_out")
        scored = []
        for k, model in models.items():
            bundle = Bundle(model_type, *self.fitted[k], self.fitted[k][1].feature_names, model)
            scored.append(bundle.score_design(held.where(F.col("fold") == k), extra=(LABEL, "fold")).select(LABEL, "fold", "probability"))
        aucs = {}
        if scored:
            aucs = {r["fold"]: r["auc"] for r in grouped_auc(reduce(DataFrame.union, scored), "fold", "probability", LABEL).collect()}
        sizes = held.groupBy("fold").agg(F.count(F.lit(1)), F.sum(F.col(LABEL).cast("bigint"))).collect()
        found = {k: (n, positives) for k, n, positives in sizes}
        return [(k, *found.get(k, (0, 0)), aucs.get(k)) for k in self.fitted]


def cross_validation_folds(spark: SparkSession, folder: str, folds: int = 5) -> Folds:
    """Stratified folds of the labelled applicants; the rows beside each fold have a stratified holdout for early stopping."""
    spine = stratified_folds(training_spine(spark, folder), KEY, LABEL, folds, SEED)
    features = written(feature_table(spine, history_tables(spark, folder)), "folds")
    fitted, parts = {}, []
    for k in range(1, folds + 1):
        ff, pre = fitted[k] = fit_preprocessing(features.where(F.col("fold") != k))
        design = assemble(ff.transform(features), pre, extra=("fold",))
        rest = stratified_split(design.where(F.col("fold") != k), KEY, LABEL, VALIDATION_SHARE, SEED)
        both = rest.unionByName(design.where(F.col("fold") == k), allowMissingColumns=True)
        parts.append(both.withColumn("left_out", F.lit(k)))
    return Folds(written(reduce(DataFrame.unionByName, parts), "fold-designs"), fitted)


FOLD_SCHEMA = "fold int, rows bigint, positives bigint, auc double"


def cross_validated_auc_job(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Stratified k-fold AUC of the logistic baseline; preprocessing and model fitted without the held-out fold.

    All folds are fitted in the same passes. A fold whose other folds lack a class has no AUC.
    """
    data = cross_validation_folds(spark, folder, folds)
    models = fit_logistic_groups(with_group_weights(data.rest(), "left_out"), "left_out", LOGISTIC_C)
    return spark.createDataFrame(data.aucs("logistic", models), FOLD_SCHEMA)


def _boosted_fold_aucs(data: Folds, settings: list[tuple[int, float]]) -> dict[tuple[int, float], list]:
    """Fold AUCs of the boosted model for each (depth, rate). All fits are independent Spark jobs, a few of them at a time."""

    def fit(task):
        (depth, rate), k = task
        return fit_boosted_model(data.rest(k), max_depth=depth, rate=rate)

    tasks = [(setting, k) for setting in settings for k in data.fitted]
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        models = dict(zip(tasks, pool.map(fit, tasks)))
    return {s: data.aucs("boosted", {k: models[s, k] for k in data.fitted}) for s in settings}


def cross_validated_auc_boosted_job(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """The same for the boosted model; early stopping watches a stratified part of the other folds."""
    default = (BOOST_DEPTH, BOOST_RATE)
    aucs = _boosted_fold_aucs(cross_validation_folds(spark, folder, folds), [default])[default]
    return spark.createDataFrame(aucs, FOLD_SCHEMA)


def tune_boosted_model(
    spark: SparkSession,
    folder: str,
    depths: Sequence[int] = (2, 3),
    rates: Sequence[float] = (0.05, BOOST_RATE),
    folds: int = 5,
) -> tuple[DataFrame, str]:
    """Search tree depth and learning rate by cross-validation, then fit the best pair on the usual training part and save its bundle.

    Returns the report (max_depth, learning_rate, mean_auc, sd_auc, is_best) and the folder of the bundle. Every pair is measured on the
    same folds; folds without an AUC are left out. Ties go to the smaller depth, then to the smaller rate.
    """
    settings = sorted({(d, r) for d in depths for r in rates})
    found = _boosted_fold_aucs(cross_validation_folds(spark, folder, folds), settings)
    rows = []
    for setting in settings:
        aucs = [auc for *_, auc in found[setting] if auc is not None]
        rows.append((*setting, mean(aucs) if aucs else None, stdev(aucs) if len(aucs) > 1 else None))
    best = max(rows, key=lambda r: (-1.0 if r[2] is None else r[2], -r[0], -r[1]))
    md = prepare(spark, folder)
    model = fit_boosted_model(md.design, max_depth=best[0], rate=best[1])
    path = work_folder(spark, "tuned-bundle")
    Bundle("boosted", md.feature_filter, md.preprocessor, md.names, model).save(spark, path)
    report = spark.createDataFrame(
        [(*r, r is best) for r in rows], "max_depth int, learning_rate double, mean_auc double, sd_auc double, is_best boolean"
    )
    return report, path


def tune_boosted_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fold AUCs of four depths and learning rates of the boosted model; the best one is fitted and saved."""
    return tune_boosted_model(spark, folder)[0]


# --- audit sample -------------------------------------------------------------------------


def audit_sample(spark: SparkSession, folder: str, rows: int = AUDIT_SAMPLE_ROWS) -> DataFrame:
    """A fixed seeded sample of the labelled feature table: drawn once for each version of the input tables, then read again."""
    made_from = {"inputs": input_versions(spark, folder, FEATURE_INPUTS), "rows": rows, "seed": SEED}
    found = find_table(spark, "audit-sample", **made_from)
    if found is not None:
        return found
    path = work_folder(spark, "audit-sample")
    exact_sample(labelled_features_reused(spark, folder).drop("is_validation"), KEY, rows, SEED).write.parquet(path)
    record_table(spark, "audit-sample", path, **made_from)
    return spark.read.parquet(path)


def audit_sample_cache_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit sample of this folder's applicants, kept for the next start."""
    return audit_sample(spark, folder)


# --- recursive feature elimination --------------------------------------------------------


def recursive_feature_elimination(
    train: DataFrame, names: list[str], target: int = RFE_TARGET, step: float = RFE_STEP, C: float = RFE_C
) -> dict[str, int]:
    """Ranking per design feature: 1 for the kept ones, 2 for the last dropped, and so on."""
    data = weighted(train).select(vector_to_array(F.col(FEATURES)).alias("__x"), LABEL, "__weight").persist()
    per_round = max(1, int(step * len(names)))
    active = list(range(len(names)))
    dropped_rounds: list[list[int]] = []
    start = None  # each fit starts from the solution of the one before, without the columns dropped since
    while len(active) > target:
        sliced = data.select(
            array_to_vector(F.array(*[F.col("__x")[i] for i in active])).alias(FEATURES), LABEL, "__weight"
        )
        equation = fit_logistic(sliced, C=C, start=start)
        coef = equation.coefficients
        n_drop = min(per_round, len(active) - target)
        order = sorted(range(len(active)), key=lambda j: (abs(coef[j]), names[active[j]]))
        drop = {active[j] for j in order[:n_drop]}
        dropped_rounds.append(sorted(drop))
        start = [c for i, c in zip(active, coef) if i not in drop] + [equation.intercept]
        active = [i for i in active if i not in drop]
    data.unpersist()
    ranking = {names[i]: 1 for i in active}
    for r, idx in enumerate(reversed(dropped_rounds), start=2):
        for i in idx:
            ranking[names[i]] = r
    return ranking


def recursive_feature_elimination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rankings of the design columns when shrinking to 250 by repeated balanced logistic fits."""
    md = prepare(spark, folder)
    ranking = recursive_feature_elimination(md.train(), md.names)
    return spark.createDataFrame(sorted(ranking.items()), "feature string, ranking int")
