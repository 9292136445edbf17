"""The modelling data flow shared by the training, scoring and explanation jobs.

Features are built once and written to the checkpoint folder with the
stratified split; the drop list and preprocessing are fitted on the training
part (or on all rows where a job asks for that); the design matrix is
assembled into one vector column and written as well, so each model fit
re-reads it rather than recomputing the history rollups.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators.history_features import feature_table
from riskweave.operators.sampling import stratified_split
from riskweave.plans.inputs import history_tables, training_spine
from riskweave.plans.materialize import write_table, written
from riskweave.plans.written_tables import find_table, input_versions, record_table
from riskweave.sources.tables import HISTORY_TABLES

KEY = pp.KEY
LABEL = pp.LABEL
SEED = 42
VALIDATION_SHARE = 0.15


@dataclass
class ModelingData:
    features: DataFrame  # feature table with is_validation, written
    feature_filter: pp.FeatureFilterModel
    preprocessor: pp.PreprocessorModel
    design: DataFrame  # KEY, LABEL, is_validation, features (vector), written
    selected: list[str] | None = None  # design columns kept by feature selection, if any
    fitted: dict[str, object] = field(default_factory=dict)  # models fitted on this data, by type

    @property
    def names(self) -> list[str]:
        return self.selected if self.selected is not None else self.preprocessor.feature_names

    def train(self) -> DataFrame:
        return self.design.where(~F.col("is_validation"))

    def valid(self) -> DataFrame:
        return self.design.where(F.col("is_validation"))


#: The tables behind the labelled features.
FEATURE_INPUTS = ("application_train", *HISTORY_TABLES)


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table with the seeded 15% stratified holdout flag, written and recorded for reuse.

    The holdout is drawn on the application spine, whose rows are exactly the
    feature table's, so the history rollups run once, for the written table.
    """
    inputs = input_versions(spark, folder, FEATURE_INPUTS)
    spine = stratified_split(training_spine(spark, folder), KEY, LABEL, VALIDATION_SHARE, SEED)
    path = write_table(feature_table(spine, history_tables(spark, folder)), "features")
    record_table(spark, "features", path, inputs=inputs)
    return spark.read.parquet(path)


def fit_preprocessing(rows: DataFrame, use_woe: bool = False) -> tuple[pp.FeatureFilterModel, pp.PreprocessorModel]:
    """Learn the drop list and the preprocessing from the given rows."""
    candidates = rows.drop("is_validation", "fold")
    ff = pp.fit_feature_filter(candidates)
    kept = ff.kept(candidates)
    numeric, categorical = pp.feature_types(candidates, kept)
    return ff, pp.fit_preprocessor(candidates, numeric, categorical, LABEL, use_woe)


def assemble(df: DataFrame, pre: pp.PreprocessorModel, extra: tuple[str, ...] = ("is_validation",)) -> DataFrame:
    """Key, label and extra columns, plus the design vector `features`."""
    keep = tuple(c for c in dict.fromkeys((KEY, LABEL, *extra)) if c in df.columns)
    wide = pre.transform(df, keep=keep)
    names = pre.feature_names
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="error")
    renamed = wide.toDF(*keep, *[f"f{i}" for i in range(len(names))])
    assembler.setInputCols([f"f{i}" for i in range(len(names))])
    return assembler.transform(renamed).select(*keep, "features")


# Fitted modelling data of this application, by input versions and options.
_PREPARED: dict[tuple, ModelingData] = {}


def labelled_features_reused(spark: SparkSession, folder: str) -> DataFrame:
    """`labelled_features` as last written for the same input files, by whichever application; written now if by none."""
    found = find_table(spark, "features", inputs=input_versions(spark, folder, FEATURE_INPUTS))
    return labelled_features(spark, folder) if found is None else found


def input_snapshot(spark: SparkSession, folder: str) -> tuple:
    """This application and the versions of a folder's tables, so that reuse stops when the inputs change."""
    return (spark.sparkContext.applicationId, folder, *input_versions(spark, folder, FEATURE_INPUTS).items())


def prepare(
    spark: SparkSession, folder: str, use_woe: bool = False, fit_on_all: bool = False, reuse: bool = True
) -> ModelingData:
    """Features with the holdout flag, fitted preprocessing and the written design table.

    With `reuse`, jobs of the same application over the same input files
    share the written feature and design tables instead of rebuilding them,
    as a team would reuse a nightly feature table.
    """
    key = (input_snapshot(spark, folder), use_woe, fit_on_all) if reuse else None
    if key is not None and key in _PREPARED:
        return _PREPARED[key]
    features = labelled_features_reused(spark, folder) if reuse else labelled_features(spark, folder)
    fit_rows = features if fit_on_all else features.where(~F.col("is_validation"))
    ff, pre = fit_preprocessing(fit_rows, use_woe)
    design = written(assemble(features, pre), "design")
    md = ModelingData(features, ff, pre, design)
    if key is not None:
        _PREPARED[key] = md
    return md
