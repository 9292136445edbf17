"""The model bundle: drop list, preprocessing state, selected features and the fitted model.

Everything is plain data saved through Spark as one JSON text file, so the
bundle lives on the same shared storage as the tables and reloads in any
session. Scoring from a bundle is a projection: drop, impute, scale, encode,
select, then the model's margin and a sigmoid.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators.explain import boosted_log_odds
from riskweave.operators.models import (
    FEATURES,
    BoostedModel,
    LinearEquation,
    PiecewiseModel,
    equation_from,
    nodes_from,
    sigmoid,
    to_json,
)
from riskweave.plans.modeling import KEY, assemble

MODEL_TYPES = ("boosted", "logistic", "piecewise")


def check_model_type(model_type: str) -> str:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
    return model_type


@dataclass
class Bundle:
    model_type: str
    feature_filter: pp.FeatureFilterModel
    preprocessor: pp.PreprocessorModel
    selected: list[str]  # design feature names the model uses, in order
    model: LinearEquation | PiecewiseModel | BoostedModel

    # ---- scoring
    def design(self, features: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """Key, label (if any), extras and the selected design vector."""
        rows = self.feature_filter.transform(features)
        assembled = assemble(rows, self.preprocessor, extra=extra)
        names = self.preprocessor.feature_names
        if self.selected != names:
            idx = [names.index(n) for n in self.selected]
            arr = vector_to_array(F.col(FEATURES))
            assembled = assembled.withColumn(FEATURES, array_to_vector(F.array(*[arr[i] for i in idx])))
        return assembled

    def score_design(self, design: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """(key, extras..., log_odds, probability) for assembled design rows."""
        keep = [c for c in dict.fromkeys((KEY, *extra)) if c in design.columns]
        if isinstance(self.model, BoostedModel):
            return boosted_log_odds(design, self.model, KEY, tuple(c for c in keep if c != KEY))
        margin = self.model.margin(F.col(FEATURES))
        return design.select(*keep, margin.alias("log_odds")).withColumn("probability", sigmoid(F.col("log_odds")))

    def score(self, features: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        return self.score_design(self.design(features, extra), extra)

    # ---- persistence
    def to_json(self) -> str:
        payload = {
            "model_type": self.model_type,
            "drops": self.feature_filter.drops,
            "preprocessor": json.loads(self.preprocessor.to_json()),
            "selected": self.selected,
        }
        m = self.model
        if isinstance(m, LinearEquation):
            payload["model"] = json.loads(to_json(m))
        elif isinstance(m, PiecewiseModel):
            payload["model"] = json.loads(
                to_json({"nodes": m.nodes, "leaves": {str(k): v for k, v in m.leaves.items()}, "fallback": m.fallback})
            )
        else:
            payload["model"] = json.loads(
                to_json({"trees": m.trees[: m.rounds], "weights": m.weights[: m.rounds], "rounds": m.rounds,
                         "feature_count": m.feature_count})
            )
        return json.dumps(payload)

    @staticmethod
    def from_json(text: str) -> Bundle:
        d = json.loads(text)
        ff = pp.FeatureFilterModel([tuple(x) for x in d["drops"]])
        pre = pp.PreprocessorModel.from_json(json.dumps(d["preprocessor"]))
        m = d["model"]
        if d["model_type"] == "logistic":
            model = equation_from(m)
        elif d["model_type"] == "piecewise":
            model = PiecewiseModel(
                nodes_from(m["nodes"]), {int(k): equation_from(v) for k, v in m["leaves"].items()}, equation_from(m["fallback"])
            )
        else:
            model = BoostedModel([nodes_from(t) for t in m["trees"]], m["weights"], m["rounds"], m["feature_count"])
        return Bundle(d["model_type"], ff, pre, d["selected"], model)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Bundle:
        """Reload a saved bundle; a missing path raises."""
        rows = spark.read.text(path).collect()
        if not rows:
            raise FileNotFoundError(path)
        return Bundle.from_json(rows[0]["value"])
