"""Fitting the three model types on the modelling data, and the boosted learning curve."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.boosting import grow_boosted_trees as fit_gbt
from riskweave.operators.models import (
    FEATURES,
    LABEL,
    BoostedModel,
    LinearEquation,
    PiecewiseModel,
    balanced_weights,
    class_counts,
    fit_logistic,
    fit_piecewise,
    fit_segment_tree,
    staged_log_odds,
    with_weights,
)
from riskweave.plans.bundle import Bundle, check_model_type
from riskweave.plans.materialize import written
from riskweave.plans.modeling import ModelingData
from riskweave.session import work_folder

# Settings of the default models.
LOGISTIC_C = 1.0
SEGMENT_C = 0.1
SEGMENT_MIN_LEAF_ROWS = 270_000
SEGMENT_DEPTH = 3
BOOST_MAX_ROUNDS = 1000
BOOST_PATIENCE = 50
BOOST_FIRST_BUDGET = 150
BOOST_RATE = 0.085
BOOST_DEPTH = 3
BOOST_FEATURE_FRACTION = 0.8
#: Training rows of one task of the booster: with fewer, starting tasks takes longer than their work; more take much memory.
BOOST_LEAST_TASK_ROWS = 20_000
BOOST_MOST_TASK_ROWS = 100_000
#: Rows that a task scores at a time, for all rounds.
SCORED_ROWS = 2_000
#: Scores of one round that a task ranks together, and the rows from whose scores the ranges are cut.
RANKED_ROWS = 100_000
CUT_SAMPLE = 1_000


def weighted(df: DataFrame) -> DataFrame:
    """Rows with balanced class weights computed on these rows."""
    return with_weights(df, balanced_weights(class_counts(df)))


def fit_logistic_model(train: DataFrame, C: float = LOGISTIC_C) -> LinearEquation:
    return fit_logistic(weighted(train), C=C)


def fit_piecewise_model(
    train: DataFrame, min_leaf_rows: int = SEGMENT_MIN_LEAF_ROWS, C: float = SEGMENT_C, fallback: LinearEquation | None = None
) -> PiecewiseModel:
    w = weighted(train)
    nodes = fit_segment_tree(w, work_folder(train.sparkSession, "segment-tree"), min_leaf_rows, SEGMENT_DEPTH)
    fallback = fallback or fit_logistic(w, C=LOGISTIC_C)
    return fit_piecewise(train, nodes, fallback, C=C)


def _scored_rounds(rows: DataFrame, trees, weights) -> DataFrame:
    """`rows` (label, x, margin) with `scores`: the log-odds after each of the given trees, starting from `margin`."""
    arrays = BoostedModel(trees, weights, len(trees), 0).arrays()

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), SCORED_ROWS):
                part = pdf.iloc[at : at + SCORED_ROWS]
                staged = staged_log_odds(np.stack(part["x"].to_numpy()), arrays)
                yield part.assign(scores=list(staged + part["margin"].to_numpy()[:, None]))

    return rows.mapInPandas(run, f"{LABEL} int, x array<double>, margin double, scores array<double>")


def _round_aucs(scored: DataFrame, first: int, rows: int) -> dict[int, float | None]:
    """Exact AUC after each round for about so many `rows`, ties counting half; `scores` begins with round `first`.

    A round's scores are exchanged as packed arrays, not as a row for each score. They are cut into ranges of about
    `RANKED_ROWS` scores, so that no task ranks a whole round of a large table. Within a range each default is
    compared with the good payers there; those of the lower ranges all count.
    """
    ranges = max(1, math.ceil(rows / RANKED_ROWS))
    cuts = None
    if ranges > 1:  # where the cuts lie changes the sizes of the ranges, not the result
        some = np.stack([r["scores"] for r in scored.select("scores").limit(CUT_SAMPLE).collect()])
        cuts = np.quantile(some, np.arange(1, ranges) / ranges, axis=0)

    def pack(batches):
        for batch in batches:
            if not len(batch):
                continue
            scores = batch.column("scores").flatten().to_numpy().reshape(len(batch), -1)
            label = batch.column(LABEL).to_numpy(zero_copy_only=False)
            for place in range(scores.shape[1]):
                column = scores[:, place]
                part = np.zeros(len(column), int) if cuts is None else np.searchsorted(cuts[:, place], column)
                found = np.unique(part)
                good, bad = ([column[(part == p) & (label == y)].tobytes() for p in found] for y in (0, 1))
                places = np.full(len(found), place, np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (places, found.astype(np.int32), good, bad))], ["place", "part", "good", "bad"])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.sort(np.frombuffer(b"".join(pdf[c]))) for c in ("good", "bad"))
        won = sum(int(np.searchsorted(good, bad, side).sum()) for side in ("left", "right")) / 2
        return pdf[["place", "part"]].head(1).assign(won=won, good=len(good), bad=len(bad))

    packed = scored.select(LABEL, "scores").mapInArrow(pack, "place int, part int, good binary, bad binary")
    compared = packed.groupBy("place", "part").applyInPandas(compare, "place int, part int, won double, good long, bad long")
    totals: dict[int, tuple[float, int, int]] = {}
    for place, _, won, good, bad in sorted(map(tuple, compared.collect())):
        before, lower, defaults = totals.get(place, (0.0, 0, 0))
        totals[place] = (before + won + bad * lower, lower + good, defaults + bad)
    return {first + place: won / (good * bad) if good and bad else None for place, (won, good, bad) in totals.items()}


def _unscored(design: DataFrame) -> DataFrame:
    return design.select(F.col(LABEL).cast("int").alias(LABEL), vector_to_array(F.col(FEATURES)).alias("x"), F.lit(0.0).alias("margin"))


def learning_curve(design: DataFrame, model: BoostedModel, split_col: str = "is_validation") -> list[tuple[int, float, float]]:
    """The model's curve with the training AUC of each of its rounds: (round, training AUC, validation AUC)."""
    rounds = len(model.curve)
    learned = _unscored(design.where(~F.col(split_col)))
    aucs = _round_aucs(_scored_rounds(learned, model.trees[:rounds], model.weights[:rounds]), 1, learned.count())
    return [(r, aucs.get(r), valid) for r, _, valid in model.curve]


def best_round(curve, patience: int = BOOST_PATIENCE) -> int:
    """The best round before validation AUC first goes `patience` rounds without a gain."""
    best, best_auc = 1, float("-inf")
    for r, _, v in curve:
        if v is not None and v > best_auc:
            best, best_auc = r, v
        elif r >= best + patience:
            break
    return best


def still_rising(best: int, rounds: int) -> bool:
    """Whether the best round is among the last tenth, as on a curve that has not begun to level off."""
    return best > 0.9 * rounds


def booster_tasks(rows: int, cores: int) -> int:
    """Tasks for the booster's passes over its training rows: one for each core, fewer for few rows, more where memory asks for it."""
    return max(1, min(cores, math.ceil(rows / BOOST_LEAST_TASK_ROWS)), math.ceil(rows / BOOST_MOST_TASK_ROWS))


def fit_boosted_model(
    design: DataFrame,
    split_col: str = "is_validation",
    max_rounds: int = BOOST_MAX_ROUNDS,
    patience: int = BOOST_PATIENCE,
    first_budget: int = BOOST_FIRST_BUDGET,
    max_depth: int = BOOST_DEPTH,
    rate: float = BOOST_RATE,
) -> BoostedModel:
    """Boosted trees with early stopping on validation AUC: stop `patience` rounds after the best, keep the best.

    The ensemble grows by budgets until the best round is followed by `patience` rounds (or the cap is reached); the curve is cut
    there and the model keeps the best round's trees. While the end of the curve is still its best part, the next budget is the cap.
    Otherwise it doubles. Each budget goes on from the trees of the one before, and the validation rows keep their last score, so
    that each round is grown and ranked once. The curve holds no training AUC, which takes no part in stopping; `learning_curve`
    adds it.

    Each round passes over the training rows up to `max_depth` times, so they are dealt to
    no more tasks than help, however many files the design table has.
    """
    train = design.where(~F.col(split_col))
    counts = class_counts(train)
    tasks = booster_tasks(sum(counts.values()), design.sparkSession.sparkContext.defaultParallelism)
    train = with_weights(train, balanced_weights(counts)).coalesce(tasks)
    held = _unscored(design.where(F.col(split_col)))
    held_rows = held.count()
    n_features = len(design.first()[FEATURES]) if design.first() else 0
    budget = min(first_budget, max_rounds)
    rows, trees, valid = held, [], {}
    while True:
        folder = work_folder(design.sparkSession, "boosted")
        grown, weights = fit_gbt(train, folder, budget, rate, max_depth, BOOST_FEATURE_FRACTION, trees)
        new = slice(len(trees), len(grown))
        scored = _scored_rounds(rows, grown[new], weights[new])
        valid |= _round_aucs(scored, len(trees) + 1, held_rows)
        trees = grown
        best = best_round([(r, None, valid.get(r)) for r in range(1, len(trees) + 1)], patience)
        if best + patience <= len(trees) or len(trees) >= max_rounds or len(trees) < budget:
            break
        rows = written(scored.select(LABEL, "x", F.element_at("scores", -1).alias("margin")), "boosting-margins")
        budget = max_rounds if still_rising(best, len(trees)) else min(max_rounds, max(2 * budget, best + patience))
    stop = min(len(trees), best + patience, max_rounds)
    return BoostedModel(trees, weights, best, n_features, [(r, None, valid.get(r)) for r in range(1, stop + 1)])


def fit_model(md: ModelingData, model_type: str, reuse: bool = True) -> Bundle:
    """Fit the chosen model type on the training part of the modelling data.

    Jobs that report on one fitted model reuse it: the modelling data keeps the models fitted on it.
    """
    check_model_type(model_type)
    if reuse and model_type in md.fitted:
        model = md.fitted[model_type]
    else:
        train = md.train()
        if model_type == "logistic":
            model = fit_logistic_model(train)
        elif model_type == "piecewise":
            model = fit_piecewise_model(train)
        else:
            model = fit_boosted_model(md.design)
        if reuse:
            md.fitted[model_type] = model
    return Bundle(model_type, md.feature_filter, md.preprocessor, md.names, model)
