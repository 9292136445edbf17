"""Penalised weighted logistic regression by distributed Newton steps.

Each step is one pass over the data: every task accumulates its rows'
gradient, Hessian and loss with NumPy on Arrow batches; the partial sums are
added up by a two-level grouped aggregation over fixed-size blocks (so no single
task receives every partial matrix); the driver solves one (p+1) x (p+1) system.
The objective is strongly convex, so a dozen steps reach machine precision where
first-order solvers stall on unscaled design columns.

Several fits (one for each segment or fold) share their passes: each row counts
towards the sums of its own group, so the number of passes is that of the
slowest fit, not their total.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

BLOCK = 16384
# Partial sums are first added within this many groups of tasks, then per block (a two-level tree).
FAN_IN = 64
#: Rows whose products a task holds at a time, whatever the size of its batches.
ROWS_AT_ONCE = 2_000


@F.pandas_udf(ArrayType(DoubleType()))
def _sum_arrays(values: pd.Series) -> list:
    return np.sum(np.stack(values.to_numpy()), axis=0).tolist()


Sums = tuple[float, np.ndarray, np.ndarray]


def _pass(data: DataFrame, betas: dict[int, np.ndarray]) -> dict[int, Sums]:
    """Loss, gradient and Hessian of each group's rows at its own coefficients, from one pass over the data."""

    def run(batches):
        sums = {g: [0.0, np.zeros(len(beta)), np.zeros((len(beta), len(beta)))] for g, beta in betas.items()}
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                groups = part.column("g").to_numpy()
                found = np.unique(groups).tolist()
                for g in found:
                    rows = part if len(found) == 1 else part.filter(pa.array(groups == g))
                    x = rows.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                    xa = np.hstack([x, np.ones((x.shape[0], 1))])
                    y, w = (rows.column(c).to_numpy(zero_copy_only=False) for c in "yw")
                    z = xa @ betas[g]
                    mu = 1.0 / (1.0 + np.exp(-z))
                    total = sums[g]
                    total[0] += float(np.sum(w * (np.logaddexp(0.0, z) - y * z)))
                    total[1] += xa.T @ (w * (mu - y))
                    total[2] += (xa.T * (w * mu * (1.0 - mu))) @ xa
        context = TaskContext.get()
        bucket = (context.partitionId() if context else 0) % FAN_IN
        for g, (loss, grad, hess) in sums.items():
            flat = np.concatenate([[loss], grad, hess.ravel()])
            values = [flat[start : start + BLOCK] for start in range(0, len(flat), BLOCK)]
            numbers = [np.full(len(values), g), np.arange(len(values)), np.full(len(values), bucket)]
            columns = [*(pa.array(n, pa.int32()) for n in numbers), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["g", "block", "bucket", "values"])

    partial = data.where(F.col("g").isin(list(betas))).mapInArrow(run, "g int, block int, bucket int, values array<double>")
    level = partial.groupBy("g", "block", "bucket").agg(_sum_arrays("values").alias("values"))
    summed = level.groupBy("g", "block").agg(_sum_arrays("values").alias("values")).collect()
    out = {}
    for g, beta in betas.items():
        k = len(beta)
        flat = np.concatenate([np.array(r["values"]) for r in sorted(summed, key=lambda r: r["block"]) if r["g"] == g])
        out[g] = (float(flat[0]), flat[1 : 1 + k], flat[1 + k :].reshape(k, k))
    return out


def _newton_steps(beta: np.ndarray, pen: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, Sums, np.ndarray]:
    """One fit: yields coefficients to try, is sent the sums of its rows there, and returns the minimiser."""
    loss, grad, hess = yield beta
    loss += 0.5 * float(np.sum(pen * beta * beta))
    for _ in range(max_iter):
        h = hess + np.diag(pen)
        if not np.all(np.isfinite(h)):
            raise ValueError("the design holds values that are not finite")
        step = np.linalg.solve(h, grad + pen * beta)
        t = 1.0
        while True:
            candidate = beta - t * step
            c_loss, c_grad, c_hess = yield candidate
            c_loss += 0.5 * float(np.sum(pen * candidate * candidate))
            if c_loss <= loss + 1e-12 * abs(loss) or t < 1e-8:
                break
            t *= 0.5
        beta, loss, grad, hess = candidate, c_loss, c_grad, c_hess
        if np.max(np.abs(t * step)) <= tol * max(1.0, float(np.max(np.abs(beta)))):
            break
    return beta


def newton_logistic_groups(
    df: DataFrame,
    features: str,
    label: str,
    weight: str,
    group: str,
    l2: float,
    penalize_intercept: bool = False,
    max_iter: int = 100,
    tol: float = 1e-10,
    start: dict[int, np.ndarray] | None = None,
) -> dict[int, tuple[np.ndarray, float]]:
    """For every value of the integer column `group`, minimise over its rows
    sum_i w_i logloss_i + l2/2 ||b||^2 (+ l2/2 a^2 when the intercept is penalised).

    Returns group -> (coefficients, intercept). Groups may differ in the length of their vectors. Each task and the driver hold one
    matrix per group, so this is for a few dozen groups at most. `start` gives coefficients to begin with, the intercept last; the
    minimiser is the same from anywhere. The input should be persisted or written by the caller.
    """
    data = df.select(
        F.col(group).cast("int").alias("g"),
        vector_to_array(F.col(features)).alias("x"),
        F.col(label).cast("double").alias("y"),
        F.col(weight).cast("double").alias("w"),
    )
    fits, wanted, done = {}, {}, {}
    for row in data.where("g is not null").groupBy("g").agg(F.max(F.size("x")).alias("p")).collect():
        pen = np.full(row["p"] + 1, l2)
        if not penalize_intercept:
            pen[-1] = 0.0
        beta = np.zeros(row["p"] + 1) if start is None else np.asarray(start[row["g"]], dtype=float)
        fits[row["g"]] = _newton_steps(beta, pen, max_iter, tol)
        wanted[row["g"]] = next(fits[row["g"]])
    while wanted:
        sums = _pass(data, wanted)
        for g in list(wanted):
            try:
                wanted[g] = fits[g].send(sums[g])
            except StopIteration as finished:
                done[g] = (finished.value[:-1], float(finished.value[-1]))
                del wanted[g]
    return done


def newton_logistic(
    df: DataFrame,
    features: str,
    label: str,
    weight: str,
    l2: float,
    penalize_intercept: bool = False,
    max_iter: int = 100,
    tol: float = 1e-10,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """`newton_logistic_groups` with all rows in one group: (coefficients, intercept)."""
    fits = newton_logistic_groups(
        df.withColumn("__all", F.lit(0)), features, label, weight, "__all", l2, penalize_intercept, max_iter, tol,
        None if start is None else {0: start},
    )
    if not fits:
        raise ValueError("there are no rows to learn from")
    return fits[0]
