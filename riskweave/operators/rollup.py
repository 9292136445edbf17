"""Grouped rollups with generated feature names.

A rollup spec is data: for each source column, the aggregates to compute. The
result has one row per non-null key and columns named
`{prefix}_{column}_{AGG}`, in spec order. Aggregates skip nulls; a sum over no
non-null value is 0, while mean, min, max and median over none are null.

All aggregates are computed by one `groupBy().agg()`, so Spark combines
partial results map-side before the shuffle. That keeps a key holding a large
share of the rows (a heavy applicant) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AggSpec = Sequence[tuple[str, Sequence[str]]]


def aggregate(column: str, how: str) -> Column:
    """One named aggregate of a column, with the null rules of the rollups."""
    c = F.col(column)
    match how:
        case "sum":
            return F.coalesce(F.sum(c), F.lit(0))
        case "mean":
            return F.avg(c)
        case "min":
            return F.min(c)
        case "max":
            return F.max(c)
        case "count":
            return F.count(c)
        case "size":
            return F.count(F.lit(1))
        case "nunique":
            return F.count_distinct(c)
        case "median":
            return F.median(c)
    raise ValueError(f"unknown aggregate {how!r}")


def feature_name(prefix: str, column: str, how: str) -> str:
    return f"{prefix}_{column}_{how.upper()}"


def rollup_columns(spec: AggSpec, prefix: str) -> list[Column]:
    return [aggregate(col, how).alias(feature_name(prefix, col, how)) for col, hows in spec for how in hows]


def rollup(df: DataFrame, keys: str | Sequence[str], spec: AggSpec, prefix: str) -> DataFrame:
    """Group by the keys (rows with a null key are dropped) and apply the spec."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).agg(*rollup_columns(spec, prefix))


def spec_by_prefix(df: DataFrame, prefix: str, hows: Sequence[str]) -> list[tuple[str, Sequence[str]]]:
    """A spec applying the same aggregates to every column whose name starts with a prefix."""
    return [(c, list(hows)) for c in df.columns if c.startswith(prefix)]


def subset_ratio(predicate: Column, numerator: Column, denominator: Column) -> Column:
    """Ratio of sums over the rows that match a predicate, as one aggregate.

    Null when no row matches or the denominator sums to 0. Used instead of a
    second grouped pass and a join.
    """
    num = F.coalesce(F.sum(F.when(predicate, numerator)), F.lit(0.0))
    den = F.coalesce(F.sum(F.when(predicate, denominator)), F.lit(0.0))
    return F.try_divide(num, den)
