"""Null-safe column rules used by the feature recipes.

Each helper returns a plain Spark `Column`, so recipes stay inside whole-stage
code generation. Flags are 0/1 integers that are never null: a comparison with
a missing value gives 0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def null_sentinel(col: Column, value) -> Column:
    """Turn a placeholder value into missing."""
    return F.when(col == F.lit(value), F.lit(None)).otherwise(col)


def threshold_flag(col: Column, op: str, bound) -> Column:
    """Strict or non-strict comparison against a bound as 0/1; missing gives 0."""
    ops = {
        ">": col > bound,
        ">=": col >= bound,
        "<": col < bound,
        "<=": col <= bound,
        "==": col == bound,
    }
    return flag(ops[op])


def category_flag(col: Column, values: str | Iterable[str]) -> Column:
    """Exact, case-sensitive equality or membership as 0/1."""
    if isinstance(values, str):
        return flag(col == F.lit(values))
    return flag(col.isin(*list(values)))


def presence_flag(col: Column, present: bool = True) -> Column:
    """1 where the value is present (or missing, with present=False), else 0."""
    return (col.isNotNull() if present else col.isNull()).cast("int")


def flag_and_null(col: Column, predicate: Column) -> tuple[Column, Column]:
    """Record an anomaly as a flag and null the value where it holds."""
    return flag(predicate), F.when(~predicate | predicate.isNull(), col)


def fill(col: Column, value) -> Column:
    """Fill missing values from a constant or another column."""
    return F.coalesce(col, value if isinstance(value, Column) else F.lit(value))


def safe_ratio(num: Column, den: Column) -> Column:
    """Division where a zero or missing denominator gives missing."""
    return F.try_divide(num, den)


def clip_upper(col: Column, cap) -> Column:
    """Cap from above only; missing stays missing (unlike `least`)."""
    return F.when(col > F.lit(cap), F.lit(cap)).otherwise(col)


def capped_ratio(num: Column, den: Column, cap) -> Column:
    return clip_upper(safe_ratio(num, den), cap)


def difference(a: Column, b: Column) -> Column:
    """a - b; for payment days, a positive value is a late payment."""
    return a - b


def recode_to_int(col: Column, zero_levels: Iterable[str]) -> Column:
    """Map the given text levels to 0 and cast every other value to int."""
    return F.when(col.isin(*list(zero_levels)), F.lit(0)).otherwise(col.cast("int"))
