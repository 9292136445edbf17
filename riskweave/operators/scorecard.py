"""The classic credit scorecard: a logistic model on weights of evidence, read as points per bin and level."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.binning import IV_KEEP, bin_number, decile_cuts
from riskweave.operators.models import (
    FEATURES,
    INTERCEPT,
    LABEL,
    LinearEquation,
    balanced_weights,
    fit_logistic,
    sigmoid,
    with_weights,
)
from riskweave.operators.preprocess import MISSING_LEVEL, woe_value


def value_group(column: str, cuts: dict[str, list[float]]) -> Column:
    """The group of a value as text: its bin number in a column with cut points, its exact text (or 'missing') in any other."""
    if column in cuts:
        return bin_number(column, cuts[column]).cast("string")
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(MISSING_LEVEL))


def grouped_values(df: DataFrame, columns: list[str], cuts: dict[str, list[float]], *extra: Column) -> DataFrame:
    """One row (column_name, bin, is_null, extra...) for each row and column."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), value_group(c, cuts).alias("bin"), F.col(f"`{c}`").isNull().alias("is_null"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells)), *extra)


@dataclass
class Scorecard:
    cuts: dict[str, list[float]]  # cut points of the numeric columns
    woe: dict[str, dict[str, float]]  # kept column -> bin or level -> weight of evidence
    equation: LinearEquation  # on the weights of evidence, in the order of `woe`

    def design(self, df: DataFrame, *keep: str) -> DataFrame:
        """The kept columns' weights of evidence as one vector; a bin or level that no learned row had weighs 0."""
        values = []
        for c, table in self.woe.items():
            known = F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair])
            values.append(F.coalesce(known[value_group(c, self.cuts)], F.lit(0.0)))
        values = F.array(*values) if values else F.array().cast("array<double>")
        return df.select(*keep, array_to_vector(values).alias(FEATURES))

    def score(self, df: DataFrame, *keep: str) -> DataFrame:
        """The `keep` columns of each row with its log_odds and probability."""
        scored = self.design(df, *keep).select(*keep, self.equation.margin(F.col(FEATURES)).alias("log_odds"))
        return scored.withColumn("probability", sigmoid(F.col("log_odds")))

    def points(self) -> list[tuple[str, str, float | None, float, float]]:
        """(column, bin or level, weight of evidence, coefficient, points), and a row for the intercept."""
        rows = [
            (c, b, w, coefficient, coefficient * w)
            for (c, table), coefficient in zip(self.woe.items(), self.equation.coefficients)
            for b, w in sorted(table.items())
        ]
        return [*rows, (INTERCEPT, "", None, self.equation.intercept, self.equation.intercept)]


def fit_scorecard(
    df: DataFrame, numeric: list[str], categorical: list[str], label: str = LABEL, C: float = 1.0, least_iv: float = IV_KEEP
) -> Scorecard:
    """Bin `numeric` columns at their deciles, keep columns with an information value of `least_iv` or more, and fit on weights of evidence.

    Nulls are a bin or level of their own. One pass counts defaults in every bin and level; only these counts reach the driver. Rows without
    both classes raise, since nothing separates them.
    """
    cuts = decile_cuts(df, numeric)
    cells = grouped_values(df, numeric + categorical, cuts, F.col(label).alias("__y"))
    counted = cells.groupBy("column_name", "bin").agg(F.count_if(F.col("__y") == 1), F.count_if(F.col("__y") == 0)).collect()
    classes = {int(r[0]): int(r[1]) for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if len(classes) < 2:
        raise ValueError("a scorecard needs rows of both classes")
    woe: dict[str, dict[str, float]] = {c: {} for c in numeric + categorical}
    value = dict.fromkeys(woe, 0.0)
    for column, group, pos, neg in counted:
        shares = (pos + 1) / (classes[1] + 2), (neg + 1) / (classes[0] + 2)
        w = math.log(shares[0] / shares[1]) if column in cuts else woe_value(pos, neg, classes[1], classes[0])
        woe[column][group] = w
        value[column] += (shares[0] - shares[1]) * w
    card = Scorecard(cuts, {c: table for c, table in woe.items() if value[c] >= least_iv}, LinearEquation([], 0.0))
    card.equation = fit_logistic(with_weights(card.design(df, label), balanced_weights(classes), label), C, label=label)
    return card


def population_drift(labelled: DataFrame, new: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Population stability index of each column between two tables, on groups cut by the labelled one.

    Returns column_name, psi, the share of nulls in both tables, and unseen_rows: new rows with a level that no labelled row has (null for
    numeric columns). A share of nulls is null if its table is empty.
    """
    columns = numeric + categorical
    cuts = decile_cuts(labelled, numeric)
    rows = grouped_values(labelled, columns, cuts, F.lit(0).alias("new")).union(grouped_values(new, columns, cuts, F.lit(1).alias("new")))
    groups = rows.groupBy("column_name", "bin").agg(
        F.expr("count_if(new = 0)").alias("old_rows"),
        F.expr("count_if(new = 1)").alias("new_rows"),
        F.expr("count_if(new = 0 and is_null)").alias("old_nulls"),
        F.expr("count_if(new = 1 and is_null)").alias("new_nulls"),
    )
    totals = groups.groupBy("column_name").agg(
        F.count("bin").alias("k"),
        *[F.sum(c).alias(f"all_{c}") for c in ("old_rows", "new_rows", "old_nulls", "new_nulls")],
        F.sum(F.when(F.col("old_rows") == 0, F.col("new_rows")).otherwise(0)).alias("unseen"),
    )
    old_share, new_share = ((F.col(c) + 1) / (F.col(f"all_{c}") + F.col("k")) for c in ("old_rows", "new_rows"))
    part = (new_share - old_share) * F.log(new_share / old_share)
    # `totals` has one row for each column of the table.
    psi = groups.select("column_name", "old_rows", "new_rows").join(F.broadcast(totals), "column_name")
    psi = psi.groupBy("column_name").agg(F.sum(part).alias("psi"))
    return psi.join(F.broadcast(totals), "column_name").select(
        "column_name",
        "psi",
        F.expr("try_divide(all_old_nulls, all_old_rows)").alias("labelled_missing"),
        F.expr("try_divide(all_new_nulls, all_new_rows)").alias("new_missing"),
        F.when(~F.col("column_name").isin(numeric), F.col("unseen")).alias("unseen_rows"),
    )
