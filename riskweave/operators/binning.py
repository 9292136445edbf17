"""Weight-of-evidence binning of numeric features, with an information value per feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.quantiles import exact_quantiles

DECILE_CUTS = tuple(round(0.1 * k, 1) for k in range(1, 10))
# Features with an information value at or above this are kept.
IV_KEEP = 0.02


def _c(name: str):
    return F.col(f"`{name}`")


def decile_cuts(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Per column, the distinct interpolated 10th..90th percentiles; none for a column without values."""
    q = exact_quantiles(df, columns, DECILE_CUTS)
    return {c: sorted({q[(c, p)] for p in DECILE_CUTS if q[(c, p)] is not None}) for c in columns}


def bin_number(column: str, cuts: list[float]) -> Column:
    """0 for null, else k for values above cut k-1 and at most cut k."""
    x = _c(column).cast("double")
    expr = F.lit(len(cuts) + 1)
    for k in range(len(cuts), 0, -1):
        expr = F.when(x <= F.lit(cuts[k - 1]), F.lit(k)).otherwise(expr)
    return F.when(x.isNull(), F.lit(0)).otherwise(expr)


def numeric_woe_bins(df: DataFrame, columns: list[str], label: str = "TARGET") -> DataFrame:
    """Per (column, non-empty bin): bounds, positives, negatives, woe; per column iv and keep.

    Bins are those of `bin_number` at the `decile_cuts`. One pass
    counts every (column, bin, label) cell with map-side combining.
    """
    spark = df.sparkSession
    cuts = decile_cuts(df, columns)
    totals = df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")).first()
    P, N = int(totals["P"]), int(totals["N"])

    long = df.select(
        F.col(label).alias("__y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), bin_number(c, cuts[c]).alias("bin")) for c in columns])).alias("e"),
    )
    counts = long.groupBy("e.column_name", "e.bin").agg(
        F.count_if(F.col("__y") == 1).alias("pos"), F.count_if(F.col("__y") == 0).alias("neg")
    )
    bounds = spark.createDataFrame(
        [
            (c, k, cuts[c][k - 2] if k >= 2 else None, cuts[c][k - 1] if k <= len(cuts[c]) else None)
            for c in columns
            for k in range(1, len(cuts[c]) + 2)
        ],
        "column_name string, bin int, lower double, upper double",
    )
    p_share = (F.col("pos") + 1) / F.lit(P + 2)
    n_share = (F.col("neg") + 1) / F.lit(N + 2)
    woe = F.log(p_share / n_share)
    binned = counts.join(F.broadcast(bounds), ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"), "lower", "upper", "pos", "neg", woe.alias("woe"),
        ((p_share - n_share) * woe).alias("__part"),
    )
    # A column has at most 11 bins, so the per-column window is small.
    iv = F.sum("__part").over(Window.partitionBy("column_name"))
    return binned.select(
        "column_name", "bin", "lower", "upper", F.col("pos").cast("bigint").alias("pos"), F.col("neg").cast("bigint").alias("neg"),
        "woe", iv.alias("iv"), (iv >= F.lit(IV_KEEP)).alias("keep"),
    )
