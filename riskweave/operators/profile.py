"""Exploratory profile of any set of tables, as long-form DataFrames.

Each report makes a fixed number of passes per table, whatever its width:
all columns are aggregated together and unpivoted afterwards. Only small
per-column statistics (bounded by the number of columns) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.operators.quantiles import table_quantiles

QUARTILES = (0.25, 0.5, 0.75)
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_categorical(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.BooleanType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _c(name: str):
    return F.col(f"`{name}`")


def column_type_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table with its type, its kind and its position (from 1)."""
    rows = []
    for table, df in tables.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            kind = "numeric" if is_numeric(f.dataType) else "categorical"
            rows.append((table, f.name, f.dataType.simpleString(), kind, pos))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, kind string, position int"
    )


def _missing_one(table: str, df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_c(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)],
    )
    long = counts.select(
        F.col("__rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(df.columns)])
        ).alias("e"),
    )
    return long.select(
        F.lit(table).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.missing").alias("missing"),
        F.bround(F.lit(100.0) * F.col("e.missing") / F.col("__rows"), 2).alias("percentage"),
    ).where(F.col("missing") > 0)


def missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with nulls: count, percentage (half-even, 2 places) and rank within the table."""
    parts = [_missing_one(t, df) for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name").orderBy(F.col("missing").desc(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SUMMARY_SCHEMA = (
    "table_name string, column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double, skew double, kurtosis double"
)


def _sample_skew(n, g1):
    if n < 3 or g1 is None:
        return None
    return g1 * math.sqrt(n * (n - 1)) / (n - 2)


def _sample_kurtosis(n, g2):
    if n < 4 or g2 is None:
        return None
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def _long_numeric(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """(table_name, column_name, x) for every non-null numeric value of every table."""
    parts = []
    for table, df in tables.items():
        cols = numeric_columns(df)
        if cols:
            parts.append(
                df.select(
                    F.lit(table).alias("table_name"),
                    F.explode(
                        F.array(*[F.struct(F.lit(c).alias("k"), _c(c).cast("double").alias("x")) for c in cols])
                    ).alias("e"),
                ).select("table_name", F.col("e.k").alias("column_name"), F.col("e.x").alias("x"))
            )
    return _union(parts) if parts else None


def _moments() -> list:
    return [
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("mn"),
        F.max("x").alias("mx"),
        F.skewness("x").alias("g1"),
        F.kurtosis("x").alias("g2"),
    ]


def column_statistics(tables: Mapping[str, DataFrame]) -> dict:
    """{(table, column): moments and quartiles} for every numeric column, in a fixed number of jobs over all tables."""
    long = _long_numeric(tables)
    if long is None:
        return {}
    quartiles, _ = table_quantiles({t: (df, numeric_columns(df)) for t, df in tables.items()}, QUARTILES)
    out = {}
    for r in long.groupBy("table_name", "column_name").agg(*_moments()).collect():
        key = (r["table_name"], r["column_name"])
        out[key] = r.asDict() | {f"q{int(p * 100)}": quartiles[(*key, p)] for p in QUARTILES}
    return out


def numeric_summary_stats(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: dict | None = None
) -> DataFrame:
    """Count, mean, sample std, extremes, quartiles, sample skewness and excess kurtosis per numeric column."""
    stats = column_statistics(tables) if stats is None else stats
    rows = []
    for table, df in tables.items():
        for c in numeric_columns(df):
            st = stats.get((table, c))
            n = st["n"] if st else 0
            if n == 0:
                rows.append((table, c, 0, None, None, None, None, None, None, None, None, None))
                continue
            constant = st["mn"] == st["mx"]
            skew = 0.0 if constant and n >= 3 else _sample_skew(n, st["g1"])
            kurt = 0.0 if constant and n >= 4 else _sample_kurtosis(n, st["g2"])
            rows.append(
                (table, c, n, st["mean"], st["std"] if n >= 2 else None, st["mn"], st["q25"], st["q50"], st["q75"],
                 st["mx"], skew, kurt)
            )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _histogram_one(table: str, df: DataFrame, columns: list[str], bins: int) -> DataFrame | None:
    spark = df.sparkSession
    ranges = df.agg(
        *[F.min(_c(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(_c(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    specs = []
    for i, c in enumerate(columns):
        lo, hi = ranges[f"lo{i}"], ranges[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        specs.append((c, lo, hi, (hi - lo) / bins))
    if not specs:
        return None
    binned = df.select(
        F.explode(
            F.array(
                *[
                    F.when(
                        _c(c).isNotNull(),
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.least(
                                F.floor((_c(c).cast("double") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)
                            ).cast("int").alias("bin"),
                        ),
                    )
                    for c, lo, hi, width in specs
                ]
            )
        ).alias("e")
    ).where(F.col("e").isNotNull())
    counts = binned.groupBy("e.column_name", "e.bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame(
        [(c, lo, width) for c, lo, hi, width in specs], "column_name string, lo double, width double"
    ).select(
        "column_name",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        "lo",
        "width",
    )
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def numeric_histogram(tables: Mapping[str, DataFrame], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bin counts (zero bins included) for every numeric column; the maximum falls in the last bin.

    Two jobs for all tables together: the ranges, then the bin counts.
    """
    long = _long_numeric(tables)
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame(
        [], "table_name string, column_name string, bin int, lower double, upper double, count bigint"
    )
    if long is None:
        return empty
    specs = []
    for r in long.groupBy("table_name", "column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect():
        lo, hi = r["lo"], r["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        specs.append((r["table_name"], r["column_name"], lo, (hi - lo) / bins))
    if not specs:
        return empty
    ranges = spark.createDataFrame(specs, "table_name string, column_name string, lo double, width double")
    # One row per numeric column: a small, bounded broadcast.
    binned = long.where(F.col("x").isNotNull()).join(F.broadcast(ranges), ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("table_name", "column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("table_name", "column_name", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["table_name", "column_name", "bin"], "left").select(
        "table_name",
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def category_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Value counts per string column, null included, ranked most frequent first (null last on ties)."""
    parts = []
    for table, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).alias("value")) for c in cols])).alias("e")
        )
        parts.append(
            long.groupBy("e.column_name", "e.value")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "count")
        )
    out = _union(parts)
    w = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("count").desc(), F.col("value").isNull(), F.col("value")
    )
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


BOX_SCHEMA = (
    "table_name string, column_name string, q1 double, median double, q3 double, iqr double, "
    "lower_whisker double, upper_whisker double, low_outliers bigint, high_outliers bigint"
)


def boxplot_summary(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: dict | None = None
) -> DataFrame:
    """Quartiles, whiskers at the last values inside 1.5 IQR of the box, and outlier counts."""
    stats = column_statistics(tables) if stats is None else stats
    fences = []
    for (t, c), st in stats.items():
        if st["n"] and st["q25"] is not None:
            q1, q3 = st["q25"], st["q75"]
            fences.append((t, c, q1, st["q50"], q3, q3 - q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))
    if not fences:
        return spark.createDataFrame([], BOX_SCHEMA)
    fence_df = spark.createDataFrame(
        fences, "table_name string, column_name string, q1 double, median double, q3 double, iqr double, lf double, hf double"
    )
    x = F.col("x")
    # One row per numeric column: a small, bounded broadcast.
    counted = (
        _long_numeric(tables)
        .join(F.broadcast(fence_df.select("table_name", "column_name", "lf", "hf")), ["table_name", "column_name"])
        .groupBy("table_name", "column_name")
        .agg(
            F.min(F.when(x >= F.col("lf"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("hf"), x)).alias("upper_whisker"),
            F.count_if(x < F.col("lf")).alias("low_outliers"),
            F.count_if(x > F.col("hf")).alias("high_outliers"),
        )
    )
    return fence_df.join(counted, ["table_name", "column_name"]).select(
        "table_name", "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "low_outliers", "high_outliers",
    )


def approximate_quartiles(tables: Mapping[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) and exact counts of every numeric column.

    One mergeable sketch per (table, column), all tables in one job.
    """
    long = _long_numeric(tables)
    spark = next(iter(tables.values())).sparkSession
    if long is None:
        return spark.createDataFrame(
            [], "table_name string, column_name string, count bigint, q25 double, q50 double, q75 double"
        )
    agg = long.groupBy("table_name", "column_name").agg(
        F.count("x").alias("count"), F.percentile_approx("x", list(QUARTILES), accuracy).alias("q")
    )
    return agg.where(F.col("count") > 0).select(
        "table_name", "column_name", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows and share of each label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def offset_check(tables: Mapping[str, DataFrame], checks: list[tuple[str, str]]) -> DataFrame:
    """Per (table, column): rows, rows with a positive offset (after the application) and null offsets."""
    by_table: dict[str, list[str]] = {}
    for t, c in checks:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        df = tables[t]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(_c(c) > 0).alias(f"late{i}") for i, c in enumerate(cols)],
            *[F.count_if(_c(c).isNull()).alias(f"null{i}") for i, c in enumerate(cols)],
        )
        parts.append(
            agg.select(
                F.col("rows"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("c"), F.col(f"late{i}").alias("l"), F.col(f"null{i}").alias("n"))
                            for i, c in enumerate(cols)
                        ]
                    )
                ).alias("e"),
            ).select(
                F.lit(t).alias("table_name"),
                F.col("e.c").alias("column_name"),
                "rows",
                F.col("e.l").alias("late_rows"),
                F.col("e.n").alias("null_rows"),
            )
        )
    return _union(parts)


def value_distribution(values: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of one column with each bin's share of the non-null values."""
    hist = _histogram_one("", values.select(column), [column], bins)
    if hist is None:
        return values.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, count bigint, share double"
        )
    total = F.sum("count").over(Window.partitionBy())
    return hist.select("bin", "lower", "upper", "count", (F.col("count") / total).alias("share"))


def gaussian_density(values: DataFrame, column: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3h to max + 3h, bandwidth h = s * n^(-1/5).

    Equal values are counted once and weighted, so the work grows with the
    number of distinct values rather than with the rows.
    """
    x = F.col(column).cast("double")
    stats = values.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = values.sparkSession
    n, s = stats["n"], stats["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    start, stop = stats["lo"] - 3 * h, stats["hi"] + 3 * h
    step = (stop - start) / (points - 1)
    weighted = values.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    grid_x = F.lit(start) + (F.col("point") - 1).cast("double") * F.lit(step)
    expanded = weighted.select("v", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    contrib = expanded.select(
        "point", (F.col("w") * F.exp(-F.pow((grid_x - F.col("v")) / F.lit(h), 2) / 2)).alias("k")
    )
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (
        contrib.groupBy("point")
        .agg(F.sum("k").alias("k"))
        .select(F.col("point").cast("int").alias("point"), grid_x.alias("x"), (F.col("k") * F.lit(norm)).alias("density"))
    )
