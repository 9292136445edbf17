"""Seeded, exact-size row selection that scales: stratified holdouts, folds and samples.

Each row gets a 64-bit hash of (seed, key). Rows are ranked within their class
by (hash, key) without ever sorting a whole class in one task: hashes are cut
into 2^16 buckets, bucket counts give each bucket's starting rank, and rows are
ranked only within their (class, bucket). The choice depends on the seed and
the keys alone, never on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def row_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))


def class_rank(df: DataFrame, key: str, seed: int, label: str | None = None) -> DataFrame:
    """Add `__class` and `__rank`, the 0-based rank of each row within its class by (hash, key)."""
    klass = F.col(label) if label else F.lit(0)
    h = row_hash(key, seed)
    hashed = df.select("*", klass.alias("__class"), h.alias("__h")).withColumn(
        "__bucket", F.shiftrightunsigned(F.col("__h"), 64 - BUCKET_BITS)
    )
    counts = hashed.groupBy("__class", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    start = Window.partitionBy("__class").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__class", "__bucket", F.coalesce(F.sum("__n").over(start), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy("__class", "__bucket").orderBy("__h", key)
    # At most 2^16 rows per class: bounded whatever the input size.
    ranked = hashed.join(F.broadcast(offsets), ["__class", "__bucket"]).withColumn(
        "__rank", F.col("__offset") + F.row_number().over(within) - 1
    )
    return ranked.drop("__h", "__bucket", "__offset")


def stratified_quotas(class_counts: dict, share: float) -> dict:
    """Per-class validation counts: floor or ceiling of each class's part of ceil(share * n), summing to it."""
    n = sum(class_counts.values())
    total = math.ceil(share * n - 1e-12)
    exact = {c: total * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), str(c)))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, share: float = 0.15, seed: int = 42) -> DataFrame:
    """Add boolean `is_validation`: a seeded holdout of ceil(share * n) rows keeping class proportions."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, share)
    ranked = class_rank(df, key, seed, label)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("__class") == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn("is_validation", F.col("__rank") < quota).drop("__class", "__rank")


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add `fold` (1..folds): per class, fold sizes differ by at most one row."""
    ranked = class_rank(df, key, seed, label)
    return ranked.withColumn("fold", (F.col("__rank") % folds + 1).cast("int")).drop("__class", "__rank")


def exact_sample(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) distinct rows, chosen by seeded hash of the key."""
    ranked = class_rank(df, key, seed)
    return ranked.where(F.col("__rank") < size).drop("__class", "__rank")
