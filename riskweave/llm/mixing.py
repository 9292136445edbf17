"""Mixing sources to target weights, to the word.

Each source gets whole passes over its documents and a remainder. The remainder is a
subset whose sizes add up to it: documents are counted by exact size, most of the budget
is spread evenly over all sizes, and bounded-knapsack dynamic programming finds counts
that use up the rest. The documents of each size are then drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Words of each source's budget that dynamic programming fits exactly.
FITTED_WORDS = 20_000
#: Documents of one source and size are ranked within so many hash ranges, so that no task ranks all of them.
HASH_RANGES = 4096


def capped_shares(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the total size by weight; none gets over `most` times its size, and what is over is shared anew."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def counts_for_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, at most `counts`, for a total close to `budget` and not above it.

    Sizes share the budget evenly. Where what is left of it can't be filled exactly, less is shared and more is fitted.
    """
    if budget >= int((sizes * counts).sum()) or not len(sizes):
        return counts.astype(np.int64)
    best, most = np.zeros(len(sizes), dtype=np.int64), -1
    for even in (budget, budget // 2, 0):
        taken = _fitted_counts(sizes, counts, budget, even)
        total = int((sizes * taken).sum())
        if total > most:
            best, most = taken, total
        if total == budget:
            break
    return best


def _fitted_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, even: int) -> np.ndarray:
    """Take the same share of all sizes, `even` words at most, and fit the rest of `budget`."""
    taken, total = np.zeros(len(sizes), dtype=np.int64), int((sizes * counts).sum())
    use = sizes > 0
    taken[use] = [int(c) * even // total for c in counts[use]]
    left = budget - int((sizes * taken).sum())
    order = [i for i in np.argsort(-sizes, kind="stable") if use[i]]
    for most in (1, None):  # one more of each size first, so that long documents get no preference
        for i in order:
            room = min(int(counts[i] - taken[i]), max(0, left - FITTED_WORDS) // int(sizes[i]))
            add = room if most is None else min(room, most)
            taken[i] += add
            left -= add * int(sizes[i])
    # Every part is 1, 2, 4, ... documents of one size; part_of[w] is the first part that reaches w words.
    part_of, parts = np.full(left + 1, -1, dtype=np.int64), []
    reached = np.zeros(left + 1, dtype=bool)
    reached[0] = True
    for i in order[::-1]:
        rest, n = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while rest > 0 and not reached[left]:
            n = min(n, rest)
            words = n * int(sizes[i])
            fresh = np.flatnonzero(reached[: left + 1 - words] & ~reached[words:]) + words
            reached[fresh] = True
            part_of[fresh] = len(parts)
            parts.append((i, n, words))
            rest, n = rest - n, 2 * n
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n, words = parts[part_of[at]]
        taken[i] += n
        at -= words
    return taken


def mix_sources(
    documents: DataFrame, weight: Callable[[int, str | None], float], most_passes: int = 3, seed: int = 0
) -> DataFrame:
    """Take documents (doc_id, text, source) so that sources reach target weights of the total size.

    Size is the number of words. `weight(i, source)` gives the weight of the i-th source in code point order, null
    last; there is one row for each source on the driver. Targets stop at `most_passes` times the source's size, and the excess goes
    to the others. Returns doc_id, size, source_size, target, taken (words taken, repeats counted) and passes
    (times the document is taken). Documents without words are taken 0 words of, and follow their source's whole passes.
    The same rows give the same mix in any order; repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    source = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))  # sorts null last
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed))
    docs = saved(documents.select("doc_id", source.alias("source"), size.alias("size"), draw.alias("draw")), "sizes")

    totals = docs.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()
    sizes = [r["size"] for r in totals]
    weights = [weight(i, None if r.source == "1" else r.source[1:]) for i, r in enumerate(totals)]
    plan = []
    for r, target in zip(totals, capped_shares(sizes, weights, most_passes)):
        passes = min(most_passes, int(target // r["size"])) if r["size"] else 0
        plan.append((r.source, r["size"], target, passes, round(target - passes * r["size"])))
    plans = spark.createDataFrame(plan, "source string, source_size long, target double, passes int, budget long")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        take = counts_for_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]))
        return rows[["source", "size"]].assign(take=take)

    ranges = docs.withColumn("range", F.shiftrightunsigned("draw", 52).cast("int"))
    keys = ["source", "size", "range"]
    by_range = ranges.groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
    by_size = by_range.groupBy("source", "size").agg(F.sum("n").alias("n")).join(plans, "source")
    takes = by_size.groupBy("source").applyInPandas(choose, "source string, size long, take long")
    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    needs = by_range.select(*keys, before.alias("before")).join(takes, ["source", "size"]).where("take > before")
    needs = needs.select(*keys, (F.col("take") - F.col("before")).alias("need"))

    rank = F.row_number().over(Window.partitionBy(keys).orderBy("draw", "doc_id"))
    ranked = ranges.withColumn("rank", rank).join(needs, keys, "left").join(plans, "source")
    passes = F.col("passes") + F.coalesce((F.col("rank") <= F.col("need")).cast("int"), F.lit(0))
    return ranked.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * passes).alias("taken"), passes.alias("passes")
    )


def cycling_weight(i: int, source: str | None) -> float:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources in order."""
    return 1.0 + i % 3


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words that the mix takes of them."""
    return mix_sources(read_documents(spark, folder), cycling_weight)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: each document as often as the mix takes it. Rows that share a doc_id are taken alike."""
    mix = mix_sources(docs, cycling_weight).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("passes").alias("mix_passes"))
    taken = docs.join(mix.where("mix_passes > 0"), F.col("doc_id").eqNullSafe(F.col("mix_id")))
    return taken.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), "mix_passes"))).select(docs.columns)
