"""A quality classifier on graded ratings: cumulative-link regression over hashed text.

Grades are ordered (0: poor, 1: harmful but well written, 2: good). One weight for each hashed feature
gives a text's worth; ordered thresholds turn it into the chance of each grade. Features are the words of the
text, their beginnings (which inflected and compound words share) and a few of the text's proportions (symbols,
capitals, repeated words, ...), cut into steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.batches import Texts, Words, beginnings_of, document_of, text_slices, words_of
from riskweave.llm.storage import read_documents, saved

#: Poor, harmful but well written, good.
GRADES = 3
WORD_BUCKETS = 1 << 20
#: The model is fitted on about so many rated documents, and on so many features of theirs.
RATED_ROWS = 20_000
FEATURES = 1024
LEAST_DOCUMENTS = 5
#: Features of documents that a round of the fit looks at together.
SLICE_ENTRIES = 200_000
STEM_BYTES = (4, 5)

_STEPS = np.array([0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.6])
_NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PROPORTIONS = [np.isin(np.arange(256), list(group)) for group in (b"#*$%&<>@", b"|", b"!", bytes(range(65, 91)), b"0123456789", b".,")]


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as text numbers and feature numbers."""
    words, n_texts = words_of(texts, _NOT_IN_WORDS), len(texts.lengths)
    document = document_of(words)

    def distinct_in_text(found: Words) -> np.ndarray:
        return np.unique(document * WORD_BUCKETS + (found.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))

    keys = distinct_in_text(words)
    n_words, distinct = np.diff(words.offsets), np.bincount(keys // WORD_BUCKETS, minlength=n_texts)
    stems = [distinct_in_text(beginnings_of(texts, _NOT_IN_WORDS, width)) for width in STEM_BYTES]
    keys = np.concatenate([keys, *stems])
    per_byte = [texts.totals(kind[texts.data]) / np.maximum(texts.lengths, 1) for kind in _PROPORTIONS]
    shapes = [*per_byte, 1 - distinct / np.maximum(n_words, 1), np.minimum(n_words, 1000) / 1000]
    steps = np.stack([WORD_BUCKETS + 8 * i + np.searchsorted(_STEPS, x) for i, x in enumerate(shapes)], axis=1)
    numbers = np.concatenate([keys % WORD_BUCKETS, steps.ravel()])
    return np.concatenate([keys // WORD_BUCKETS, np.repeat(np.arange(n_texts), len(shapes))]), numbers


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    features: np.ndarray  # sorted feature numbers
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than grades

    def chances(self, texts: Texts) -> np.ndarray:
        """The chance of each text to have grade k + 1 or more, for each k."""
        document, numbers = text_features(texts)
        at = np.minimum(np.searchsorted(self.features, numbers), len(self.features) - 1)
        weights = np.where(self.features[at] == numbers, self.weights[at], 0.0)
        worth = np.bincount(document, weights, minlength=len(texts.lengths))
        return _sigmoid(worth[:, None] - self.thresholds)


def fit_cumulative_link(
    lengths: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, top: int, penalty: float = 1e-4, rounds: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of grades 0 to `top`, by Adam on all rows.

    P(grade <= k) = sigmoid(threshold k - worth). `feature` has the features of all rows in a row, `lengths` says how many each has.
    A round goes through them in slices, so that it needs little memory besides `feature` itself.
    """
    n = len(grade)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    edges = np.unique([0, *np.searchsorted(ends, np.arange(SLICE_ENTRIES, ends[-1], SLICE_ENTRIES)), n])
    slices = [(slice(i, j), feature[ends[i] : ends[j]]) for i, j in zip(edges, edges[1:])]
    below = np.cumsum(np.bincount(grade, minlength=top + 1))[:-1] / n
    first = np.log((below + 1e-3) / (1 - below + 1e-3))
    values = np.concatenate([np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    high, low = np.minimum(grade, top - 1), np.maximum(grade - 1, 0)
    for t in range(1, rounds + 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1 :])
        thresholds = values[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        worth = np.concatenate(
            [np.bincount(np.repeat(np.arange(k.stop - k.start), lengths[k]), weights[own], k.stop - k.start) for k, own in slices]
        )
        upper = np.where(grade == top, 1.0, _sigmoid(thresholds[high] - worth))
        lower = np.where(grade == 0, 0.0, _sigmoid(thresholds[low] - worth))
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.bincount(low, d_lower, minlength=top) - np.bincount(high, d_upper, minlength=top)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        by_row = d_upper - d_lower
        by_feature = sum(np.bincount(own, np.repeat(by_row[k], lengths[k]), n_features) for k, own in slices)
        slope = np.concatenate([by_feature, tail[:1], tail[1:] * gaps]) / n
        slope[:n_features] += penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values -= 0.1 * (1 - t / (rounds + 1)) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return values[:n_features], values[n_features] + np.concatenate([[0], np.cumsum(np.exp(values[n_features + 1 :]))])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            document, numbers = text_features(texts)
            grades = np.asarray(texts.rows.column("grade").to_numpy(zero_copy_only=False), np.int64)[document]
            keys, n = np.unique(numbers * 64 + grades, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys // 64), pa.array(keys % 64), pa.array(n)], ["feature", "grade", "n"])


def fit_quality(rated: DataFrame, grades: int = GRADES) -> QualityModel:
    """Learn from rated documents (text, grade: int from 0, below `grades`, which is 64 at most), a table of bounded size.

    Features are chosen by how unevenly they occur over the grades. Grades that no document has get next to no chance. Without
    any rated document nothing speaks against a text, and all get the best grade.
    """
    sizes = {r.grade: r["count"] for r in rated.groupBy("grade").count().collect()}
    if not sizes:
        return QualityModel(np.zeros(1, np.int64), np.zeros(1), np.full(grades - 1, -40.0))
    counts = rated.select("text", "grade").mapInArrow(_feature_counts, "feature long, grade long, n long")
    total = sum(sizes.values())
    by_grade = [F.sum(F.when(F.col("grade") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in sizes]
    expected = {g: F.col("n") * (size / total) for g, size in sizes.items()}
    unevenness = sum((F.col(f"n{g}") - expected[g]) ** 2 / expected[g] for g in sizes)
    chosen = (
        counts.groupBy("feature").agg(F.sum("n").alias("n"), *by_grade).where(F.col("n") >= LEAST_DOCUMENTS)
        .orderBy(unevenness.desc(), "feature").limit(FEATURES).select("feature").toPandas()["feature"]
    )
    features = np.sort(chosen.to_numpy(np.int64))
    if not len(features):
        features = np.zeros(1, np.int64)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                document, numbers = text_features(texts)
                at = np.minimum(np.searchsorted(features, numbers), len(features) - 1)
                found = features[at] == numbers
                order = np.argsort(document[found], kind="stable")
                lengths = np.bincount(document[found], minlength=len(texts.lengths))
                own = np.split(at[found][order].astype("<u2"), np.cumsum(lengths)[:-1])
                yield pa.RecordBatch.from_arrays([texts.rows.column("grade"), pa.array([x.tobytes() for x in own], pa.binary())], ["grade", "features"])

    rows = rated.select("text", "grade").mapInArrow(entries, "grade int, features binary").collect()
    feature = np.frombuffer(b"".join(r.features for r in rows), "<u2")
    lengths, grade = np.array([len(r.features) // 2 for r in rows]), np.array([r.grade for r in rows])
    del rows
    return QualityModel(features, *fit_cumulative_link(lengths, feature, grade, len(features), grades - 1))


def rated_documents(documents: DataFrame, labels: DataFrame, most_rows: int = RATED_ROWS) -> DataFrame:
    """About `most_rows` of the labelled documents, drawn by a hash of their id, with their grade.

    Labels say quality 0 or 1 and toxic 0 or 1; rows with a null in either are left out.
    """
    known = labels.where("quality is not null and toxic is not null and doc_id is not null")
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / float(1 << 31) <= share)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    drawn = drawn.select(F.col("doc_id").alias("rated_id"), grade.alias("grade")).limit(2 * most_rows)
    return documents.join(F.broadcast(drawn), F.col("doc_id") == F.col("rated_id")).select("text", "grade")


def grade_documents(documents: DataFrame, model: QualityModel, least_chance: float = 0.7) -> DataFrame:
    """Grade every whole text of `documents` (doc_id, text; null: empty).

    Returns doc_id, expected_grade, tail_probability (the chance of the best grade) and kept (at least `least_chance`), one row for each row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                chances = shared.value.chances(texts)
                columns = [texts.rows.column("doc_id"), pa.array(chances.sum(1)), pa.array(chances[:, -1])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability"])

    schema = "doc_id long, expected_grade double, tail_probability double"
    graded = documents.select("doc_id", "text").mapInArrow(grade, schema)
    return graded.withColumn("kept", F.col("tail_probability") >= least_chance)


def _fitted(spark: SparkSession, documents: DataFrame, folder: str) -> QualityModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_quality(saved(rated_documents(documents, labels), "rated-documents"))


def grade_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents, learned from the rated ones."""
    documents = read_documents(spark, folder)
    return grade_documents(documents, _fitted(spark, documents, folder))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str, least_chance: float = 0.7) -> DataFrame:
    """Pipeline stage: only documents that are probably of the best grade, with all their columns."""
    shared = spark.sparkContext.broadcast(_fitted(spark, docs, folder))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                yield texts.rows.filter(pa.array(shared.value.chances(texts)[:, -1] >= least_chance))

    return docs.mapInArrow(keep, docs.schema)
