"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, on hashed byte trigrams,
tells on which side of the code a text lies; the language whose codeword costs the least loss,
weighted by how well each bit separates the languages, is chosen. Codewords differ in several bits, so a few
wrong bits are corrected, and texts near two codewords are marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.batches import Texts, text_slices
from riskweave.llm.storage import read_documents

BUCKETS = 1 << 14
#: About so many documents of each language are learned from.
ROWS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
#: A text's evidence counts as that of so many independent trigrams at most.
MOST_EVIDENCE = 40

_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Letters in lower case and bytes of longer characters stay; all else is a gap.
_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b * (b > 127) for b in range(256)], np.uint32)


def trigrams(texts: Texts) -> np.ndarray:
    """The bucket of the three bytes from each byte on; texts end in gaps, and bucket 0 stands for gaps alone."""
    codes = _LETTERS[texts.data]
    grams = codes.copy()
    grams[:-1] |= codes[1:] << np.uint32(8)
    grams[:-2] |= codes[2:] << np.uint32(16)
    for back, keep in ((1, 0xFF), (2, 0xFFFF)):
        ends = (texts.offsets[1:] - back)[texts.lengths >= back]
        grams[ends] &= np.uint32(keep)
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(18)
    return np.where(grams == 0, 0, np.maximum(buckets, 1))


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each class: all ways to part up to five classes, else the best of many random codes."""
    if classes <= 5:
        numbers = np.arange(1, max(2, 1 << (classes - 1)))
        return np.where(numbers >> np.arange(classes)[:, None] & 1, 1, -1)
    draw, best, distance = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], (classes, int(np.ceil(12 * np.log2(classes)))))
        code = code[:, np.abs(code.sum(0)) < classes]
        apart = (code.shape[1] - code @ code.T) // 2
        nearest = int((apart + np.eye(classes, dtype=int) * 10**6).min())
        if nearest > distance:
            best, distance = code, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # of each bucket for each bit
    trust: np.ndarray  # of each bit

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the choice is ambiguous, for each text."""
        buckets = trigrams(texts)
        used = texts.totals(buckets > 0)
        evidence = np.zeros((len(used), self.code.shape[1]))
        some = np.flatnonzero(texts.lengths)
        if len(some):
            evidence[some] = np.add.reduceat(self.weights[buckets], texts.offsets[some], axis=0)
        evidence *= (np.minimum(used, MOST_EVIDENCE) / np.maximum(used, 1))[:, None]
        loss = np.logaddexp(0, -self.code[None] * evidence[:, None]) @ self.trust
        chance = np.exp(loss.min(1)[:, None] - loss)
        chance /= chance.sum(1)[:, None]
        best = chance.argmax(1)
        score = chance[np.arange(len(best)), best]
        names = [self.languages[i] for i in best]
        for i in np.flatnonzero(texts.totals(_ASCII_LETTER[texts.data]) == 0):
            text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
            if not any(map(str.isalpha, text)):
                names[i], score[i] = UNDETERMINED, 0.0
        return names, score, score < 0.8


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for texts in text_slices(batch):
            languages = np.array(texts.rows.column("lang").to_pylist(), dtype=object)
            buckets = trigrams(texts)
            for name in set(languages):
                own = np.repeat(languages == name, texts.lengths)
                counts[name] = counts.get(name, 0) + np.bincount(buckets[own], minlength=BUCKETS)
    for name, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used], pa.int64())],
            ["lang", "bucket", "n"],
        )


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with text and lang; rows without either are left out.

    Of frequent languages, about `rows_per_language` rows are drawn by a hash of the text. Without any row, the
    model knows `und` alone.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").count()
    share = sizes.select(F.col("lang").alias("language"), (F.lit(rows_per_language) / F.col("count")).alias("share"))
    drawn = rows.join(F.broadcast(share), F.col("lang") == F.col("language"))  # one row a language; the model holds more
    drawn = drawn.where(F.shiftrightunsigned(F.xxhash64("text"), 33) / float(1 << 31) < F.col("share"))
    counts = drawn.select("text", "lang").mapInArrow(_language_counts, "lang string, bucket int, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # languages x BUCKETS at most
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([UNDETERMINED], np.ones((1, 1)), np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    counts = np.zeros((len(languages), BUCKETS))
    counts[[languages.index(x) for x in table["lang"]], table["bucket"]] = table["n"]
    counts[:, 0] = 0
    shares = (counts + 0.5) / (counts + 0.5).sum(1)[:, None]
    code = codewords(len(languages))
    sides = [shares[code[:, b] == s].mean(0) if (code[:, b] == s).any() else shares.mean(0) for b in range(code.shape[1]) for s in (1, -1)]
    weights = np.stack([np.log(a / b) for a, b in zip(sides[::2], sides[1::2])], axis=1)
    weights[counts.sum(0) < 5] = 0
    margins = (shares @ weights) * code  # how far each language lies on its own side of each bit
    trust = np.clip(margins.min(0), 0.05, None)
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.mean())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text of `documents` (doc_id, text).

    Returns doc_id, lang_pred (`und` for texts without a letter), score (0 to 1) and ambiguous, for each row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch):
                names, score, ambiguous = shared.value.predict(texts)
                columns = [texts.rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return documents.select("doc_id", "text").mapInArrow(predict, schema)


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of those with a known one; held_out marks the others."""
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
