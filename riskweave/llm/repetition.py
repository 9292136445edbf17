"""Repetition inside documents, from suffix arrays over words, and rules on top of it.

Suffixes are sorted by prefix doubling from single words on. A suffix that differs from all others keeps
its rank and isn't sorted again. The longest common prefixes of neighbours in the suffix array give, for
each position, the longest substring that starts there and occurs again. The union of these spans is all repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.batches import Words, document_of, lines_of, mix, segment_sums, text_slices, windows_of, words_of
from riskweave.llm.storage import read_documents

MIN_WORDS = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long"
)


def repeated_spans(words: Words, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that start a repeat within their text, and the length of the longest one in words."""
    n, document = len(words.hashes), document_of(words)
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not n:
        return nothing
    ends = words.offsets[1:][document]
    keys = words.hashes ^ mix(document.astype(np.uint64) + np.uint64(1))
    at, rank, length, levels = np.arange(n), np.append(np.zeros(n, np.int64), -1), 1, []
    while True:  # rank: the number of suffixes whose first `length` words come before
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        before, place = rank[at], np.arange(len(at))
        fresh = np.append(True, keys[1:] != keys[:-1])
        parted = np.append(True, before[1:] != before[:-1])
        rank = rank.copy()
        rank[at] = before + np.maximum.accumulate(place * fresh) - np.maximum.accumulate(place * parted)
        at = at[~(fresh & np.append(fresh[1:], True))]
        if not len(at):
            break
        levels.append((length, rank))
        keys = rank[at] * (n + 1) + np.where(at + length < ends[at], rank[at + length] + 1, 0)
        length *= 2
    if not levels:
        return nothing
    suffixes = np.argsort(rank[:n])
    first = [ranks for length, ranks in levels if length <= least][-1][suffixes]
    near = np.flatnonzero(first[:-1] == first[1:])
    left, right = suffixes[near], suffixes[near + 1]
    shared = np.zeros(len(near), np.int64)
    for length, ranks in reversed(levels):
        shared += length * (ranks[left + shared] == ranks[right + shared])
    common = np.zeros(n + 1, np.int64)
    common[near + 1] = shared
    longest = np.maximum(common[:-1], common[1:])
    return suffixes[longest >= least], longest[longest >= least]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            words, lines = words_of(texts, fold=False), lines_of(texts)
            starts, lengths = repeated_spans(words)
            n_texts, document = len(texts.lengths), document_of(words)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + lengths, -1)
            longest = np.zeros(n_texts, np.int64)
            np.maximum.at(longest, document[starts], lengths)
            line_keys = np.unique(np.stack([document_of(lines).astype(np.uint64), lines.hashes]), axis=1)[0] if len(lines.hashes) else []
            distinct = np.bincount(np.asarray(line_keys, np.int64), minlength=n_texts)
            in_words = (texts.data & 0xC0) != 0x80
            in_words &= ~((texts.data == 0x20) | ((texts.data >= 0x09) & (texts.data <= 0x0D)))
            columns = [
                np.diff(words.offsets),
                texts.totals(in_words),
                texts.totals(SYMBOLS[texts.data]),
                np.diff(lines.offsets) - distinct,
                segment_sums(np.cumsum(change[:-1]) > 0, words.offsets),
                longest,
            ]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]], names)


def repetition_rules(
    documents: DataFrame, least_words: int = 10, most_repeated_percent: int = 20, longest_repeat: int = 50
) -> DataFrame:
    """Measure every whole text of `documents` (doc_id, text) and apply the repetition rules.

    Words are equal only if they are written alike, capitals included. Returns, for each row: doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words inside a repeat of five words or more, first occurrence
    included), longest_repeat (in words), base_failed (too few words, or too large a repeated part) and kept (neither
    that nor a single repeat of more than `longest_repeat` words). A null or empty text has no words and fails.
    """
    counted = documents.select("doc_id", "text").mapInArrow(_count, COUNTS)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= longest_repeat)
    )


def repetition_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of all documents."""
    return repetition_rules(read_documents(spark, folder))
