"""Packing documents into training sequences of fixed length by the sum-of-squares rule.

Lengths are whole tokens, so open sequences differ only in their gap. A piece goes
where the squared numbers of open sequences per gap add up to the least
afterwards; this keeps all gaps in stock, so that later pieces close sequences
exactly. Longest pieces come first, and a new sequence opens only when none has room.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents, saved
from riskweave.llm.tokens import shared_definition, tokenizer_path, word_tokenizer

#: Pieces packed together by one task; the few sequences left open by each task are all that is lost to splitting.
PIECES_PER_GROUP = 120_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Whole if it fits, else full pieces after a first one with what is over."""
    over = n_tokens % capacity
    return ([over] if over else []) + [capacity] * (n_tokens // capacity)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to `capacity`."""
    stock = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum of squares by 2 (stock[g - size] - stock[g] + 1).
        change = np.where(stock[size:] > 0, stock[: capacity - size + 1] - stock[size:], np.iinfo(np.int64).max)
        gap = size + int(np.argmin(change))
        if stock[gap]:
            stock[gap] -= 1
            number = by_gap[gap].pop()
        else:
            gap, number, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:  # full sequences are closed
            stock[gap - size] += 1
            by_gap[gap - size].append(number)
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each whole text (null: empty), add `end_id` and cut what is longer than `capacity`."""
    definition = shared_definition(documents.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(definition.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids, start = memoryview(words.encode(text.as_py() or "") + end), 0
                for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Place all `documents` (doc_id, text) in as few sequences of at most `capacity` tokens as possible.

    Returns one row for each piece: doc_id, piece (from 0), start (ids of its document before it), length,
    ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit integers), sequence_id and offset (its place; pieces
    of a sequence follow each other without gaps). A null or empty text is the end id alone. Repeated rows are
    packed as often as they come. An empty table gives no rows.
    """
    pieces = saved(token_pieces(documents, tokenizer, end_id, capacity), "token-pieces")
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(rest.count() / PIECES_PER_GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + rows["part"], offset=offset).drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    packed = rest.withColumn("part", part).groupBy("part").applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the training sequences of the documents that are left."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
