"""Token ids in compressed files: range asymmetric numeral coding with one frequency table for the corpus.

A token file set is a folder with two Parquet tables:

- `frequencies` (token, frequency): frequencies add up to 2**20; every block shares them.
- `blocks`: one row for each run of whole documents, numbered in document order by
  (part, block). A block is coded by itself, so blocks decode in parallel. Its ids are
  dealt over interleaved lanes that share one stream of 32-bit words. `positions`,
  `states` and `checksums` hold a checkpoint for every few hundred steps: decoding can
  start at any of them, and each stretch has a CRC-32 of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents, saved
from riskweave.llm.tokens import shared_definition, tokenizer_path, word_tokenizer
from riskweave.session import work_folder

SCALE_BITS = 20
BLOCK_TOKENS = 1 << 18
MOST_LANES = 1024
CHECKPOINT_STEPS = 128

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)
_SLOTS = np.uint64((1 << SCALE_BITS) - 1)
_WORD_BITS = np.uint64((1 << 32) - 1)
_NONE = np.zeros(0, np.uint32)

RUNS = (
    "part int, block int, start long, doc_ids array<long>, doc_tokens array<long>, ids binary, "
    "token array<long>, uses array<long>"
)
BLOCKS = (
    "part int, block int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, lanes int, "
    "payload binary, positions array<long>, states binary, checksums array<long>"
)


class Coder:
    """Codes ids by a frequency table (frequencies by id, adding up to 2**20)."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
        self.both = self.frequency | (self.below << _WORD)

    def encode(self, ids: np.ndarray) -> dict:
        lanes = int(np.clip(len(ids) >> 8, 1, MOST_LANES))
        frequency, below = self.frequency[ids], self.below[ids]
        limit = frequency << np.uint64(63 - SCALE_BITS)
        state = np.full(lanes, _LOW)
        words, written, points = [], 0, []
        for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):  # backwards, so that decoding runs forwards
            now = slice(start, start + lanes)
            f = frequency[now]
            x = state[: len(f)]
            full = np.flatnonzero(x >= limit[now])
            over = x.take(full)
            words.append(over.astype(np.uint32))
            written += len(over)
            x[full] = over >> _WORD
            quotient = x // f
            x[:] = (quotient << _BITS) + (x - quotient * f) + below[now]
            if start % (lanes * CHECKPOINT_STEPS) == 0:
                points.append((written, state.copy()))
        points.reverse()
        stretch = lanes * CHECKPOINT_STEPS
        return {
            "lanes": lanes,
            "payload": np.concatenate([_NONE, *words[::-1]]).tobytes(),
            "positions": [written - at for at, _ in points],
            "states": b"".join(x.tobytes() for _, x in points),
            "checksums": [zlib.crc32(ids[i : i + stretch].astype("<u4")) for i in range(0, len(ids), stretch)],
        }

    def decode(self, block: dict, point: int | None = None) -> np.ndarray:
        """All ids of a block, or those from checkpoint `point` to the next one. Raises ValueError on damaged data."""
        lanes, stretch = block["lanes"], block["lanes"] * CHECKPOINT_STEPS
        points = range(len(block["positions"])) if point is None else [point]
        words = np.frombuffer(block["payload"], dtype=np.uint32)
        states = np.frombuffer(block["states"], dtype=np.uint64).reshape(-1, lanes)
        out = []
        for k in points:
            ids = np.empty(min(stretch, block["n_tokens"] - k * stretch), dtype=np.uint32)
            state, at = states[k].copy(), block["positions"][k]
            for start in range(0, len(ids), lanes):
                x = state[: len(ids) - start]
                slot = x & _SLOTS
                symbol = self.symbol.take(slot.view(np.int64))
                ids[start : start + lanes] = symbol
                both = self.both.take(symbol)
                x >>= _BITS
                x *= both & _WORD_BITS
                x += slot - (both >> _WORD)
                low = np.flatnonzero(x < _LOW)
                more = words[at : at + len(low)]
                if len(more) < len(low):
                    raise ValueError("a token block ends too early")
                x[low] = (x.take(low) << _WORD) | more
                at += len(low)
            if zlib.crc32(ids) != block["checksums"][k]:
                raise ValueError(f"checksum mismatch in block {block.get('part')}/{block.get('block')}, stretch {k}")
            out.append(ids)
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to add up to 2**20, with at least 1 for every id that occurs."""
    total, full = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    scaled = np.zeros(len(counts), dtype=np.int64)
    scaled[used] = np.maximum(1, (counts[used] * (full / total)).astype(np.int64))
    over = int(scaled.sum()) - full
    for i in used[np.argsort(-scaled[used], kind="stable")]:  # the most frequent ids bear the rounding
        change = min(over, int(scaled[i]) // 2) if over > 0 else over
        scaled[i] -= change
        over -= change
        if not over:
            break
    return scaled


def token_runs(documents: DataFrame, definition, end_id: int) -> DataFrame:
    """Encode texts in ascending doc_id order and join whole documents to runs of about `BLOCK_TOKENS` ids.

    The last run of each partition also says how often the partition uses each token.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(definition.value), np.array([end_id], dtype="<u4").tobytes()
        part, block, start, size, docs, sizes, ids = TaskContext.get().partitionId(), 0, 0, 0, [], [], []
        uses = np.zeros(0, np.int64)

        def run(last: bool = False) -> pa.RecordBatch:
            nonlocal uses
            packed = b"".join(ids)
            found = np.bincount(np.frombuffer(packed, dtype="<u4"), minlength=len(uses))
            found[: len(uses)] += uses
            uses = found
            row = {"part": part, "block": block, "start": start, "doc_ids": docs, "doc_tokens": sizes, "ids": packed}
            if last:
                row |= {"token": np.flatnonzero(uses), "uses": uses[uses > 0]}
            return pa.RecordBatch.from_pylist([row], schema=_RUN_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packed = tokenizer.encode(text.as_py() or "") + end
                docs.append(doc_id)
                sizes.append(len(packed) // 4)
                ids.append(packed)
                size += sizes[-1]
                if size >= BLOCK_TOKENS:
                    yield run()
                    block, start, size, docs, sizes, ids = block + 1, start + size, 0, [], [], []
        if block or docs:
            yield run(last=True)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, RUNS)


_RUN_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("ids", pa.binary()),
        ("token", pa.list_(pa.int64())),
        ("uses", pa.list_(pa.int64())),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("lanes", pa.int32()),
        ("payload", pa.binary()),
        ("positions", pa.list_(pa.int64())),
        ("states", pa.binary()),
        ("checksums", pa.list_(pa.int64())),
    ]
)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode `documents` (doc_id, text) with a tokenizer file and write a token file set to the new folder `path`.

    Documents follow each other in ascending doc_id order (null first), each closed by `end_id`; a null
    or empty text is that id alone. Repeated doc_ids are kept as documents of their own. An empty
    table gives an empty file set. The ids are worked out once, counted, and then coded.
    """
    spark = documents.sparkSession
    runs = saved(token_runs(documents, shared_definition(spark, tokenizer), end_id), "token-runs")
    used = runs.where("token is not null").select(F.inline(F.arrays_zip("token", "uses")))
    rows = used.groupBy("token").agg(F.sum("uses").alias("n")).collect()  # at most one for each id of the vocabulary
    counts = np.zeros(max((r.token for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        counts[r.token] = r.n
    frequencies = scaled_frequencies(counts)
    table = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(table, "token int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row.pop("ids"), dtype="<u4")
                yield pa.RecordBatch.from_pylist([row | {"n_tokens": len(ids)} | coder.encode(ids)], schema=_BLOCK_SCHEMA)

    runs.select("part", "block", "start", "doc_ids", "doc_tokens", "ids").mapInArrow(code, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _decoded(spark: SparkSession, path: str, schema: str, rows_of) -> DataFrame:
    """Decode all blocks of a file set and turn each into rows by `rows_of(block, ids, edges)`."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()  # at most one for each id of the vocabulary
    frequencies = np.zeros(max((r.token for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        frequencies[r.token] = r.frequency
    shared = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                yield rows_of(block, coder.decode(block), np.cumsum([0, *block["doc_tokens"]]))

    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").mapInArrow(decode, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id and ids (with the closing id), decoded and checked block by block."""

    def rows(block: dict, ids: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), lists], ["doc_id", "ids"])

    return _decoded(spark, path, "doc_id long, ids array<int>", rows)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in a file set, with a digest of the ids read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (CRC-32 of the
    ids as little-endian unsigned 32-bit integers).
    """

    def rows(block: dict, ids: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        ids = ids.astype("<u4")
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block["doc_ids"], pa.int64()),
                pa.array([block["part"]] * len(block["doc_ids"]), pa.int32()),
                pa.array(edges[:-1] + block["start"], pa.int64()),
                pa.array(np.diff(edges), pa.int64()),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64()),
            ],
            ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"],
        )

    index = _decoded(spark, path, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long", rows)
    parts = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(parts.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files below the checkpoint folder and return the index read back from them."""
    path = work_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_file_index(spark, path)
