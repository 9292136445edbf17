"""Which tokens of two tokenizers stand for the same text, from products of sparse incidence matrices.

Both tokenizers cut the same bytes. With a row for each token and a column for each byte, the product of one
tokenizer's matrix with the other's transpose says how many bytes two tokens share. Where neither tokenizer has a token
across a byte, a group of tokens ends; the product of both token-group matrices links all tokens of a group.

A text is cut before the white space between words, where both tokenizers start afresh, so that each distinct word is aligned once
and looked up afterwards. How many documents link two ids is counted in blocks: a block of documents knows its distinct
id pairs, only these are summed up over the corpus, and only their sums come back to the block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents, saved
from riskweave.llm.tokens import byte_characters, shared_definition, tokenizer_path

#: Aligned words that a worker keeps, characters aligned at once, and characters of a block of documents.
KEPT_WORDS = 300_000
SLICE_CHARS = 500_000
BLOCK_CHARS = 8_000_000
SPACE_MARK = "▁"


@dataclass
class Sparse:
    """A matrix in compressed sparse rows: row i has `values[offsets[i]:offsets[i + 1]]` in the `columns` of the same places."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ones(cls, offsets: np.ndarray, columns: np.ndarray) -> Sparse:
        return cls(offsets, columns, np.ones(len(columns), np.int32))

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def product(left: Sparse, right: Sparse) -> Sparse:
    """left x right by Gustavson's rule: row i is the sum of the rows k of `right`, each times the value at (i, k) of `left`."""
    widths = np.diff(right.offsets)[left.columns]
    before = np.cumsum(widths) - widths
    taken = np.arange(widths.sum()) + np.repeat(right.offsets[left.columns] - before, widths)
    rows, columns = np.repeat(left.rows, widths), right.columns[taken]
    values = np.repeat(left.values, widths) * right.values[taken]
    key = rows * (int(columns.max(initial=0)) + 1) + columns
    if (key[1:] < key[:-1]).any():
        order = np.argsort(key, kind="stable")
        key, rows, columns, values = key[order], rows[order], columns[order], values[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    sums = np.add.reduceat(values, first) if len(first) else values
    return Sparse(np.searchsorted(rows[first], np.arange(len(left.offsets))), columns[first], sums)


def overlaps(left_lengths: np.ndarray, right_lengths: np.ndarray) -> Sparse:
    """How many bytes each left token shares with each right one, if both sequences of tokens cover the same bytes."""
    offsets = np.concatenate([[0], np.cumsum(left_lengths)])
    n_bytes = int(offsets[-1])
    tokens_of_bytes = Sparse.of_ones(np.arange(n_bytes + 1), np.repeat(np.arange(len(right_lengths)), right_lengths))
    return product(Sparse.of_ones(offsets, np.arange(n_bytes)), tokens_of_bytes)


def groups(shared: Sparse, n_right: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each left and right token: a group ends where a token of each ends, so no token shares bytes across."""
    first, last = shared.columns[shared.offsets[:-1]], shared.columns[shared.offsets[1:] - 1]
    left = np.cumsum(np.concatenate([[False], first[1:] > last[:-1]]))
    right = np.zeros(n_right, np.int64)
    right[shared.columns] = left[shared.rows]
    return left, right


def group_links(left: np.ndarray, right: np.ndarray) -> Sparse:
    """All links (left token, right token) within groups, from the tokens' ascending group numbers."""
    in_groups = Sparse.of_ones(np.arange(len(left) + 1), left)
    of_groups = Sparse.of_ones(np.searchsorted(right, np.arange(left[-1] + 2)), np.arange(len(right)))
    return product(in_groups, of_groups)


class WordAligner(dict):
    """Maps a word to (left tokens, right tokens, groups, packed id pairs of all links, groups in decimal ids).

    A word whose bytes one of the tokenizers does not give back maps to None.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.left = Tokenizer.from_str(definition)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=model)
        byte_of = {c: b for b, c in byte_characters().items()}
        self.left_bytes = [b""] * self.left.get_vocab_size()
        for token, i in self.left.get_vocab().items():
            self.left_bytes[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode()
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [
            bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.left_lengths, self.right_lengths = (np.array([len(x) for x in table]) for table in (self.left_bytes, self.right_bytes))
        # Each id in decimal with what may follow it: the next token of its own side, or the end of its side of the group.
        self.spelled = [f"{i}{end}" for table, last in ((self.left_bytes, "|"), (self.right_bytes, ";")) for end in (",", last) for i in range(len(table))]
        self.space = self.right.piece_to_id(SPACE_MARK)
        # White space before which no piece goes on, so that words are encoded alike alone and in a text.
        inner = "".join(piece.lstrip(SPACE_MARK) for piece in pieces)
        ends = [c for c, mark in ((" ", SPACE_MARK), ("\n", "\n")) if mark not in inner]
        self.border = re.compile(f"(?=[{''.join(ends)}])(?<=\\S)") if ends else None

    def words(self, text: str) -> list[str]:
        """A space and the text, cut where both tokenizers start afresh."""
        if not text:
            return []
        return self.border.split(" " + text) if self.border else [" " + text]

    def add(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        left = [x.ids for x in self.left.encode_batch_fast(words, add_special_tokens=False)]
        # The piece tokenizer puts a space before each text: here it is the word's own, or a token of its own to be left out.
        bare = self.right.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        right = [ids[w[0] != " " :] if w != " " else [self.space] for w, ids in zip(words, bare)]
        known = []
        for word, a, b in zip(words, left, right):
            data = word.encode()
            same = b"".join(map(self.left_bytes.__getitem__, a)) == data == b"".join(map(self.right_bytes.__getitem__, b))
            if same:
                known.append((word, a, b))
            else:
                self[word] = None
        if not known:
            return
        a, b = (np.fromiter(chain.from_iterable(word[side] for word in known), np.int64) for side in (1, 2))
        group_a, group_b = groups(overlaps(self.left_lengths[a], self.right_lengths[b]), len(b))
        links = group_links(group_a, group_b)
        pairs = a[links.rows] << 32 | b[links.columns]
        spelled = self._spelled(a, b, group_a, group_b)
        at_a = at_b = group = 0
        for word, ids_a, ids_b in known:
            next_a, next_b = at_a + len(ids_a), at_b + len(ids_b)
            next_group = int(group_a[next_a - 1]) + 1
            own = pairs[links.offsets[at_a] : links.offsets[next_a]].tobytes()
            self[word] = (len(ids_a), len(ids_b), next_group - group, own, "".join(spelled[at_a + at_b : next_a + next_b])[:-1])
            at_a, at_b, group = next_a, next_b, next_group

    def _spelled(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """All tokens in decimal with the mark that follows each, group by group, left ones first."""
        ends_a, ends_b = (np.diff(group, append=group[-1] + 1) > 0 for group in (group_a, group_b))
        n_left, n_right = len(self.left_bytes), len(self.right_bytes)
        places = np.concatenate([a + n_left * ends_a, 2 * n_left + b + n_right * ends_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return list(map(self.spelled.__getitem__, places[order].tolist()))

    def documents(self, texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, str]]:
        """Left tokens, right tokens, groups, id pairs of all links, and the hash of the groups, for each text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        cut = [self.words(text) for text in texts]
        missing = list({word for words in cut for word in words if word not in self})
        start = size = 0
        for i, word in enumerate(missing, 1):
            size += len(word)
            if size >= SLICE_CHARS or i == len(missing):
                self.add(missing[start:i])
                start, size = i, 0
        for words in cut:
            found = [self[word] for word in words]
            if not found or None in found:
                yield 0, 0, 0, np.zeros(0, np.int64), ""
                continue
            n_a, n_b, n_groups, pairs, spelled = zip(*found)
            digest = hashlib.sha256(";".join(spelled).encode()).hexdigest()
            yield sum(n_a), sum(n_b), sum(n_groups), np.frombuffer(b"".join(pairs), np.int64), digest


@lru_cache(maxsize=1)
def word_aligner(definition: str, model: bytes) -> WordAligner:
    """One aligner for each worker process, so that its table outlives a task."""
    return WordAligner(definition, model)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = pa.schema(
    [
        ("block", pa.int64()),
        ("pair", pa.int64()),
        ("documents", pa.int64()),
        ("doc_id", pa.int64()),
        *((name, pa.int64()) for name in _COUNTS),
        ("groups_sha256", pa.string()),
        ("places", pa.binary()),
        ("times", pa.binary()),
    ]
)
_ALIGNED_DDL = (
    "block long, pair long, documents long, doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " groups_sha256 string, places binary, times binary"
)


def _block(number: int, rows: list[tuple], pairs: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A block's distinct id pairs with the number of its documents that hold them, then its documents.

    A document names its pairs by their places among those of the block, each as the distance from the one before.
    """
    known, places, documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    columns = {"block": np.full(len(known), number), "pair": known, "documents": documents}
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name]) if f.name in columns else pa.nulls(len(known), f.type) for f in _ALIGNED], schema=_ALIGNED
    )
    own = np.split(places, np.cumsum([len(x) for x in pairs])[:-1])
    steps = [np.diff(x, prepend=0).astype("<u4").tobytes() for x in own]
    full = [(number, None, None, *row, s, t.astype("<u4").tobytes()) for row, s, t in zip(rows, steps, times)]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), _ALIGNED)], schema=_ALIGNED)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the links of documents; each block's id pairs (pair, total, best) come sorted before its documents."""
    block, total, best = None, np.zeros(0, np.int64), np.zeros(0, bool)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        is_pair = batch.column("pair").is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(blocks * 2 + is_pair, prepend=-1, append=-1))
        n_best, count_sum = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for start, stop in zip(edges, edges[1:]):
            part = batch.slice(start, stop - start)
            if is_pair[start]:
                fresh = part.column("total").to_numpy(), part.column("best").to_numpy(zero_copy_only=False)
                same = blocks[start] == block
                total = np.concatenate([total, fresh[0]]) if same else fresh[0]
                best = np.concatenate([best, fresh[1]]) if same else fresh[1]
                block = blocks[start]
                continue
            for i, (steps, times) in enumerate(zip(part.column("places").to_pylist(), part.column("times").to_pylist()), start):
                places, often = np.cumsum(np.frombuffer(steps, "<u4")), np.frombuffer(times, "<u4").astype(np.int64)
                if len(places):
                    count_sum[i], n_best[i] = (often * total[places]).sum(), often[best[places]].sum()
        names = ["doc_id", *_COUNTS, "groups_sha256"]
        found = pa.table([*(batch.column(x) for x in names), pa.array(n_best), pa.array(count_sum)], [*names, "n_best", "count_sum"])
        yield from found.filter(pa.array(~is_pair)).to_batches()


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a `tokenizers` file) and of a `sentencepiece` model on `documents` (doc_id, text).

    Both encode a space and the text, without special tokens. Tokens are grouped between the bytes where a token of
    both ends, and linked with all tokens of the other tokenizer in their group. Returns for each row: doc_id, n_a and n_b (tokens of both),
    n_groups, n_links, n_best (links to an id that goes with the first one's id in more documents than any other, or as many),
    count_sum (for all links, the number of documents that have their two ids linked) and groups_sha256 (of `a1,a2|b1;a3|b2,b3` in
    decimal ids). Rows that repeat a doc_id count as documents of their own. A text that is null or empty, or that one
    tokenizer does not give back byte by byte, has zeros and an empty groups_sha256.
    """
    spark = documents.sparkSession
    definition = shared_definition(spark, byte_level)
    with open(pieces, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(definition.value, model.value)
        number, size, rows, pairs, times = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [x or "" for x in batch.column("text").to_pylist()]
            start = held = 0
            for i, text in enumerate(texts, 1):
                held += len(text)
                if held < SLICE_CHARS and i < len(texts):
                    continue
                for doc_id, (n_a, n_b, n_groups, links, digest) in zip(ids[start:i], aligner.documents(texts[start:i])):
                    distinct, often = np.unique(links, return_counts=True)
                    rows.append((doc_id, n_a, n_b, n_groups, len(links), digest))
                    pairs.append(distinct)
                    times.append(often.astype(np.uint32))
                size, start, held = size + held, i, 0
                if size >= BLOCK_CHARS:
                    yield from _block(number, rows, pairs, times)
                    number, size, rows, pairs, times = number + 1, 0, [], [], []
        if rows:
            yield from _block(number, rows, pairs, times)

    aligned = saved(documents.select("doc_id", "text").mapInArrow(align, _ALIGNED_DDL), "aligned-tokens")
    known = aligned.where("pair is not null").select("block", "pair", "documents")
    left_id = F.shiftright("pair", 32).alias("left_id")
    totals = saved(known.groupBy("pair").agg(F.sum("documents").alias("total")), "linked-ids")
    highest = totals.groupBy(left_id).agg(F.max("total").alias("highest"))  # as many rows as the vocabulary has ids, at most
    totals = totals.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("left_id"))
    answers = known.join(totals.select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), "pair")
    rows = aligned.where("pair is null").drop("documents").unionByName(answers.drop("documents"), allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", F.col("pair").asc_nulls_last())
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return rows.mapInArrow(_sums, f"doc_id long, {counts}, groups_sha256 string, n_best long, count_sum long")


def align_tokenizers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level and the piece vocabulary aligned on all documents."""
    return align_tokenizers(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
