"""Arrow text columns as NumPy byte arrays, and hashes of words and word windows.

Texts stay in Arrow's UTF-8 buffers; everything here works on whole slices of
a few megabytes at once. Words are runs of bytes that are not separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

#: Space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]
_PLACES = [mix(np.arange(1000, 5096, dtype=np.uint64) * _GOLDEN) | np.uint64(1)]


def _places(n: int) -> np.ndarray:
    """One odd factor for each position in a word."""
    if n > len(_PLACES[0]):
        _PLACES[0] = mix(np.arange(1000, 1000 + 2 * n, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    return _PLACES[0]


@dataclass
class Texts:
    """Texts of some rows: text i is `data[offsets[i]:offsets[i + 1]]`; null texts are empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return segment_sums(values, self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a batch into runs of rows with about `limit` bytes of text (a longer text stands alone)."""
    text = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(text):
        return
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64, count=len(text) + 1, offset=8 * text.offset)
    raw = text.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        part = offsets[start : stop + 1]
        yield Texts(batch.slice(start, stop - start), data[part[0] : part[-1]], part - part[0])
        start = stop


@dataclass
class Words:
    """Hashes of all words in order; text i has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def _runs(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all runs without a separator, where each run starts in them, and the first run of each text."""
    inside = ~separators[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1][texts.lengths > 0]
    first[heads] = inside[heads]  # a run never continues from the text before
    starts = np.flatnonzero(first[inside])
    letter_offsets = np.concatenate([[0], np.cumsum(texts.totals(inside))])
    return texts.data[inside], starts, np.searchsorted(starts, letter_offsets)


def _hashes(letters: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[letters] * _places(int(lengths.max()))[place], starts))


def words_of(texts: Texts, separators: np.ndarray = WHITE_SPACE, fold: bool = True) -> Words:
    """Split texts at separator bytes; with `fold`, A-Z count as a-z."""
    letters, starts, offsets = _runs(texts, separators)
    return Words(_hashes(letters, starts, _FOLDED_VALUES if fold else _BYTE_VALUES), offsets)


def beginnings_of(texts: Texts, separators: np.ndarray, width: int) -> Words:
    """The first `width` bytes of each word instead of the whole; equal for shorter words only if they are equal."""
    letters, starts, offsets = _runs(texts, separators)
    ends = np.append(starts[1:], len(letters))
    found = np.zeros(len(starts), np.uint64)
    for k in range(width):
        at = starts + k
        held = at < ends
        found[held] += _FOLDED_VALUES[letters[at[held]]] * _PLACES[0][k]
    return Words(mix(found + np.uint64(width)), offsets)


def lines_of(texts: Texts) -> Words:
    """Lines that hold a word, exactly as they are."""
    letters, starts, offsets = _runs(texts, np.arange(256) == ord("\n"))
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets)
    filled = np.logical_or.reduceat(~WHITE_SPACE[letters], starts)
    before = np.concatenate([[0], np.cumsum(filled)])
    return Words(_hashes(letters, starts, _BYTE_VALUES)[filled], before[offsets])


def windows_of(words: Words, width: int) -> np.ndarray:
    """A hash for the window of `width` words from each word on.

    Windows that reach past the end of their text are not meaningful; callers leave them out.
    """
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out[: n - k] += words.hashes[k:] * _PLACES[0][k]
    return mix(out)


def document_of(words: Words) -> np.ndarray:
    """The text number of each word."""
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
