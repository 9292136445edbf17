"""Exact quantiles with linear interpolation, by counting.

A double's bits, read as a signed integer with the magnitude of negative numbers flipped, sort like the doubles
themselves. So a value can be found by its leading bits first: count the values by sign and exponent, see in which
of these bins the wanted rank falls, and count only that bin's values by their next bits. It ends when all values of a bin are
equal, after two to four passes on usual columns and six at most.

There is one way for all sizes. No task holds a column's values: tasks send counts of at most `2 ** NEXT_BITS` bins
for each wanted rank, and only the bin that holds the rank reaches the driver. Several tables share each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The first pass counts by sign and exponent; each later one by this many further bits.
FIRST_SHIFT = 52
NEXT_BITS = 12
#: Rows that a task counts at once.
ROWS_AT_ONCE = 20_000

_MAGNITUDE = np.int64(2**63 - 1)


def ordered_keys(values: np.ndarray) -> np.ndarray:
    """64-bit integers in the order of the doubles; -0.0 equals 0.0, and NaN is the greatest."""
    values = np.where(np.isnan(values), np.nan, values + 0.0)
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & _MAGNITUDE)


def value_of(key: int) -> float:
    bits = np.array([key], np.int64)
    return float((bits ^ (bits >> 63 & _MAGNITUDE)).view(np.float64)[0])


@dataclass
class _Span:
    """Values of one column between two keys, and the ranks among them that are looked for."""

    table: str
    column: str
    low: int = -(2**63)
    high: int = 2**63 - 1
    shift: int = FIRST_SHIFT
    #: The rank in this span, by the rank in the column.
    ranks: dict[int, int] = field(default_factory=dict)


_BINS = "span int, bin long, n long, low long, high long"


def _counted(spans: list[tuple[int, int, int, int, int]]):
    """Count a table's values by bin; a span is (number, column, low, high, shift)."""
    by_column = sorted(spans, key=lambda span: span[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def bins() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            keys, sorted_column = np.empty(0, np.int64), None
            for number, column, low, high, shift in by_column:
                if column != sorted_column:  # only one column's keys are held at a time
                    keys, sorted_column = np.sort(ordered_keys(table.column(column).drop_null().to_numpy())), column
                inside = keys[np.searchsorted(keys, low, "left") : np.searchsorted(keys, high, "right")]
                if not len(inside):
                    continue
                of_bin = inside >> shift
                starts = np.concatenate([[0], np.flatnonzero(of_bin[1:] != of_bin[:-1]) + 1])
                ends = np.append(starts[1:], len(inside))
                columns = [np.full(len(starts), number, np.int32), of_bin[starts], ends - starts, inside[starts], inside[ends - 1]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["span", "bin", "n", "low", "high"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield from bins()
                held.clear()
        if held:
            yield from bins()

    return count


def _bins_of(tables: Mapping[str, DataFrame], spans: list[_Span]) -> DataFrame:
    """The non-empty bins of all spans, in one job over all tables: count, least and greatest key."""
    parts = []
    for name, df in tables.items():
        own = [(i, span) for i, span in enumerate(spans) if span.table == name]
        columns = list(dict.fromkeys(span.column for _, span in own))
        if own:
            doubles = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
            places = [(i, columns.index(span.column), span.low, span.high, span.shift) for i, span in own]
            parts.append(doubles.mapInArrow(_counted(places), _BINS))
    bins = reduce(DataFrame.unionByName, parts)
    return bins.groupBy("span", "bin").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _narrowed(span: _Span, rank: int, before: int, low: int, high: int) -> _Span:
    shift = max(0, (low ^ high).bit_length() - NEXT_BITS)
    return _Span(span.table, span.column, low, high, shift, {rank: span.ranks[rank] - before})


def table_quantiles(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], probs: Sequence[float]
) -> tuple[dict[tuple[str, str, float], float | None], dict[tuple[str, str], int]]:
    """Exact quantiles (position p * (n - 1), linear interpolation) of the columns of several tables.

    `tables` gives each table's rows and column names. Returns the quantiles by (table, column, p), None for a column
    without values, and the number of values by (table, column). Nulls are left out; NaN counts as the greatest value.
    """
    frames = {name: df for name, (df, _) in tables.items()}
    spans = [_Span(name, column) for name, (_, columns) in tables.items() for column in columns]
    counts = {(span.table, span.column): 0 for span in spans}
    if not spans:
        return {}, {}
    found: dict[tuple[str, str, int], float] = {}
    first: list[list] = [[] for _ in spans]
    for row in _bins_of(frames, spans).collect():  # at most 4,096 bins a column: signs and exponents
        first[row["span"]].append(row)
    hits = []
    for number, span in enumerate(spans):
        n = sum(row["n"] for row in first[number])
        counts[(span.table, span.column)] = n
        wanted = {k for p in probs for k in (math.floor(p * (n - 1)), min(math.floor(p * (n - 1)) + 1, n - 1))} if n else set()
        span.ranks = {k: k for k in wanted}
        before = 0
        for row in sorted(first[number], key=lambda row: row["bin"]):
            hits += [(number, k, before, row["low"], row["high"]) for k in wanted if before <= k < before + row["n"]]
            before += row["n"]
    while hits:
        nested: dict[tuple, _Span] = {}
        for number, rank, before, low, high in hits:
            span = spans[number]
            if low == high:
                found[(span.table, span.column, rank)] = value_of(low)
                continue
            inner = _narrowed(span, rank, before, low, high)
            nested.setdefault((span.table, span.column, low), inner).ranks.update(inner.ranks)
        spans, hits = list(nested.values()), []
        if spans:
            hits = _hits(frames, spans)

    out: dict[tuple[str, str, float], float | None] = {}
    for (table, column), n in counts.items():
        for p in probs:
            part, k = math.modf(p * (n - 1)) if n else (0.0, 0.0)
            low, high = (found.get((table, column, i)) for i in (int(k), min(int(k) + 1, n - 1)))
            out[(table, column, p)] = low if low == high or not part else low + part * (high - low)
    return out, counts


def _hits(tables: Mapping[str, DataFrame], spans: list[_Span]) -> list[tuple[int, int, int, int, int]]:
    """For each wanted rank its bin: (span, rank in the column, values of the span before the bin, least key, greatest key)."""
    ordered = Window.partitionBy("span").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _bins_of(tables, spans).withColumn("upto", F.sum("n").over(ordered))  # a span has a bounded number of bins
    wanted = [(i, rank, within) for i, span in enumerate(spans) for rank, within in span.ranks.items()]
    wanted = ranked.sparkSession.createDataFrame(wanted, "span int, rank long, within long")
    hit = (F.col("within") < F.col("upto")) & (F.col("within") >= F.col("upto") - F.col("n"))
    rows = ranked.join(F.broadcast(wanted), "span").where(hit)
    return [tuple(row) for row in rows.select("span", "rank", F.col("upto") - F.col("n"), "low", "high").collect()]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], counts: dict[str, int] | None = None
) -> dict[tuple[str, float], float | None]:
    """`table_quantiles` of one table, by (column, p). When `counts` is given, it receives each column's number of values."""
    found, present = table_quantiles({"": (df, columns)}, probs)
    if counts is not None:
        counts.update({column: n for (_, column), n in present.items()})
    return {(column, p): value for (_, column, p), value in found.items()}
