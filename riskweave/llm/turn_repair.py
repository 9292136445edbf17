"""Repair of the turn order of conversations with the cheapest edits, and a record of each edit.

Rows are kept, given another role, deleted or added until the roles read `(s?(ua)+)?`. Of the cheapest repairs, the
one whose record of edit initials comes first in ASCII order is taken. Records that share a beginning share its nodes; a
node knows its ancestors at distances of powers of two and a hash of its whole record, so two records are compared at the first place
where they differ. Two different records with equal hashes are told apart letter by letter.

A conversation is worked on in blocks of turns. A block's best records are found for each state that it can begin in, so blocks are
independent and only their few best records meet, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import saved

BLOCK_TURNS = 1024
#: Before any row, after a system row, after a user row, after an assistant row; and where a conversation may end.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
IN_ORDER = ("su", "ua", "au")

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Record:
    """A record of edits that shares all but its last letter with `before`."""

    __slots__ = ("before", "letter", "state", "length", "hash", "up")

    def __init__(self, before: Record | None = None, letter: str = "", state: int = START):
        self.before, self.letter, self.state = before, letter, state
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.up = []
        while before is not None:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def beginning(self, length: int) -> Record:
        """The record of the first `length` edits."""
        node, back = self, self.length - length
        while back:
            k = back.bit_length() - 1
            node, back = node.up[k], back - (1 << k)
        return node

    def edits(self) -> tuple[str, str]:
        """The edits' letters and the states that they lead to."""
        letters, states, node = [], [], self
        while node.before is not None:
            letters.append(node.letter)
            states.append(str(node.state))
            node = node.before
        return "".join(reversed(letters)), "".join(reversed(states))


def same(x: Record, y: Record) -> bool:
    """Whether two records of equal length and hash are equal indeed."""
    while x is not y:
        if x.letter != y.letter:
            return False
        x, y = x.before, y.before
    return True


def earlier(x: Record, y: Record) -> bool:
    """Whether x comes before y in ASCII order; a beginning comes before the whole."""
    n = min(x.length, y.length)
    a, b = x.beginning(n), y.beginning(n)
    if a.hash == b.hash and same(a, b):
        return x.length < y.length
    while a.before is not b.before:  # the last common beginning lies before these nodes
        for k in range(len(a.up) - 1, -1, -1):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        if same(a.before, b.before):
            break
        a, b = a.before, b.before
    return a.letter < b.letter


Best = dict[int, tuple[int, Record]]


def _offer(best: Best, state: int, cost: int, before: Record, letter: str) -> None:
    held = best.get(state)
    if held is None or cost <= held[0]:
        record = Record(before, letter, state)
        if held is None or cost < held[0] or earlier(record, held[1]):
            best[state] = (cost, record)


def _with_inserts(best: Best) -> Best:
    """Also with up to two added rows; more would lead back to the same state."""
    for _ in range(2):
        for state, (cost, record) in list(best.items()):
            _offer(best, ASSISTANT if state == USER else USER, cost + INSERT, record, "I")
    return best


@lru_cache(maxsize=50_000)
def best_edits(initials: str, faults: str, first: int) -> dict[int, tuple[int, str, str]]:
    """For each state that rows can end in when begun in state `first`: the least cost, its edits and the states after them."""
    best = _with_inserts({first: (0, Record(state=first))})
    for initial, fault in zip(initials, faults):
        after: Best = {}
        for state, (cost, record) in best.items():
            _offer(after, state, cost + DELETE, record, "D")
            if fault in "bd":
                continue
            kept = cost + (TRUNCATED if fault == "t" else 0)
            if state in NEXT.get(initial, ()):
                _offer(after, NEXT[initial][state], kept + KEEP, record, "K")
            _offer(after, ASSISTANT if state == USER else USER, kept + REROLE, record, "R")
        best = _with_inserts(after)
    return {state: (cost, *record.edits()) for state, (cost, record) in best.items()}


_PATHS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string()), ("states", pa.string())]))
_PATHS_DDL = "array<struct<first: int, last: int, cost: long, edits: string, states: string>>"


def _block_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [
            [(first, last, *x) for first in range(4) for last, x in best_edits(initials, faults, first).items()]
            for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, _PATHS)], [*batch.schema.names, "paths"])


def best_way(blocks: list[dict]) -> tuple[int, str, list[tuple[int, str, str]]]:
    """The cost and edits of a conversation's best way through its blocks, and each block's number, edits and states."""
    best: dict[int, tuple[int, str, list]] = {START: (0, "", [])}
    for block in blocks:
        after: dict[int, tuple[int, str, list]] = {}
        for path in block["paths"]:
            if path["first"] in best:
                cost, edits, parts = best[path["first"]]
                cost, edits = cost + path["cost"], edits + path["edits"]
                if path["last"] not in after or (cost, edits) < after[path["last"]][:2]:
                    after[path["last"]] = (cost, edits, [*parts, (block["block"], path["edits"], path["states"])])
        best = after
    return min(best[state] for state in FINAL if state in best)


_WAY = [("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())]
_WAY += [("parts", pa.list_(pa.struct([("block", pa.int64()), ("edits", pa.string()), ("states", pa.string())])))]
_WAY_DDL = "cost long, audit string, illegal long, parts array<struct<block: long, edits: string, states: string>>"


def _conversation_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for blocks in batch.column("blocks").to_pylist():
            cost, audit, parts = best_way(blocks)
            borders = [a["initials"][-1] + b["initials"][0] for a, b in zip(blocks, blocks[1:])]
            pairs = borders + [b["initials"][i : i + 2] for b in blocks for i in range(len(b["initials"]) - 1)]
            found.append((cost, audit, sum(pair not in IN_ORDER for pair in pairs), parts))
        ways = [pa.array([row[i] for row in found], t) for i, (_, t) in enumerate(_WAY)]
        others = [name for name in batch.schema.names if name != "blocks"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), *ways], [*others, *(name for name, _ in _WAY)])


def _repaired_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are left or added, with the number of their original row in its block."""
    for batch in batches:
        for conv_id, parts in zip(batch.column("conv_id"), batch.column("parts").to_pylist()):
            for part in parts:
                row, steps = 0, []
                for step, (edit, state) in enumerate(zip(part["edits"], part["states"])):
                    row += edit != "I"
                    if edit != "D":
                        steps.append((step, None if edit == "I" else row, edit, "user" if int(state) == USER else "assistant"))
                if steps:
                    columns = [pa.array(c, t) for c, t in zip(zip(*steps), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                    keys = [pa.array([x] * len(steps), pa.int64()) for x in (conv_id.as_py(), part["block"])]
                    yield pa.RecordBatch.from_arrays([*keys, *columns], ["in_conv", "in_block", "step", "in_row", "edit", "new_role"])


def turns_in_blocks(rows: DataFrame) -> DataFrame:
    """The different rows of conversations by block, with the number of equal ones and their first place among the block's rows."""
    role = F.coalesce(F.when(F.col("role") != "", F.col("role")), F.lit(" ")).alias("role")
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).cast("long").alias("block")
    turns = rows.select("conv_id", block, F.col("turn").cast("long").alias("turn"), role, F.coalesce("text", F.lit("")).alias("text"))
    different = turns.repartition("conv_id", "block").groupBy(turns.columns).agg(F.count(F.lit(1)).alias("copies"))
    before = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return different.select(
        "*",
        (F.coalesce(F.sum("copies").over(before), F.lit(0)) + 1).alias("row"),
        F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("said"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair `rows` (conv_id, turn, role, text; more columns are ignored). Returns a report and the repaired conversations.

    A conversation's rows follow by turn (null first), then role and text. A null or empty role counts as a space, a null text as
    empty; rows without conv_id form one conversation. The report has a row for each conv_id: gaps (missing turn numbers), blank,
    duplicate and truncated (rows by their first fault: nothing but white space; role and text seen earlier; no `.`, `!` or `?` at the
    end), illegal (neighbours whose roles may not follow each other), cost and audit (initials of the edits Keep, Rerole, Delete, Insert).
    A new role costs 1, deleting 2, which has to happen to blank and duplicate rows, an added row without text 5, and each truncated
    row that stays 5. The repaired rows are conv_id, block and step (their order), edit, role and text.
    """
    turns = saved(turns_in_blocks(rows), "turns")
    first = turns.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(F.col("conv_id").alias("in_conv"), F.col("said").alias("first_said"), "first")
    seen = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("first_said"))
    fault = F.when(F.col("blank"), "b").when(F.struct("turn") > F.col("first"), "d").when(F.col("open"), "t").otherwise("-")
    copies = F.col("copies").cast("int")
    # Of equal rows, all after the first are duplicates, or blank as it is.
    faults = F.concat(fault, F.repeat(F.when(F.col("blank"), "b").otherwise("d"), copies - 1)).alias("faults")
    initials = F.repeat(F.substring("role", 1, 1), copies).alias("initials")
    marks = turns.drop("text").join(first, seen, "left").select("conv_id", "block", "turn", F.struct("row", initials, faults).alias("marks"))
    joined = {x: F.array_join(f"marks.{x}", "").alias(x) for x in ("initials", "faults")}
    blocks = marks.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("marks")).alias("marks"),
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    blocks = blocks.select("conv_id", "block", "least", "most", "turns", *joined.values())
    schema = f"conv_id long, block long, least long, most long, turns int, initials string, faults string, paths {_PATHS_DDL}"
    blocks = blocks.mapInArrow(_block_paths, schema)
    counted = {"blank": "b", "duplicate": "d", "truncated": "t"}
    report = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "initials", "paths"))).alias("blocks"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(F.length(F.regexp_replace("faults", f"[^{x}]", ""))).cast("long").alias(name) for name, x in counted.items()),
    )
    names = ["conv_id", "gaps", *counted]
    report = report.select("blocks", *names).mapInArrow(_conversation_ways, f"{', '.join(f'{x} long' for x in names)}, {_WAY_DDL}")
    report = saved(report, "repair-reports")

    steps = "in_conv long, in_block long, step long, in_row long, edit string, new_role string"
    steps = report.select("conv_id", "parts").mapInArrow(_repaired_steps, steps)
    own = F.col("in_conv").eqNullSafe(F.col("conv_id")) & (F.col("in_block") == F.col("block")) & (F.col("in_row") == F.col("row"))
    repaired = steps.join(turns.select("conv_id", "block", "row", "role", "text"), own, "left").select(
        F.col("in_conv").alias("conv_id"),
        F.col("in_block").alias("block"),
        "step",
        "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return report.drop("parts"), repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each conversation's lines, which come in order, one line after another."""
    at, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at[0]], pa.int64()), pa.array([digest.hexdigest()])], ["in_conv", "repaired_sha256"])

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
            if at != (conv_id,):
                if at:
                    yield row()
                at, digest = (conv_id,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if at:
        yield row()


def repair_report(rows: DataFrame) -> DataFrame:
    """The report of `repair_conversations` with repaired_sha256, the hash of the repaired `role:text` lines."""
    report, repaired = repair_conversations(rows)
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step")
    digests = lines.select("conv_id", "role", "text").mapInArrow(_digests, "in_conv long, repaired_sha256 string")
    digest = F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("in_conv")), "left").select(*report.columns, digest)
