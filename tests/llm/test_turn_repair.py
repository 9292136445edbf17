"""Repairs of conversations against a search through all of them."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from riskweave.llm import turn_repair
from riskweave.llm.turn_repair import Record, best_edits, best_way, earlier, repair_conversations, repair_report

GOOD = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(rows):
    """Yield (cost, edits, lines) for every repair with one added row at most; rows are (role, text, fault).

    Deleting all of up to four rows costs less than two added ones.
    """

    def options(role, text, fault):
        yield 2, "D", []
        if fault not in "bd":
            extra = 5 if fault == "t" else 0
            yield extra, "K", [(role, text)]
            for new in ("user", "assistant"):
                yield extra + 1, "R", [(new, text)]

    for place, role in [(0, None), *itertools.product(range(len(rows) + 1), ["user", "assistant"])]:
        spots = [list(options(*row)) for row in rows]
        if role:
            spots.insert(place, [(5, "I", [(role, "")])])
        for choice in itertools.product(*spots):
            lines = [line for _, _, new in choice for line in new]
            if GOOD.match("".join(role[0] for role, _ in lines)):
                yield sum(c for c, _, _ in choice), "".join(e for _, e, _ in choice), lines


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("b")
        elif (role, text) in seen:
            out.append("d")
        else:
            out.append("-" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "t")
        seen.add((role, text))
    return "".join(out)


def expected(rows):
    """The report of one conversation, from rows (turn, role, text)."""
    rows = sorted(((t, r or " ", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    faults = faults_of(rows)
    cost, audit, lines = min(all_repairs([(r, x, f) for (_, r, x), f in zip(rows, faults)]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, digest


@pytest.mark.parametrize("block", [1024, 2])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, block):
    """Made up for the test: short conversations with faults of all kinds, null turns and roles, rows repeated within a turn."""
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    draw, conversations = random.Random(6), defaultdict(list)
    for conv_id in [None, *range(150)]:
        for turn in range(draw.randint(1, 4)):
            row = (
                draw.choice([turn, turn, turn, turn + 3, None]),
                draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                draw.choice(["Hi.", "Yes!", "Why? \n", "open", "", None, " \t", "a.b", "é?"]),
            )
            conversations[conv_id] += [row] * (2 if draw.random() < 0.1 and len(conversations[conv_id]) < 3 else 1)
        conversations[conv_id] = conversations[conv_id][:4]
    rows = [(i, *row, 0) for i, own in conversations.items() for row in own]
    draw.shuffle(rows)
    got = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row int")).collect()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r.conv_id: tuple(r[x] for x in names) for r in got} == {i: expected(own) for i, own in conversations.items()}


def test_blocks_join_to_the_same_repair():
    draw = random.Random(7)
    for _ in range(300):
        n = draw.randint(1, 40)
        initials, faults = "".join(draw.choices("uuaas ", k=n)), "".join(draw.choices("----tbd", k=n))
        whole = min((cost, edits) for last, (cost, edits, _) in best_edits(initials, faults, 0).items() if last in turn_repair.FINAL)
        cut, blocks = draw.randint(0, n), []
        for number, part in enumerate((slice(0, cut), slice(cut, n))):
            paths = [
                {"first": first, "last": last, "cost": cost, "edits": edits, "states": states}
                for first in range(4)
                for last, (cost, edits, states) in best_edits(initials[part], faults[part], first).items()
            ]
            blocks.append({"block": number, "paths": paths})
        assert best_way(blocks)[:2] == whole


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])
def test_records_compare_like_strings_also_when_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(turn_repair, "_PRIME", prime)
    draw, records = random.Random(8), [("", Record())]
    for _ in range(300):
        text, record = draw.choice(records[-20:] + records[:20])
        letter = draw.choice("KD")
        records.append((text + letter, Record(record, letter)))
    for (x, a), (y, b) in itertools.product(records, repeat=2):
        assert earlier(a, b) == (x < y)


def test_a_long_conversation_and_none(spark):
    """Made up for the test: one conversation with a missing answer, far longer than a block."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000) if i != 3001]
    schema = "conv_id long, turn long, role string, text string"
    report, repaired = repair_conversations(spark.createDataFrame(rows, schema))
    row = report.first()
    assert (row.gaps, row.cost, row.illegal, len(row.audit)) == (1, 2, 1, 4999) and row.audit.count("D") == 1
    lines = repaired.orderBy("block", "step").collect()
    assert [r.role for r in lines] == ["user", "assistant"] * 2499 and lines[-1].text == "Line 4999."
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
