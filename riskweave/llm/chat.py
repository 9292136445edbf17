"""Conversations as training text, with the segments that count for the loss.

A template says how turns are marked, which roles are learned and which turn may follow which. A state machine
over the roles checks the order of turns. Control marks inside texts are escaped reversibly, so no text
can open or close a turn. Only Spark expressions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: For each state, the roles that may come next. A role leads to the state of its name.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()

#: Marks start with `<|`. Each `&` of an escaped text starts one of these, so the text can be restored.
ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "&nl;"))


def escaped(text: Column, escapes=ESCAPES) -> Column:
    for plain, mark in escapes:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def restored(text: Column, escapes=ESCAPES) -> Column:
    for plain, mark in reversed(escapes):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def turns_in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over an array of roles; true if it ends in a final state."""
    steps = [f"{state}>{role}" for state, following in template.order.items() for role in following]

    def step(state: Column, role: Column) -> Column:
        allowed = F.concat(state, F.lit(">"), role).isin(steps)
        return F.when(allowed, role).otherwise("!")

    return F.aggregate(roles, F.lit(""), step).isin(*template.final)


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One training text for each conversation of `conversations` (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text. Null roles and texts are empty; repeated rows are turns of
    their own. Returns conv_id, formatted, segments (array of text and loss: `formatted` in pieces, with loss
    only on the texts of learned roles) and valid (whether the order of turns is allowed). Conversations in a wrong order are
    formatted all the same.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), escaped(turn.role, ROLE_ESCAPES), F.lit(template.after_role))
        parts = [(head, F.lit(False)), (escaped(turn.text), turn.role.isin(*template.learned)), (F.lit(template.closing), F.lit(False))]
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    cut = grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        turns_in_order(F.col("turns.role"), template).alias("valid"),
    )
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "valid")


def read_conversations(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Read turns (array of role and text) and the learned text back from formatted conversations."""
    opened = F.split("formatted", re.escape(template.opening))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        start = F.char_length(role) + len(template.after_role) + 1
        text = F.substring(part, start, F.char_length(part) - start + 1 - len(template.closing))
        return F.struct(restored(role, ROLE_ESCAPES).alias("role"), restored(text).alias("text"))

    learned = F.filter("segments", lambda s: s.loss)
    return formatted.select(
        "*",
        F.transform(F.slice(opened, 2, F.size(opened)), turn).alias("turns"),
        F.array_join(F.transform(learned, lambda s: restored(s.text)), "").alias("learned_text"),
    )


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations, read them back and return digests of turns and learned text, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline for each turn), loss_chars, loss_sha256,
    formatted_chars and valid.
    """
    read = read_conversations(format_conversations(conversations, template), template)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
