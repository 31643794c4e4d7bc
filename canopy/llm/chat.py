"""Chat formatting from a declarative template, with a loss flag per text segment.

A template names the strings around each role's text, the roles that may follow
each other, and whose text a model learns from.  Control strings inside texts
are escaped, so a formatted conversation can be read back exactly.  Everything
here is built from Spark column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
ESCAPED_ESCAPE, BREAK = "\\e", "\\-"  # an escape character of the text; a break inside a control string
START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    `turn_start`, the role, `role_end`, the text and `turn_end` make one turn.
    `follows` gives the roles that may come after each role (`start`: first),
    and `learned` the roles whose text counts for the loss.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or control[0] in control[1:] or ESCAPE in control:
                raise ValueError(f"a control string has two or more characters, its first only once, no backslash: {control!r}")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break up control strings, so that none is left in the text."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED_ESCAPE))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + BREAK + c[1:])), template.controls, text)


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.replace(F.replace(text, F.lit(BREAK), F.lit("")), F.lit(ESCAPED_ESCAPE), F.lit(ESCAPE))


def _first_fault(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine: position (from 1) of the first role out of turn, or null."""
    allowed = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after))
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("fault"))

    def step(at: Column, role: Column) -> Column:
        seen = at["seen"] + 1
        legal = F.array_contains(allowed, F.concat(at["state"], F.lit("\n"), role))
        return F.struct(role.alias("state"), seen.alias("seen"), F.coalesce(at["fault"], F.when(~legal, seen)).alias("fault"))

    return F.aggregate(roles, begin, step, lambda at: at["fault"])


def format_chats(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text.

    Returns conv_id, `segments` (text and loss flag, in order), `formatted` (all
    segments joined) and `first_fault` (position of the first turn whose role may
    not follow the one before it; null if the order is legal).  Conversations
    with a fault are formatted all the same, so the caller decides about them.

    Turns go by number, null first; rows with equal numbers by role, then text.
    Repeated rows stay.  A null text or role is empty.  Other columns are ignored.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    rows = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    learned = F.array(*map(F.lit, template.learned)).cast("array<string>")

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), escape(turn["role"], template), F.lit(template.role_end))
        parts = (
            (head, F.lit(False)),
            (escape(turn["text"], template), F.array_contains(learned, turn["role"])),
            (F.lit(template.turn_end), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return rows.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _first_fault(F.transform("turns", lambda turn: turn["role"]), template).alias("first_fault"),
    ).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "first_fault")


def read_turns(formatted: Column, template: ChatTemplate) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were before formatting."""

    def parse(turn: Column) -> Column:
        split = F.instr(turn, template.role_end)
        start = len(template.turn_start) + 1
        role = F.substring(turn, F.lit(start), split - F.lit(start))
        text = F.substring(turn, split + F.lit(len(template.role_end)), F.length(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = F.split(formatted, f"\\Q{template.turn_end}\\E", -1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parse)


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
