"""Secret scans that read assignments, not only patterns.

Three patterns find secrets by their looks.  Beyond them, the scan lexes lines
of source code and configuration into names and values, follows constants from
name to name, and scores each literal by the names that it reaches: a literal
is a secret if a sensitive name (`db_password`, `apiToken`) holds it, directly
or through other names.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")

# Names with a value, access key ids, and long runs of hexadecimal digits.
ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

# The left side of an assignment, with its sign; a type may stand between (`key: str = ...`).
HEAD = re.compile(
    r"""(?<![A-Za-z0-9_.-])([A-Za-z_][A-Za-z0-9_.-]*)["'`\]]*[ \t]*(?::[ \t]*([A-Za-z_][A-Za-z0-9_.\[\]|]*)[ \t]*=(?![=>])|:=|=>|=(?!=)|:)"""
)
# The right side: brackets and calls that may open it, literals and names, and what joins them.
OPENING = re.compile(r"([A-Za-z_][A-Za-z0-9_.]*)?\(\s*")
QUOTED = re.compile(
    r'''"""(?P<a>[\s\S]*?)"""|\'{3}(?P<b>[\s\S]*?)\'{3}|`(?P<c>[^`]*)`'''
    r'''|"(?P<d>[^"\\\n]*(?:\\.[^"\\\n]*)*)"|\'(?P<e>[^\'\\\n]*(?:\\.[^\'\\\n]*)*)\''''
)
BARE = re.compile(r"[A-Za-z0-9_/.$@%^&*!~-]+")
BLANKS = re.compile(r"[ \t]*")
PLUS = re.compile(r"[ \t]*\+[ \t]*")
PLUS_IN_BRACKETS = re.compile(r"""\s*\+\s*|\s*(?=["'`])""")
# Calls that take the name of a value, not the value.
LOOKUPS = {"get", "getenv", "env", "environ", "getpass", "input", "prompt", "read", "load", "fetch", "find", "lookup"}
NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# How strongly a word of a name says that the value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 0.9, "bearer": 0.8, "auth": 0.5, "private": 0.5, "access": 0.4,
    "api": 0.4, "key": 0.4, "signing": 0.4, "encryption": 0.4,
}
THRESHOLD = 0.6


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def name_score(name: str) -> float:
    """Sum of the weights of the words in a name, 1 at most; `pass` means a password only beside other words."""
    words = [word.lower() for word in WORD.findall(name)]
    if len(words) > 1 and "pass" in words:
        return 1.0
    return min(1.0, sum(SENSITIVE.get(word, 0.0) for word in words))


def randomness(literal: str) -> float:
    """Bits of entropy per character over 3 bits, 1 at most: keys score high, words and fillers low."""
    counts = Counter(literal)
    return min(1.0, -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values()) / 3)


def operands(text: str, at: int) -> Iterator[tuple[int, int, int]]:
    """Start and end of each literal or name of the value at a place, and where its quotes end (0 without quotes)."""
    at, inside = BLANKS.match(text, at).end(), False
    while True:
        while opening := OPENING.match(text, at):
            if opening[1] and opening[1].rpartition(".")[2].lower() in LOOKUPS:
                return
            at, inside = opening.end(), True
        if quoted := QUOTED.match(text, at):
            at = quoted.end()
            yield *quoted.span(quoted.lastgroup), at
        elif bare := BARE.match(text, at):
            at = bare.end()
            yield *bare.span(), 0
        else:
            return
        joined = (PLUS_IN_BRACKETS if inside else PLUS).match(text, at)
        if not joined:
            return
        at = joined.end()


def named_literals(text: str) -> list[Span]:
    """Literals that sensitive names hold, directly or through constants."""
    literals: dict[str, set[tuple[int, int]]] = {}  # what each name holds
    takes: dict[str, set[str]] = {}  # the names whose value it takes
    quotes_end = 0
    for head in HEAD.finditer(text):
        if head.start() < quotes_end:
            continue  # inside a literal
        for start, end, closed in operands(text, head.end()):
            quotes_end = max(quotes_end, closed)
            for name in filter(None, head.groups()):  # in `note: key=value`, what looks like a type is a name
                literals.setdefault(name, set()).add((start, end))
                if not closed and NAME.fullmatch(text, start, end):
                    takes.setdefault(name, set()).add(text[start:end])
    reached = {name: name_score(name) for name in literals}
    waiting = [name for name in reached if reached[name] >= THRESHOLD]
    while waiting:  # a constant is as sensitive as the most sensitive name that takes its value
        name = waiting.pop()
        for constant in takes.get(name, ()):
            if constant in reached and reached[constant] < reached[name]:
                reached[constant] = reached[name]
                waiting.append(constant)
    best: dict[tuple[int, int], float] = {}
    for name, spans in literals.items():
        for start, end in spans:
            literal = text[start:end]
            if end - start >= MIN_VALUE and literal not in literals and (score := reached[name] * randomness(literal)) >= THRESHOLD:
                best[start, end] = max(score, best.get((start, end), 0.0))
    return [Span(start, end, "named", score) for (start, end), score in best.items()]


def find_secrets(text: str) -> list[Span]:
    """All spans of a text by start, then kind; a named literal inside a pattern's span is left out."""
    spans = [Span(*m.span(), "access", 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [Span(*m.span(), "hex", 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [Span(*m.span(), "assign", 1.0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
        reach = sorted((s.start, s.end) for s in spans)
        ends = list(accumulate((end for _, end in reach), max))  # furthest end of the spans up to each one
        for span in named_literals(text):
            before = bisect_right(reach, (span.start, len(text)))
            if not before or ends[before - 1] < span.end:
                spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(df: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the secrets of each text: start, end (exclusive, in code points), kind and score.

    A null or empty text has none.  A column already named `spans` is replaced.
    """

    @F.pandas_udf("array<struct<start:int,end:int,kind:string,score:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_secrets(text or "")] for text in texts], dtype=object)

    return df.withColumn(spans, find(text))


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """Replace every secret; overlapping spans become one mask."""
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at : span.start], mask]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the texts by `[secret]`; null texts stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else mask_secrets(text) for text in texts], dtype=object)

    return df.withColumn(text, mask(text))
