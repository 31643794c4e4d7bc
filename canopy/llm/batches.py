"""Batches of texts as flat numpy arrays, in slices of bounded size.

Python functions of this package see texts in Arrow batches.  `text_function`
cuts each batch into slices of about a million characters, so that memory does
not grow with the batch; a longer text is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most `limit` characters, or a single text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars + len(text) > limit and i > start:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_function(function: Callable[..., dict], schema: str, limit: int = SLICE_CHARS):
    """A column function of one or more text columns that returns a struct.

    `function` takes one list of strings per column (null becomes the empty
    string) and returns a list or array per field of `schema`.
    """

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [["" if x is None else x for x in batch[name]] for name in batch]
            for a, b in slices(max(columns, key=lambda texts: sum(map(len, texts))), limit):
                yield pd.DataFrame(function(*(column[a:b] for column in columns)))

    once = apply.asNondeterministic()  # so marked, it is not run again for every use of its result

    def call(*columns: str):
        return once(F.struct(*(F.col(column).alias(f"text{i}") for i, column in enumerate(columns))))

    return call


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and the offset where each text starts (one more at the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return codes, offsets(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of each run of the given lengths, and the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, given where the words lie in an array of code points."""
    sizes = ends - starts
    firsts = offsets(sizes)
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], sizes)  # of a character in its word
    letters = codes[np.repeat(starts, sizes) + place].astype(np.uint64)
    letters = mix((place.astype(np.uint64) << np.uint64(21)) + letters + np.uint64(1))
    return mix(np.add.reduceat(letters, firsts[:-1])) if len(sizes) else np.zeros(0, dtype=np.uint64)


class Chains:
    """Steps along many sequences at once, which lie one after the other in flat arrays.

    Sequences are visited from the longest to the shortest (`order`), so the ones
    that have an element at some place are always the first few.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self._starts = offsets(lengths)[:-1][self.order]
        self._active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")

    def forward(self) -> Iterator[np.ndarray]:
        """Places in the flat array of all first elements, all second ones, and so on."""
        for step, active in enumerate(self._active.tolist()):
            yield self._starts[:active] + step

    def backward(self) -> Iterator[np.ndarray]:
        """The same from the last step to the first."""
        for step in range(len(self._active) - 1, -1, -1):
            yield self._starts[: self._active[step]] + step
