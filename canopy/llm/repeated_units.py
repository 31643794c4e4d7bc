"""Remove lines or paragraphs that other documents, or the same one, had before.

Units are compared by a digest of their words in lower case, so spacing does not
matter.  A short unit alone says little, so it counts together with those next
to it: a passage is a run of units with enough words in all, or a whole text
with fewer.  Of all equal passages in the corpus the earliest one stays: that of
the smallest document key, then the first in its text.

`remove_repeats` takes lines or paragraphs as units.  `remove_passages` finds long
passages wherever they start: its units are all runs of a fixed number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import code_points, mix, runs, slices, word_hashes
from canopy.llm.language import lower_letters
from canopy.session import WorkTables


def split_units(texts: list[str], separator: str) -> tuple[np.ndarray, ...]:
    """Code points of all texts and where each text, unit and word starts; for units and words also where they end."""
    codes, begin = code_points([text + separator for text in texts])
    split = np.ones(len(codes), dtype=bool)
    for i, char in enumerate(separator):
        split[: len(codes) - i] &= codes[i:] == ord(char)
    split[max(0, len(codes) - len(separator) + 1) :] = False
    ends = np.flatnonzero(split)
    if len(separator) > 1:  # of separators that overlap, the first counts
        ends = ends[np.concatenate(([True], np.diff(ends) >= len(separator)))]
        ends = np.union1d(ends, begin[1:] - len(separator))
    starts = np.concatenate(([0], ends[:-1] + len(separator)))
    return codes, begin, starts, ends, *runs((codes > 32) & (codes != 0xA0))


def find_passages(texts: list[str], separator: str, min_words: int) -> pd.DataFrame:
    """The shortest passages with at least `min_words` words that start or end at each unit.

    Columns are text (its number), start, end, and a digest of 128 bits in two
    columns.  Together they cover every longer passage.  A text with fewer words
    is one passage.
    """
    codes, begin, starts, ends, word_starts, word_ends = split_units(texts, separator)
    letters = lower_letters()[codes]
    hashes = word_hashes(np.where(letters > 0, letters, codes), word_starts, word_ends)
    first = np.append(np.searchsorted(word_starts, starts), len(hashes))
    filled = np.diff(first) > 0
    starts, ends, first = starts[filled], ends[filled], np.append(first[:-1][filled], len(hashes))
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    placed = [mix(hashes * np.uint64(2 * i + 1) + place.astype(np.uint64)) for i in (1, 2)]
    sums = [np.concatenate(([np.uint64(0)], np.cumsum(p, dtype=np.uint64))) for p in placed]
    digests = [s[first[1:]] - s[first[:-1]] for s in sums]

    text = np.searchsorted(begin, starts, side="right") - 1
    unit, least = np.arange(len(starts)), max(1, min_words)
    after = np.searchsorted(first, first[:-1] + least) - 1  # last unit of the passage that starts here
    before = np.searchsorted(first, first[1:] - least, side="right") - 1  # first unit of the one that ends here
    heads, tails = np.flatnonzero(np.diff(text, prepend=-1)), np.flatnonzero(np.diff(text, append=-1))
    small = first[tails + 1] - first[heads] < least
    a, b = np.concatenate((unit, before, heads[small])), np.concatenate((after, unit, tails[small]))
    inside = (a >= 0) & (b < len(unit))
    a, b = a[inside], b[inside]
    a, b = np.unique(np.stack((a, b))[:, text[a] == text[b]], axis=1)
    columns = {"text": text[a], "start": starts[a] - begin[text[a]], "end": ends[b] - begin[text[a]]}
    for i, own in enumerate(digests, 1):
        joined = own[a]
        for step in range(1, int((b - a).max(initial=0)) + 1):
            more = np.flatnonzero(a + step <= b)
            joined[more] = mix(joined[more] + own[a[more] + step] * np.uint64(2 * i + 1))
        columns[f"digest{i}"] = joined.view(np.int64)
    return pd.DataFrame(columns)


MARK_WORDS = 16  # words of a mark: with fewer, more runs are compared in vain
STEP = np.uint64(0x9E3779B97F4A7C15)


def _chained(hashes: np.ndarray, first: np.ndarray, words: int, seed: int) -> np.ndarray:
    """A digest of the `words` words from each place in `first`."""
    digest = np.zeros(len(first), dtype=np.uint64)
    for place in range(words):
        digest = mix(digest * STEP + hashes[first + place] + np.uint64(seed))
    return digest


def _windows(texts: list[str], words: int) -> tuple[np.ndarray, ...]:
    """Every run of `words` words in a text: its text, first word, mark and the mark's place; then the words' hashes, starts and ends, and the texts' starts.

    The mark is the smallest digest of a few words in a row inside the run, so equal
    runs have equal marks, and neighbours mostly share theirs.
    """
    codes, begin = code_points([text + " " for text in texts])
    word_starts, word_ends = runs((codes > 32) & (codes != 0xA0))
    letters = lower_letters()[codes]
    hashes = word_hashes(np.where(letters > 0, letters, codes), word_starts, word_ends)
    text = np.searchsorted(begin, word_starts, side="right") - 1
    first = np.arange(max(0, len(hashes) - words + 1))
    size = min(MARK_WORDS, words)
    marks = _chained(hashes, np.arange(max(0, len(hashes) - size + 1)), size, 0)
    first = first[text[first] == text[first + words - 1]]
    places = first
    if len(first):
        places = first + np.lib.stride_tricks.sliding_window_view(marks, words - size + 1)[first].argmin(axis=1)
    return text[first], first, marks[places], places, hashes, word_starts, word_ends, begin


def find_marks(texts: list[str], words: int) -> pd.DataFrame:
    """The marks of all runs of `words` words: text and mark, once for each place."""
    text, _, marks, places, *_ = _windows(texts, words)
    new = np.diff(places, prepend=-1) != 0
    return pd.DataFrame({"text": text[new], "mark": marks[new].view(np.int64)})


def find_pieces(texts: list[str], words: int, marks: list[np.ndarray]) -> pd.DataFrame:
    """Every run of `words` words that has one of its text's `marks`; the columns are those of `find_passages`."""
    text, first, own, _, hashes, word_starts, word_ends, begin = _windows(texts, words)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    kept = [np.isin(own[a:b].view(np.int64), found) for a, b, found in zip(bounds[:-1], bounds[1:], marks, strict=True)]
    kept = np.concatenate([np.zeros(0, dtype=bool), *kept])
    text, first = text[kept], first[kept]
    after = np.append(word_starts, begin[-1])[first + words]  # a piece takes the white space behind it along
    ends = np.where(after >= begin[text + 1], word_ends[first + words - 1], after)
    columns = {"text": text, "start": word_starts[first] - begin[text], "end": ends - begin[text]}
    for i in (1, 2):
        columns[f"digest{i}"] = _chained(hashes, first, words, i).view(np.int64)
    return pd.DataFrame(columns)


def merged(texts: list[str], pieces: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """The pieces of each text in order, those that overlap or touch as one."""
    found = []
    for own in pieces:
        spans: list[tuple[int, int]] = []
        for start, end in sorted(own):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        found.append(spans)
    return found


def units_inside(texts: list[str], passages: list[list[tuple[int, int]]], separator: str) -> list[list[tuple[int, int]]]:
    """Start and end of the units of each text that lie in its passages, and of the empty ones left between them."""
    _, begin, starts, ends, word_starts, _ = split_units(texts, separator)
    spans = np.array([(begin[i] + a, begin[i] + b) for i, own in enumerate(passages) for a, b in own], dtype=np.int64).reshape(-1, 2)
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, np.searchsorted(starts, spans[:, 0]), 1)
    np.add.at(steps, np.searchsorted(starts, spans[:, 1], side="right"), -1)
    gone = np.cumsum(steps)[:-1] > 0
    text = np.searchsorted(begin, starts, side="right") - 1
    filled = np.flatnonzero(np.diff(np.append(np.searchsorted(word_starts, starts), len(word_starts))))
    if len(filled):
        right = np.searchsorted(filled, np.arange(len(starts)))
        left = np.searchsorted(filled, np.arange(len(starts)), side="right") - 1
        near = [filled[np.clip(side, 0, len(filled) - 1)] for side in (left, right)]
        missing = [(left < 0) | (text[near[0]] != text), (right == len(filled)) | (text[near[1]] != text)]
        gone |= (missing[0] | gone[near[0]]) & (missing[1] | gone[near[1]]) & ~(missing[0] & missing[1])
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i, a, b in zip(text[gone].tolist(), starts[gone].tolist(), ends[gone].tolist(), strict=True):
        found[i].append((a - int(begin[i]), b - int(begin[i])))
    return found


def cut(text: str, spans: list[tuple[int, int]], separator: str) -> str:
    """The text without the given units; each takes its separator with it."""
    parts, at = [], 0
    for start, end in sorted(spans):
        parts.append(text[at:start])
        at = min(end + len(separator), len(text))
    return "".join(parts) + text[at:]


def remove_repeats(
    docs: DataFrame, separator: str = "\n", min_words: int = 8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every passage that has an equal one earlier in the corpus.

    A passage is one or more consecutive units with at least `min_words` words
    in all, or a whole text with fewer; a short unit between others that are not
    repeated with it is left alone.  Texts lose the units of repeated passages
    and the empty units between them; the new column `removed` keeps where they
    stood (start and end, exclusive, in code points of the original text), in
    order.  Keys are distinct whole numbers.  Null texts stay null.  A column
    already named `removed` is replaced.
    """
    find = lambda texts: find_passages(texts, separator, min_words)
    choose = lambda texts, repeated: units_inside(texts, repeated, separator)
    return _remove(docs, _texts(docs, key, text), find, choose, separator, key, text, WorkTables(docs.sparkSession, "repeated-units"))


def remove_passages(docs: DataFrame, words: int = 28, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove long passages that have an equal one earlier in the corpus, wherever in a text they start and end.

    Every run of `words` words that the corpus had before goes, with the white space
    behind it.  Shorter repeats are left alone, also if they are whole texts.  Keys,
    null texts and the column `removed` are as in `remove_repeats`.

    Runs are compared only if their mark, a few words inside them, is found in more
    than one place; equal runs always have equal marks.
    """
    tables = WorkTables(docs.sparkSession, "passage-marks")
    rows = _texts(docs, key, text)
    marks = rows.mapInPandas(_found(lambda texts: find_marks(texts, words)), "mark long, id long")
    marks = tables.keep(marks).repartition("mark")
    shared = marks.groupBy("mark").agg(F.count("id").alias("uses")).filter("uses > 1").select("mark")
    shared = marks.join(shared, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    find = lambda texts, marks: find_pieces(texts, words, marks)
    return _remove(docs, rows.join(shared, "id"), find, merged, "", key, text, tables)


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.filter(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))


def _found(find: Callable) -> Callable:
    """A function of batches with id, text and what else `find` takes, giving what it finds with the id."""

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["id"].to_numpy()
            more = [batch[name].tolist() for name in batch if name not in ("id", "text")]
            for a, b in slices(texts):
                found = find(texts[a:b], *(column[a:b] for column in more))
                yield found.assign(id=keys[a:b][found["text"]]).drop(columns="text")

    return passages


def _remove(
    docs: DataFrame, rows: DataFrame, find: Callable, choose: Callable, separator: str, key: str, text: str, tables: WorkTables
) -> DataFrame:
    """Remove what `choose` makes of the repeated spans that `find` gives for `rows`.

    `tables` are those that `rows` is made from; they are dropped once they are read.
    """
    schema = "start int, end int, digest1 long, digest2 long, id long"
    digest = ["digest1", "digest2"]
    found = WorkTables(docs.sparkSession, "passages")
    rows = found.keep(rows.mapInPandas(_found(find), schema)).repartition(*digest)  # one shuffle for both uses
    tables.drop()
    place = F.struct("id", "start", "end")
    firsts = rows.groupBy(*digest).agg(F.min(place).alias("first"), F.count("*").alias("uses")).filter("uses > 1")
    # A passage that overlaps its first occurrence loses only what lies behind that.
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    repeats = rows.join(firsts, digest).filter(place != F.col("first")).select("id", start.alias("start"), "end")
    repeated = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("repeated"))
    repeated = WorkTables(docs.sparkSession, "repeated-unit-places").keep(repeated)
    found.drop()

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        shorter, removed = texts.astype(object).tolist(), [[] for _ in texts]
        chosen = [i for i, found in enumerate(repeated) if found is not None]
        for a, b in slices([shorter[i] for i in chosen]):
            own = chosen[a:b]
            spans = [[(s["start"], s["end"]) for s in repeated.iloc[i]] for i in own]
            for i, found in zip(own, choose([shorter[i] for i in own], spans), strict=True):
                shorter[i] = cut(shorter[i], found, separator)
                removed[i] = [{"start": start, "end": end} for start, end in found]
        return pd.DataFrame({"text": pd.Series(shorter, dtype=object), "removed": pd.Series(removed, dtype=object)})

    joined = docs.drop("removed").join(repeated.select(F.col("id").alias(key), F.col("repeated").alias("removed")), key, "left")
    joined = joined.withColumn("removed", without.asNondeterministic()(text, "removed"))
    return joined.withColumn(text, F.col("removed.text")).withColumn("removed", F.col("removed.removed"))
