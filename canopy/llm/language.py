"""Language identification of mixed-language texts.

Each word gets a score per language from the letter triplets that the language
uses; the script of its first letter narrows the languages that come into
question.  Viterbi decoding with a penalty for every switch then labels the
words, so spans of one language come out whole and single foreign-looking words
do not break them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import Chains, code_points, runs, slices, text_function

UNKNOWN = "und"
TRIPLET_BITS = 15
SWITCH_PENALTY = 12.0  # in units of log probability
EXCLUDED = -1000.0  # score of a language that does not use the word's script
SCRIPT_SHARE = 0.01  # a language uses a script if so much of its letters belong to it

# First code point of each Unicode range of letters, and its script.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"),
    (0x1780, "Khmer"), (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@cache
def lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    characters = map(chr, range(0x110000))
    lower = (ord(low) if len(low := c.lower()) == 1 else ord(c) for c in characters if c.isalpha())
    table = np.zeros(0x110000, dtype=np.uint32)
    table[[i for i in range(0x110000) if chr(i).isalpha()]] = np.fromiter(lower, dtype=np.uint32)
    return table


def _letters_and_triplets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters (0: none) and a hash of each one with its neighbours; code points of other kinds count as one."""
    letters = lower_letters()[codes]
    hashes = letters * np.uint32(0x9E3779B1)
    hashes[1:] += letters[:-1] * np.uint32(0x85EBCA77)
    hashes[:-1] += letters[1:] * np.uint32(0xC2B2AE3D)
    hashes ^= hashes >> np.uint32(15)
    return letters, hashes * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TRIPLET_BITS)


def _script_numbers(codes: np.ndarray) -> np.ndarray:
    starts, names = zip(*SCRIPT_RANGES, strict=True)
    numbers = np.array([SCRIPTS.index(name) for name in names])
    return numbers[np.searchsorted(starts, codes, side="right") - 1]


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each triplet in each language, and the scripts that the languages use."""

    languages: list[str]
    triplets: np.ndarray
    uses_script: np.ndarray

    def label(self, texts: list[str]) -> dict:
        """Main language, its share of the letters, and the spans of each text."""
        texts = [text + "\n" for text in texts]  # no word runs into the next text
        codes, begin = code_points(texts)
        letters, triplets = _letters_and_triplets(codes)
        starts, ends = runs(letters > 0)
        words = np.diff(np.searchsorted(starts, begin))  # per text
        shares = np.zeros((len(texts), max(1, len(self.languages))))
        spans: list[list[dict]] = [[] for _ in texts]
        if len(starts) and self.languages:
            sums = np.add.reduceat(self.triplets[triplets] * (letters > 0)[:, None], starts, axis=0)
            usual = self.uses_script[_script_numbers(codes[starts])]
            sums[~usual & usual.any(axis=1, keepdims=True)] += EXCLUDED
            labels = viterbi(sums, words, SWITCH_PENALTY)
            owner = np.repeat(np.arange(len(texts)), words)
            np.add.at(shares, (owner, labels), ends - starts)
            heads = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(labels, prepend=-1))
            tails = np.append(heads[1:], len(starts)) - 1
            for i, a, b, label in zip(
                owner[heads].tolist(), starts[heads], ends[tails], labels[heads].tolist(), strict=True
            ):
                spans[i].append({"start": a - begin[i], "end": b - begin[i], "lang": self.languages[label]})
        total = shares.sum(axis=1)
        best = shares.argmax(axis=1)
        return {
            "lang": [self.languages[i] if n else UNKNOWN for i, n in zip(best, total, strict=True)],
            "score": shares.max(axis=1) / np.maximum(total, 1),
            "spans": spans,
        }


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every element, with scores per element and label, and a penalty for each change of label."""
    chains = Chains(lengths)
    own = np.arange(scores.shape[1])
    came_from = np.zeros(scores.shape, dtype=np.uint16)
    best = np.zeros((len(lengths), scores.shape[1]))
    for at in chains.forward():
        value = best[: len(at)]
        top = value.max(axis=1, keepdims=True) - penalty
        switch = top > value
        came_from[at] = np.where(switch, value.argmax(axis=1)[:, None], own)
        best[: len(at)] = np.where(switch, top, value) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    state = best.argmax(axis=1)
    for at in chains.backward():
        labels[at] = state[: len(at)]
        state[: len(at)] = came_from[at, labels[at]]
    return labels


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = 20_000, min_rows: int = 1000
) -> LanguageModel:
    """Learn the languages of labelled texts.

    About `max_rows` rows are used, picked by a hash of `key`, and more of rare
    languages: about `min_rows` of each, or all that it has.  Rows without text
    or language are left out.  The driver gets counts per language
    and triplet only.  Without any row, the model knows no language.
    """
    labelled = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = [tuple(row) for row in labelled.groupBy(lang).count().collect()]
    even = max_rows / max(1, sum(n for _, n in sizes))
    shares = [(language, min(1.0, max(even, min_rows / n))) for language, n in sizes]
    shares = labelled.sparkSession.createDataFrame(shares, f"`{lang}` string, share double")
    chosen = labelled.select(key, text, lang).join(F.broadcast(shares), lang)
    chosen = chosen.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(language, np.zeros((1 << TRIPLET_BITS) + len(SCRIPTS), dtype=np.int64))
                texts = [text + "\n" for text in texts]
                for a, b in slices(texts):
                    codes, _ = code_points(texts[a:b])
                    letters, triplets = _letters_and_triplets(codes)
                    scripts = _script_numbers(codes[letters > 0]) + (1 << TRIPLET_BITS)
                    own += np.bincount(np.concatenate((triplets[letters > 0], scripts)), minlength=len(own))
        for language, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": language, "feature": used, "n": own[used]})

    rows = chosen.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = rows.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros(((1 << TRIPLET_BITS) + len(SCRIPTS), len(languages)))
    counts[found["feature"], np.searchsorted(languages, found["lang"])] = found["n"]
    triplets, scripts = counts[: 1 << TRIPLET_BITS] + 0.5, counts[1 << TRIPLET_BITS :]
    return LanguageModel(
        languages,
        np.log(triplets / triplets.sum(axis=0)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)),
    )


def identify(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """Add a struct with the main language of each text (`lang`), its share of the letters (`score`), and the spans.

    Spans have start, end (exclusive, in code points) and lang.  A text that is
    null, empty or without letters gets `und`, score 0 and no span; ties go to
    the first language by name.  A column already named `name` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded: triplet table times languages
    schema = "lang string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return df.withColumn(name, text_function(lambda texts: shared.value.label(texts), schema)(text))
