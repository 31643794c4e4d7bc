"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either is how the line and its two
neighbours look (letters, symbols, repeated words and so on) and the state of
the line before it.  The marginal probabilities from the forward-backward pass,
weighted by the length of the lines, add up to the quality of the document.
Training needs labels of documents only: all lines take their document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import Chains, code_points, runs, text_function, word_hashes

KINDS = 6
SPACE, LOWER, UPPER, DIGIT, MARK, SYMBOL = range(KINDS)
MARKS = ".,;:!?'\"()-"
FEATURES = KINDS + 5
WEIGHTS = 3 * FEATURES + 1  # of a line, the one before it, the one after it, and a constant
RIDGE = 1e-3
STEPS = 30


def _kinds() -> np.ndarray:
    table = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = UPPER if c.isupper() else LOWER
        elif c.isspace():
            table[i] = SPACE
        elif c.isdecimal():
            table[i] = DIGIT
    table[[ord(c) for c in MARKS]] = MARK
    return table


_table: list[np.ndarray] = []


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours, the lines' lengths, and the number of lines per text."""
    if not _table:
        _table.append(_kinds())
    codes, begin = code_points([text + "\n" for text in texts])
    kinds = _table[0][codes]
    ends = np.flatnonzero(codes == ord("\n")) + 1
    starts = np.concatenate(([0], ends[:-1]))
    sizes = ends - starts
    counts = np.diff(np.searchsorted(starts, begin))
    shares = [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / sizes for kind in range(KINDS)]
    word_starts, word_ends = runs(kinds != SPACE)
    hashes = word_hashes(codes, word_starts, word_ends)
    first = np.searchsorted(word_starts, starts)
    words = np.diff(np.append(first, len(word_starts)))
    line = np.repeat(np.arange(len(starts)), words)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    odd = kinds[word_ends - 1] == SYMBOL if len(word_ends) else again
    many = np.maximum(words, 1)
    own = np.column_stack(
        [
            *shares,
            np.bincount(line, again, len(starts)) / many,  # words that repeat the one before
            np.bincount(line, odd, len(starts)) / many,  # words that end in a symbol
            np.minimum(np.bincount(line, word_ends - word_starts, len(starts)) / many / 10, 3),
            np.log1p(words) / 5,
            sizes == 1,
        ]
    )
    place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[place == 0] = own[place == 0]  # a line at the edge is its own neighbour
    last = place == np.repeat(counts, counts) - 1
    after[last] = own[last]
    return np.column_stack([own, before, after, np.ones(len(own))]), sizes, counts


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for a good line, then rewards for staying bad and for staying good."""

    weights: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each line is good, expected number of (bad, good) stays per text, and log of each text's total."""
        chains = Chains(counts)
        unary = np.zeros((len(features), 2))
        unary[:, 1] = features @ self.weights[:WEIGHTS]
        stay = np.exp(np.diag(self.weights[WEIGHTS:]))  # off the diagonal: 1
        peak = unary.max(axis=1)
        seen = np.exp(unary - peak[:, None])
        forward, scale = np.zeros_like(seen), np.zeros(len(seen))
        state = np.full((len(counts), 2), 0.5)
        for step, at in enumerate(chains.forward()):
            value = (state[: len(at)] @ stay if step else np.ones((len(at), 2))) * seen[at]
            scale[at] = value.sum(axis=1)
            forward[at] = state[: len(at)] = value / scale[at][:, None]
        backward = np.ones_like(seen)
        stays = np.zeros((len(counts), 2))
        later = np.zeros((len(counts), 2))  # what the next line says, already weighted
        for at in chains.backward():
            has_next = later[: len(at)].any(axis=1)
            value = later[: len(at)] @ stay
            backward[at] = np.where(has_next[:, None], value, 1.0)
            stays[: len(at)] += forward[at] * np.diag(stay) * later[: len(at)]
            later[: len(at)] = seen[at] * backward[at] / scale[at][:, None]
        good = forward * backward
        total = np.bincount(np.repeat(np.arange(len(counts)), counts), np.log(scale) + peak, len(counts))
        back = np.empty_like(chains.order)
        back[chains.order] = np.arange(len(back))
        return good[:, 1] / good.sum(axis=1), stays[back], total

    def score(self, texts: list[str]) -> dict:
        """Quality of each text: mean probability of its lines to be good, by length."""
        features, sizes, counts = line_features(texts)
        good, _, _ = self.marginals(features, counts)
        text = np.repeat(np.arange(len(texts)), counts)
        return {"score": np.bincount(text, good * sizes, len(texts)) / np.bincount(text, sizes, len(texts))}

    def gradient(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Log likelihood of the labels, each text weighing the same, and its gradient."""
        good, stays, total = self.marginals(features, counts)
        lines = np.repeat(labels, counts)
        share = 1.0 / counts
        wanted = np.column_stack([(1 - labels) * (counts - 1), labels * (counts - 1)])
        reached = np.bincount(np.repeat(np.arange(len(counts)), counts), lines * (features @ self.weights[:WEIGHTS]), len(counts))
        value = share @ (reached + wanted @ self.weights[WEIGHTS:] - total)
        return value, np.concatenate([((lines - good) * np.repeat(share, counts)) @ features, share @ (wanted - stays)])


def train(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_rows: int = 5_000) -> LineModel:
    """Fit the field to texts labelled 1 (good) or 0 (bad), in any number of lines.

    At most about `max_rows` rows are used, picked by a hash of `key`; rows
    without text or label are left out.  Each step of the ascent is one pass of
    the executors over the features of these rows.  Without any row, every
    line is as likely good as bad.
    """
    labelled = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, _, counts = line_features(batch["text"].tolist())
            parts = np.split(features.astype(np.float32), np.cumsum(counts)[:-1])
            yield pd.DataFrame({"features": [part.tobytes() for part in parts], "label": batch["label"].to_numpy()})

    rows = chosen.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    measured = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).mapInPandas(measure, "features binary, label double").persist()
    count = measured.count()
    weights, step, last = np.zeros(WEIGHTS + 2), np.full(WEIGHTS + 2, 0.1), np.zeros(WEIGHTS + 2)

    def climb(model: LineModel):
        def gradients(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = [np.frombuffer(row, dtype=np.float32).reshape(-1, WEIGHTS) for row in batch["features"]]
                counts = np.array([len(part) for part in parts])
                _, slope = model.gradient(np.concatenate(parts).astype(float), counts, batch["label"].to_numpy())
                yield pd.DataFrame({"slope": [slope]})

        return gradients

    for _ in range(STEPS if count else 0):  # resilient propagation: each weight has a step of its own
        slopes = measured.mapInPandas(climb(LineModel(weights)), "slope array<double>").toPandas()["slope"]
        slope = np.sum(np.stack(slopes), axis=0) / count - RIDGE * weights
        turned = slope * last
        step = np.clip(np.where(turned > 0, step * 1.2, np.where(turned < 0, step * 0.5, step)), 1e-4, 2.0)
        last = np.where(turned < 0, 0.0, slope)
        weights = weights + np.sign(last) * step
    measured.unpersist()
    return LineModel(weights)


def score(df: DataFrame, model: LineModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the quality of each text, from 0 to 1.

    A null or empty text counts as one empty line.  A column already named
    `name` is replaced.
    """
    return df.withColumn(name, text_function(model.score, "score double")(text)["score"])
