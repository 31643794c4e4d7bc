"""Quartile digests: short fingerprints whose difference tells how alike two texts are.

Every three neighbouring bytes of a text are hashed into one of 128 buckets.
The digest keeps the length of the text and, for each bucket, in which quartile
of all bucket counts it lies.  Small edits move few counts across a quartile,
so the bounded difference of two digests grows with the edit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import offsets, text_function

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
UNRELATED = 1.25  # mean difference of two independent quartile numbers
LENGTH_STEP = 1.1  # lengths within 10% share a length code or have neighbouring ones
LENGTH_WEIGHT = 4  # difference points per step of the length code
MAX_LENGTH_STEPS = 12


def _digests(texts: list[str]) -> dict:
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros((len(texts), BUCKETS), dtype=np.int64)
    if len(data) > 2:
        triplets = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        buckets = (triplets * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)  # Fibonacci hashing
        starts = offsets(sizes)
        for i in np.flatnonzero(sizes > 2):
            counts[i] = np.bincount(buckets[starts[i] : starts[i + 1] - 2], minlength=BUCKETS)
    ranked = np.sort(counts, axis=1)
    quartiles = np.zeros(counts.shape, dtype=np.uint8)
    for cut in (BUCKETS // 4, BUCKETS // 2, BUCKETS * 3 // 4):
        quartiles += counts > ranked[:, cut - 1 : cut]
    packed = quartiles.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    lengths = np.minimum(np.round(np.log(np.maximum(sizes, 1)) / np.log(LENGTH_STEP)), 255).astype(np.uint8)
    return {"digest": [bytes([n]).hex() + row.tobytes().hex() for n, row in zip(lengths, packed, strict=True)]}


def _likeness(left: list[str], right: list[str]) -> dict:
    def parse(digests: list[str]) -> np.ndarray:
        rows = [bytes.fromhex(digest) or bytes(1 + BUCKETS // 4) for digest in digests]
        return np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1).astype(np.int16)

    a, b = parse(left), parse(right)
    points = np.minimum(np.abs(a[:, 0] - b[:, 0]), MAX_LENGTH_STEPS) * float(LENGTH_WEIGHT)
    for shift in (0, 2, 4, 6):
        points += np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    return {"likeness": np.maximum(0.0, 1.0 - points / (UNRELATED * BUCKETS))}


def _in_one_pass(
    df: DataFrame, function: Callable[..., dict], field: str, kind: str, arguments: list[tuple[str, ...]], names: list[str]
) -> DataFrame:
    """Add one result of `function` per tuple of argument columns, all from a single pass through Python."""
    width = len(arguments[0])

    def apply(*columns: list[str]) -> dict:
        return {f"r{i}": function(*columns[i * width : (i + 1) * width])[field] for i in range(len(names))}

    results = text_function(apply, ", ".join(f"r{i} {kind}" for i in range(len(names))))
    df = df.withColumn(names[0], results(*(column for group in arguments for column in group)))
    return df.withColumns({name: F.col(names[0])[f"r{i}"] for i, name in enumerate(names)})


def fingerprint(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the digest of each text column: `columns` maps the text column to the digest's name.

    Digests have 66 hexadecimal digits.  Equal texts have equal digests; a null
    text counts as empty.  A column already named like a digest is replaced.
    """
    return _in_one_pass(df, _digests, "digest", "string", [(text,) for text in columns], list(columns.values()))


def likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add how alike two digests are: 1 for equal ones, about 0 for unrelated ones.

    `pairs` maps the name of each new column to the two digests that it
    compares.  A null digest counts as one of an empty text.
    """
    return _in_one_pass(df, _likeness, "likeness", "double", list(pairs.values()), list(pairs))
