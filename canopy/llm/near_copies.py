"""Near-duplicate documents, found with SetSketch registers and confirmed on full shingle sets.

Each document's set of word shingles is summarised by registers: for every
register the smallest of many random values that the shingles draw, on an
exponential scale.  Equal registers are likelier the more two sets share, and
their order tells the rest, so a joint likelihood estimates the overlap.

1. Documents with equal sets become one.
2. Registers are cut into bands; documents that agree on a band share a bucket.
   Each document is a neighbour of the smallest document of its buckets.
3. In rounds, every group of linked documents tests its likeliest neighbour on
   the full sets; links join groups.
4. What still lies next to another group is compared with all its members, in
   tiles of bounded size, so that no link is lost to the choice of neighbours.

Two sets at the threshold of 80% share a band with a probability over 99.999%.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import code_points, mix, offsets, runs, slices, text_function, word_hashes
from canopy.llm.components import connect
from canopy.session import WorkTables

BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
UNIT = float(1 << 40)  # random values are whole multiples of 1 / UNIT
BASE = 1.001  # of the exponential scale
DOUBT = 12.0  # log likelihood ratio from which an overlap at the threshold is ruled out
ROUNDS = 2
BROADCAST_IDS = 2_000_000  # 16 MB; with more, the texts are shuffled to the ids
TILE_ROWS = 256
TILE_SHINGLES = 16_384
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, sorted within each, and their number per text.

    Words are split at white space of ASCII, and A to Z count as lower case.  A
    text with fewer than `size` words has all of them as one shingle; one
    without words has none.
    """
    codes, begin = code_points([text + " " for text in texts])
    codes = codes + np.where((codes >= 65) & (codes <= 90), np.uint32(32), np.uint32(0))
    starts, ends = runs(~((codes == 32) | (codes >= 9) & (codes <= 13)))
    hashes = word_hashes(codes, starts, ends)
    words = np.diff(np.searchsorted(starts, begin))
    first = np.cumsum(words) - words
    shingles = np.maximum(words - size + 1, np.minimum(words, 1))
    owner = np.repeat(np.arange(len(texts)), shingles)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
    joined = np.zeros(len(owner), dtype=np.uint64)
    for i in range(size):
        inside = np.minimum(place + i, len(hashes) - 1)
        joined = mix(joined * STEP + np.where(i < words[owner], hashes[inside], np.uint64(i))) if len(owner) else joined
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], np.bincount(owner[new], minlength=len(texts))


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set.

    A shingle draws values for random registers at exponential distances, so the
    first value in each register is exponential and the registers independent.
    Draws stop at a limit by which all registers of the set should be filled.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    lowest = np.full((len(counts), REGISTERS), np.iinfo(np.int64).max)
    limit = (np.log(REGISTERS) + 3) / np.maximum(counts, 1) * UNIT
    reached, drawn = np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
    active = np.arange(len(hashes))
    while True:
        active = active[reached[active] < limit[owner[active]]]
        if not len(active):
            open_sets = (lowest == np.iinfo(np.int64).max).any(axis=1) & (counts > 0)
            if not open_sets.any():
                break
            limit[open_sets] *= 2
            active = np.flatnonzero(open_sets[owner])
            continue
        draws = 1 + ((limit[owner[active]] - reached[active]) * (REGISTERS / 2 / UNIT)).astype(np.int64)
        begin = offsets(draws)
        number = np.arange(begin[-1]) - np.repeat(begin[:-1], draws) + np.repeat(drawn[active], draws) + 1
        random = mix(np.repeat(hashes[active], draws) + number.astype(np.uint64) * STEP)
        register = ((random & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
        distance = -np.log(((random >> np.uint64(16)).astype(np.float64) + 1) / float(1 << 48))
        total = np.cumsum((distance * (UNIT / REGISTERS)).astype(np.int64) + 1)
        earlier = np.concatenate(([0], total))[begin[:-1]]
        value = total - np.repeat(earlier - reached[active], draws)
        np.minimum.at(lowest.reshape(-1), np.repeat(owner[active], draws) * REGISTERS + register, value)
        reached[active], drawn[active] = value[begin[1:] - 1], drawn[active] + draws
    scaled = 1 - np.log(lowest / UNIT) / np.log(BASE)
    return np.clip(np.floor(scaled) + (1 << 14), 0, (1 << 16) - 1).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of registers, different between bands."""
    bands = sketches.reshape(len(sketches), BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for i in range(ROWS):
        keys = mix(keys * STEP + bands[:, :, i])
    return keys.view(np.int64)


def likelihood(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, threshold: float) -> dict:
    """Most likely overlap (intersection over union) of pairs of sets, and whether `threshold` is still possible.

    The counts of registers that are greater on the left, greater on the right
    and equal are judged together, given the sizes of the sets.
    """
    greater, less = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - greater - less
    overlap = np.linspace(0, 1, 101)[None, :]
    share = (n_left / np.maximum(n_left + n_right, 1))[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, fewer = chance(share - (1 - share) * overlap), chance(1 - share - share * overlap)
    same = np.clip(1 - more - fewer, 1e-9, 1)
    value = greater * np.log(more) + less * np.log(fewer) + equal * np.log(same)
    beyond = value[:, overlap[0] >= threshold - 1e-9].max(axis=1)
    return {"overlap": overlap[0][value.argmax(axis=1)], "possible": beyond > value.max(axis=1) - DOUBT}


def common_counts(sets: tuple[np.ndarray, np.ndarray], split: int) -> np.ndarray:
    """Size of the intersection of each of the first `split` sets with each of the others."""
    hashes, counts = sets
    owner = np.repeat(np.arange(len(counts)), counts)
    values, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    kept = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[kept], number[column[kept]]
    common = np.zeros((split, len(counts) - split))
    for begin in range(0, int((uses > 1).sum()), TILE_SHINGLES):
        here = (column >= begin) & (column < begin + TILE_SHINGLES)
        table = np.zeros((len(counts), TILE_SHINGLES), dtype=np.float32)
        table[owner[here], column[here] - begin] = 1
        common += table[:split] @ table[split:].T
    return common.astype(np.int64)


def _alike(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left + right - common)


def confirm(left: list[str], right: list[str], size: int, percent: int) -> np.ndarray:
    """Whether the full sets of each pair of texts overlap enough."""
    hashes, counts = shingle_sets(left + right, size)
    pair = np.repeat(np.tile(np.arange(len(left)), 2), counts)
    order = np.lexsort((hashes, pair))
    hashes, pair = hashes[order], pair[order]
    twice = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
    common = np.bincount(pair[1:][twice], minlength=len(left))
    return _alike(common, counts[: len(left)], counts[len(left) :], percent)


def _tile_links(size: int, percent: int):
    """Links between the outsiders of a tile and its other documents: one per outsider and group."""

    def links(outsiders: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(outsiders) and len(members):
            sets = shingle_sets([*outsiders["text"], *members["text"]], size)
            counts, split = sets[1], len(outsiders)
            alike = _alike(common_counts(sets, split), counts[:split, None], counts[None, split:], percent)
            alike &= outsiders["component"].to_numpy()[:, None] != members["component"].to_numpy()[None, :]
            a, b = np.nonzero(alike)
            found = pd.DataFrame({"a": outsiders["id"].to_numpy()[a], "b": members["id"].to_numpy()[b]})
            return found[~pd.DataFrame({"a": a, "c": members["component"].to_numpy()[b]}).duplicated().to_numpy()]
        return pd.DataFrame({"a": pd.Series(found, dtype="int64"), "b": pd.Series(found, dtype="int64")})

    return links


def group(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` or more, directly or through others.

    Returns the key, n_shingles (size of the set) and component_id (smallest key
    of the group).  Keys are distinct whole numbers and not null.  Documents
    without words, null texts included, stay alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    tables, results = WorkTables(spark, "near-copies"), WorkTables(spark, "near-copy-groups")

    def summarise(texts: list[str]) -> dict:
        hashes, counts = shingle_sets(texts, shingle)
        begin = offsets(counts)
        sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + np.uint64(i)), dtype=np.uint64))) for i in (1, 2)]
        first, second = ((s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums)
        return {"n": counts, "set1": first, "set2": second, "sketch": [row.tobytes() for row in registers(hashes, counts)]}

    summary = text_function(summarise, "n long, set1 long, set2 long, sketch binary")
    sketched = tables.keep(docs.select("id", summary("text").alias("s")).select("id", "s.*"))
    same = ["set1", "set2", "n"]  # 128 bits of digest and the size stand for the set
    firsts = sketched.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    members = tables.keep(sketched.select("id", *same).join(firsts, same, "left").select("id", "n", F.coalesce("first", "id").alias("first")))
    unique = members.filter("id = first AND n > 0").select("id")
    sketches = tables.keep(sketched.join(unique, "id", "left_semi").select("id", "n", "sketch"))

    @F.pandas_udf("array<long>")
    def keys(rows: pd.Series) -> pd.Series:
        return pd.Series(list(band_keys(np.stack([np.frombuffer(row, dtype=np.uint16) for row in rows]))) if len(rows) else [], dtype=object)

    buckets = sketches.select("id", F.explode(keys("sketch")).alias("bucket"))
    smallest = buckets.groupBy("bucket").agg(F.min("id").alias("other"), F.count("*").alias("size")).filter("size > 1")
    pairs = buckets.join(smallest, "bucket").filter("id <> other").select("id", "other").distinct()

    @F.pandas_udf("overlap double, possible boolean")
    def judge(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.DataFrame:
        a, b = (np.frombuffer(b"".join(rows), dtype=np.uint16).reshape(-1, REGISTERS) for rows in (left, right))
        return pd.DataFrame(likelihood(a, b, n_left.to_numpy(), n_right.to_numpy(), percent / 100))

    others = sketches.select(F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("sketch").alias("other_sketch"))
    pairs = tables.keep(pairs.join(sketches, "id").join(others, "other").select("id", "other", judge("sketch", "other_sketch", "n", "other_n").alias("j")))
    pairs = pairs.select("id", "other", "j.*")
    near = tables.keep(pairs.select("id").union(pairs.select("other")).distinct())
    few = near.count() <= BROADCAST_IDS
    texts = tables.keep(docs.join(F.broadcast(near) if few else near, "id", "left_semi"))

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        left, right = left.tolist(), right.tolist()
        return pd.Series([x for a, b in slices(left) for x in confirm(left[a:b], right[a:b], shingle, percent)], dtype=bool)

    groups = near.withColumn("component", F.col("id"))
    links = spark.createDataFrame([], "a long, b long")
    tested = spark.createDataFrame([], "id long, other long")

    def apart() -> DataFrame:
        """Neighbours that are still in different groups."""
        other = groups.select(F.col("id").alias("other"), F.col("component").alias("other_component"))
        return pairs.join(groups, "id").join(other, "other").filter("component <> other_component")

    def regroup() -> DataFrame:
        found = connect(links, tables)
        return tables.keep(near.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")))

    for _ in range(ROUNDS):
        best = F.max_by(F.struct("id", "other"), F.struct("overlap", "id", "other")).alias("best")
        chosen = apart().filter("possible").join(tested, ["id", "other"], "left_anti").groupBy("component").agg(best).select("best.*")
        other_texts = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
        tried = chosen.join(texts, "id").join(other_texts, "other").select("id", "other", linked("text", "other_text").alias("linked"))
        tried = tables.keep(tried)
        tested = tested.union(tried.select("id", "other"))
        links = links.union(tried.filter("linked").select("id", "other"))
        groups = regroup()

    # Rejected pairs stay: they put a document next to the others of the bucket.
    rest = tables.keep(apart().select("id", "component", F.col("other_component").alias("family")).distinct())
    outside = rest.select("family", "id", "component")
    inside = rest.select("family").distinct().join(groups.select("id", "component", F.col("component").alias("family")), "family").select("family", "id", "component")
    every = outside.union(inside)
    blocks = lambda rows, name: rows.groupBy("family").agg(F.floor(F.count("*") / TILE_ROWS).alias(name))
    counts = tables.keep(blocks(outside, "a_blocks").join(blocks(every, "b_blocks"), "family"))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name) + 1)
    all_of = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name)))
    left = outside.join(counts, "family").select("family", own("a_blocks").alias("i"), all_of("b_blocks").alias("j"), "id", "component")
    right = every.join(counts, "family").select("family", all_of("a_blocks").alias("i"), own("b_blocks").alias("j"), "id", "component")
    tile = ["family", "i", "j"]
    left, right = left.join(texts, "id"), right.join(texts, "id")
    right = right.toDF(*right.columns)  # columns of its own, to tell them from those of `left`
    more = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(_tile_links(shingle, percent), "a long, b long")
    links = links.union(tables.keep(more))
    groups = regroup()

    first = groups.select(F.col("id").alias("first"), "component")
    result = members.join(first, "first", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    result = results.keep(result)
    tables.drop()
    return result
