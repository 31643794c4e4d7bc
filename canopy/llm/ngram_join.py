"""Self-join of documents by the Jaccard similarity of their word n-grams, in a metric space.

One minus the similarity is a distance that keeps the triangle inequality, so the
distances of two documents to a third one, a pivot, differ by no more than their own.

1. Documents with equal sets become one.
2. Links can only exist between documents that share one of their rarest n-grams.
   Those that share one form a region around its first document, the pivot.
3. Each set is summed up by how many n-grams it has of each of 128 colours.  The
   Jaccard distance of these counts is a metric, too, and never above that of the sets.
   Each document within reach of a pivot is confirmed on full sets with the nearest one.
4. Documents of a region that are still in different groups are dealt into rings by
   their distance to the pivot, and copied into the neighbouring ring if a partner
   could be there.  Rings are split further by pivots of their own: each document
   goes to the nearest one, and to every other one that a partner could be nearest
   to.  This repeats until regions are small enough to compare everything in them.
   What the counts leave over is compared in the same way on full sets.

Without step 2, regions would not separate anything: texts on different subjects are
all at a distance of about 1 from any pivot, and would be copied into almost every region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import mix, offsets, slices, text_function
from canopy.llm.components import connect
from canopy.llm.groups import with_first
from canopy.llm.near_copies import common_counts, confirm, shingle_sets
from canopy.session import WorkTables

COUNT_BITS = 18  # n-grams are counted in so many buckets (a power of two) to tell rare ones from common ones
COLOURS = 128
LONG_SET, FINE_COLOURS = 1000, 4096  # sets from this size are also counted in finer colours
SMALL_REGION = 128  # sets that are all compared
PIVOTS = 16  # that a larger region is split by
TILE_NGRAMS = 1 << 18  # n-grams on each side of a part of a ring
ROUNDING = 1e-9

Sets = tuple[np.ndarray, np.ndarray]  # hashes of all sets, and the size of each
Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]  # between each of some sets and each of others, given their numbers
TILE = ["pivot", "ring", "i", "j"]


def rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each bucket are over all documents, on a scale of eighths of a power of two."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                uses += np.bincount(bucket(shingle_sets(texts[a:b], size)[0]), minlength=len(uses))
        yield pd.DataFrame({"bucket": np.flatnonzero(uses), "uses": uses[uses > 0]})

    counted = docs.select("text").mapInPandas(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    counted = counted.toArrow()  # one row per bucket, whatever the number of documents
    scale = np.zeros(1 << COUNT_BITS, dtype=np.uint16)
    scale[counted["bucket"].to_numpy()] = 8 * np.log2(counted["uses"].to_numpy())
    return scale


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def rarest(sets: Sets, scale: np.ndarray, percent: int) -> list[np.ndarray]:
    """The rarest n-grams of each set, so many that two linked sets have one of them in common."""
    hashes, counts = sets
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, scale[bucket(hashes)], owner))
    begin = offsets(counts)
    wanted = np.where(counts > 0, counts - (percent * counts + 99) // 100 + 1, 0)
    return [hashes[order[a : a + n]].view(np.int64) for a, n in zip(begin[:-1], wanted, strict=True)]


def take(sets: Sets, chosen: np.ndarray) -> Sets:
    """Some of the sets, in the given order."""
    hashes, counts = sets
    begin, sizes = offsets(counts)[:-1][chosen], counts[chosen]
    inner = np.arange(sizes.sum()) - np.repeat(offsets(sizes)[:-1], sizes)
    return hashes[np.repeat(begin, sizes) + inner], sizes


def set_distance(sets: Sets) -> Distance:
    """Jaccard distance of sets."""

    def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common = common_counts(take(sets, np.concatenate((left, right))), len(left))
        return 1 - common / (sets[1][left][:, None] + sets[1][right][None, :] - common)

    return distance


def colour_counts(sets: Sets, colours: int = COLOURS) -> list[bytes]:
    """How many n-grams of each colour every set has, in one byte each, or four if there are many."""
    hashes, counts = sets
    owner = np.repeat(np.arange(len(counts)), counts)
    own = (hashes & np.uint64(colours - 1)).astype(np.int64)
    table = np.bincount(owner * colours + own, minlength=len(counts) * colours).reshape(-1, colours)
    return [row.astype("<u1" if row.max() < 256 else "<u4").tobytes() for row in table]


def fine_counts(sets: Sets) -> list[bytes | None]:
    """The counts of finer colours for long sets, in which the coarse ones differ too little."""
    long = np.flatnonzero(sets[1] >= LONG_SET)
    found: list[bytes | None] = [None] * len(sets[1])
    for i, row in zip(long.tolist(), colour_counts(take(sets, long), FINE_COLOURS), strict=True):
        found[i] = row
    return found


def read_colours(rows: list[bytes], colours: int = COLOURS) -> np.ndarray:
    """The counts that `colour_counts` wrote, one row per set."""
    table = np.empty((len(rows), colours), dtype=np.int32)
    for i, row in enumerate(rows):
        table[i] = np.frombuffer(row, dtype=f"<u{len(row) // colours}")
    return table


def fine_apart(left: bytes | None, right: bytes | None, reach: float) -> bool:
    """Whether the finer colours, if both sets have them, rule out that the sets are within reach."""
    if left is None or right is None:
        return False
    a, b = read_colours([left, right], FINE_COLOURS)
    return 1 - np.minimum(a, b).sum() / np.maximum(a, b).sum() > reach + ROUNDING


def colour_distance(table: np.ndarray) -> Distance:
    """Jaccard distance of the colour counts of sets, never above that of the sets."""
    sizes = table.sum(axis=1)

    def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common = np.stack([np.minimum(table[i], table[right]).sum(axis=1) for i in left])
        return 1 - common / (sizes[left][:, None] + sizes[right][None, :] - common)

    return distance


def near_pairs(distance: Distance, reach: float, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members within reach of each other, each at least once, by splitting around pivots."""
    if len(members) > SMALL_REGION:
        pivots = members[:: len(members) // PIVOTS][:PIVOTS]
        away = distance(pivots, members)
        nearest = away.min(axis=0)
        regions = (away <= nearest + 2 * reach + ROUNDING)[(away == nearest).any(axis=1)]
        if 2 * (regions.sum(axis=1) ** 2).sum() < len(members) ** 2:  # else they separate too little
            for inside in regions:
                yield from near_pairs(distance, reach, members[inside])
            return
    for start in range(0, len(members), SMALL_REGION):
        own = members[start : start + SMALL_REGION]
        a, b = np.nonzero(distance(own, members[start:]) <= reach + ROUNDING)
        yield own[a], members[start:][b]


def open_pairs(rows: pd.DataFrame, distance: Distance, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within reach of each other that are in different groups."""
    a, b = np.concatenate([np.stack(pair) for pair in near_pairs(distance, reach, np.arange(len(rows)))], axis=1)
    groups = rows["component"].to_numpy()
    apart = groups[a] != groups[b]
    return a[apart], b[apart]


def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one tile after the other, from batches sorted by tile."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rest[TILE].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield rest.iloc[a:b]
        rest = rest.iloc[cuts[-1] :]
    if rest is not None:
        yield rest


def join(docs: DataFrame, ngram: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of `percent` or more.

    Returns the key, n_shingles (size of the set) and component_id (smallest key that
    links lead to, itself included).  Keys are distinct whole numbers and not null.  A
    text with fewer than `ngram` words counts as one n-gram; documents without words,
    null texts included, have no links.  Other columns are ignored.
    """
    spark, reach = docs.sparkSession, 1 - percent / 100
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    tables, results = WorkTables(spark, "ngram-join"), WorkTables(spark, "ngram-groups")
    scale = rarity(docs, ngram)

    def summarise(texts: list[str]) -> dict:
        hashes, counts = sets = shingle_sets(texts, ngram)
        begin = offsets(counts)
        sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + np.uint64(i)), dtype=np.uint64))) for i in (1, 2)]
        first, second = ((s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums)
        return {"n": counts, "set1": first, "set2": second, "rare": rarest(sets, scale, percent), "colours": colour_counts(sets), "fine": fine_counts(sets)}

    summary = text_function(summarise, "n long, set1 long, set2 long, rare array<long>, colours binary, fine binary")
    summaries = tables.keep(docs.select("id", summary("text").alias("s")).select("id", "s.*"))
    same = ["set1", "set2", "n"]  # 128 bits of digest and the size stand for the set
    members = tables.keep(with_first(summaries.filter("n > 0").select("id", *same), same, "id", tables).select("id", "n", "first"))

    unique = summaries.join(members.filter("id = first").select("id"), "id", "left_semi")
    rare = unique.select("id", F.explode("rare").alias("ngram")).repartition("ngram")  # one shuffle for both uses
    pivots = rare.groupBy("ngram").agg(F.min("id").alias("pivot"), F.count("*").alias("uses")).filter("uses > 1")
    pairs = tables.keep(rare.join(pivots, "ngram").filter("id <> pivot").select("id", "pivot").distinct())

    @F.pandas_udf("double")
    def colours_apart(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = read_colours(left.tolist()), read_colours(right.tolist())
        common = np.minimum(a, b).sum(axis=1)
        return pd.Series(1 - common / (a.sum(axis=1) + b.sum(axis=1) - common))

    colours = summaries.select("id", "n", "colours")
    centres = colours.select(F.col("id").alias("pivot"), F.col("colours").alias("pivot_colours"))
    measured = pairs.join(colours, "id").join(centres, "pivot")
    measured = tables.keep(measured.select("id", "n", "pivot", colours_apart("colours", "pivot_colours").alias("distance")))

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        found = [x for a, b in slices((left + right).tolist()) for x in confirm(left[a:b].tolist(), right[a:b].tolist(), ngram, percent)]
        return pd.Series(found, dtype=bool)

    near = measured.filter(F.col("distance") <= reach + ROUNDING)
    near = tables.keep(near.groupBy("id").agg(F.min_by("pivot", F.struct("distance", "pivot")).alias("pivot")))
    texts = tables.keep(docs.join(near.select("id").union(near.select("pivot")).distinct(), "id", "left_semi"))
    centres = texts.select(F.col("id").alias("pivot"), F.col("text").alias("pivot_text"))
    near = near.join(texts, "id").join(centres, "pivot").filter(linked("text", "pivot_text"))
    links = tables.keep(near.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    groups = connect(links, tables)

    # Only documents of a region that are in different groups can have links that are still unknown.
    centres = measured.select("pivot").distinct().join(colours.withColumnRenamed("id", "pivot"), "pivot")
    measured = measured.union(centres.select(F.col("pivot").alias("id"), "n", "pivot", F.lit(0.0)))
    grouped = measured.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = grouped.groupBy("pivot", "component").count().groupBy("pivot").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("groups"))
    ring = lambda distance: F.floor(distance / (reach + ROUNDING))
    rings = tables.keep(grouped.join(main.filter("groups > 1"), "pivot").withColumn("ring", ring(F.col("distance"))))
    around = F.sequence(ring(F.col("distance") - reach - ROUNDING), ring(F.col("distance") + reach + ROUNDING))
    outside = rings.filter("component <> main").withColumn("ring", F.explode(around))
    parts = lambda rows, name: rows.groupBy("pivot", "ring").agg(F.floor(F.sum("n") / TILE_NGRAMS).alias(name))
    counts = tables.keep(parts(outside, "a_parts").join(parts(rings, "b_parts"), ["pivot", "ring"]))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name) + 1)
    all_of = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name)))
    left = outside.join(counts, ["pivot", "ring"]).select("pivot", "ring", own("a_parts").alias("i"), all_of("b_parts").alias("j"), "id", "component")
    right = rings.join(counts, ["pivot", "ring"]).select("pivot", "ring", all_of("a_parts").alias("i"), own("b_parts").alias("j"), "id", "component")
    dealt = left.union(right).distinct()

    def still_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in tiles(batches):
            a, b = open_pairs(rows, colour_distance(read_colours(rows["colours"].tolist())), reach)
            if "fine" in rows:
                fine = rows["fine"].tolist()
                kept = np.array([not fine_apart(fine[i], fine[j], reach) for i, j in zip(a, b, strict=True)], dtype=bool)
                a, b = a[kept], b[kept]
            if len(a):
                yield rows.iloc[np.union1d(a, b)][[*TILE, "id", "component"]]

    def tile_links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = open_pairs(rows, set_distance(shingle_sets(rows["text"].tolist(), ngram)), reach)
        ids = rows["id"].to_numpy()
        pairs = pd.DataFrame({"a": ids[a], "b": ids[b], "group": rows["component"].to_numpy()[b]})
        return pairs.drop_duplicates(["a", "group"])[["a", "b"]]  # one link to a group is enough

    schema = "pivot long, ring long, i long, j long, id long, component long"
    for columns in (["colours"], ["colours", "fine"]):  # the finer ones only for what the others leave over
        sorted_tiles = dealt.join(summaries.select("id", *columns), "id").repartition(*TILE).sortWithinPartitions(*TILE)
        dealt = tables.keep(sorted_tiles.mapInPandas(still_open, schema))
    more = dealt.join(docs, "id").groupBy(*TILE).applyInPandas(tile_links, "a long, b long")
    groups = connect(links.union(tables.keep(more)), tables)

    first = members.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    first = first.select("id", "n", F.coalesce("component", "first").alias("component"))
    result = first.union(summaries.filter("n = 0").select("id", "n", F.col("id").alias("component")))
    result = results.keep(result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id")))
    tables.drop()
    return result
