"""A Merkle tree over the rows of a dataset, with a proof for each row.

Rows of each group, in order, are the leaves of a tree: every 16 neighbouring
digests are joined and hashed into one of the next level, until one is left.  The
roots of the groups are the leaves of one more tree, whose root stands for the
whole dataset.  A row's proof lists what is hashed before and after its digest on
every level; folding a digest with it gives the root again, or another value if
the row was changed.

Trees are built in aligned blocks of 256 digests.  A block keeps each of its two
levels as one string of digests of fixed width, so parents and siblings are
substrings of it.  The roots of the blocks are the digests of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import WorkTables

FAN = 16  # digests under one parent
BLOCK = FAN * FAN
WIDTH = 64  # hexadecimal digits of a digest
STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: list[Column]) -> Column:
    """Hash of a row: each value with its length in bytes before it, so that no two rows look the same; null is '-'."""
    written = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def number_leaves(rows: DataFrame, group: str, order: list[str], tables: WorkTables) -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    Adds place, tree (a number of the group, in the order of the groups) and size
    (rows of the group).  Rows are sorted by ranges, so one group may span many tasks.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    at = F.monotonically_increasing_id()  # increases over the sorted ranges
    placed = tables.keep(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at))
    task = F.shiftright("at", 33)
    parts = placed.groupBy(group, task.alias("task")).agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    parts = parts.select(
        F.col(group).alias("own"), "task", "start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.min("start").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("own")) & (task == F.col("task"))
    return placed.join(parts, same).withColumn("place", F.col("before") + F.col("at") - F.col("start")).drop("at", "own", "task", "start", "before")


def _level(digests: Column) -> Column:
    return F.array_join(digests, "").cast("binary")


def _parents(level: Column) -> Column:
    """The next level: the hash of every 16 digests, the last of which may be fewer."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(FAN * WIDTH))
    return _level(F.transform(starts, lambda start: F.sha2(F.substring(level, start, F.lit(FAN * WIDTH)), 256)))


def build_blocks(nodes: DataFrame, extra: list[str]) -> DataFrame:
    """Blocks of one pass: tree, block, members (digest and `extra`, in order), levels and root.

    `nodes` has tree, place, digest and size (nodes of the tree).  A block has no
    level if its tree is a single digest, and one if it has up to 16.
    """
    member = F.struct("place", "digest", *extra)
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members")
    )
    blocks = blocks.withColumn("low", _level(F.col("members.digest")))
    blocks = blocks.withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
    top = F.when(F.col("size") <= FAN, F.coalesce("high", "low").cast("string")).otherwise(F.sha2("high", 256))
    return blocks.withColumn("root", top)


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after a digest among the 16 of its parent."""
    start, own = F.floor(place / FAN) * (FAN * WIDTH), place * WIDTH
    cut = lambda a, b: F.substring(level, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    return F.struct(cut(start, own).alias("before"), cut(own + WIDTH, start + FAN * WIDTH).alias("after"))


def _steps_up(place: Column) -> Column:
    """The part of a proof that lies inside the block."""
    low, high = _siblings(F.col("low"), place), _siblings(F.col("high"), F.floor(place / FAN))
    return F.when(F.col("size") == 1, F.array().cast(STEPS)).when(F.col("size") <= FAN, F.array(low)).otherwise(F.array(low, high))


def _members(blocks: DataFrame, fields: list[str]) -> DataFrame:
    """One row per member with its whole proof; `above` is the proof of the block's root."""
    proven = F.transform("members", lambda m, i: F.struct(*(m[f].alias(f) for f in fields), F.concat(_steps_up(i), "above").alias("proof")))
    kept = [c for c in ("tree", "subroot", "root") if c in blocks.columns and c not in fields]
    return blocks.select(*kept, F.explode(proven).alias("m")).select(*kept, "m.*")


def _grow(nodes: DataFrame, extra: list[str], tables: WorkTables) -> tuple[DataFrame, DataFrame]:
    """Blocks of the given nodes with `above`, and the root of each tree (tree, digest)."""
    passes = [tables.keep(build_blocks(nodes, extra))]
    while passes[-1].filter("block > 0").limit(1).count():
        upper = passes[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.ceil(F.col("size") / BLOCK).alias("size"))
        passes.append(tables.keep(build_blocks(upper, [])))
    roots = passes[-1].select("tree", F.col("root").alias("digest"))
    above = roots.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(STEPS).alias("above"))
    for blocks in reversed(passes[1:]):
        above = _members(blocks.drop("root").join(above, ["tree", "block"]), ["place"]).select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
    return passes[0].drop("root").join(above, ["tree", "block"]), roots


def manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Give every row a proof that it belongs to the dataset.

    `rows` has a digest per row, as `row_digest` makes it.  Adds subroot (root of the
    row's group), root and proof, an array of what stands before and after on each
    level, from the leaf up; columns already named so are replaced.  Groups are sorted
    by bytes, null first, and rows by `order` (null first), then by digest, so repeated
    rows are leaves of their own.  No rows give no result.
    """
    tables, results = WorkTables(rows.sparkSession, "merkle"), WorkTables(rows.sparkSession, "merkle-manifest")
    row = F.struct(*(F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof")))
    leaves = rows.select(row.alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    leaves = number_leaves(leaves, "group", ["order", "digest"], tables).select("tree", "place", "size", "digest", "row")
    blocks, subroots = _grow(leaves, ["row"], tables)
    subroots = tables.keep(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), F.col("digest").alias("subroot")))
    tops = number_leaves(subroots, "all", ["group_tree"], tables).withColumn("digest", F.col("subroot"))
    top_blocks, root = _grow(tops, ["group_tree", "subroot"], tables)
    top_blocks = top_blocks.join(root.select("tree", F.col("digest").alias("root")), "tree")
    groups = _members(top_blocks, ["group_tree", "subroot"]).select(F.col("group_tree").alias("tree"), "subroot", "root", F.col("proof").alias("upmost"))
    blocks = results.keep(blocks.join(groups, "tree").withColumn("above", F.concat("above", "upmost")).drop("upmost"))
    tables.drop()
    return _members(blocks, ["row"]).select("row.*", "subroot", "root", "proof")
