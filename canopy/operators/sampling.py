"""Repeatable splits, folds and replication.

Randomness comes from an md5 hash of (seed, key), so a record lands on the
same side whatever the partitioning, and copies of a record (same key) stay
together.  Exact-size splits rank rows without a global window: rows are cut
into hash buckets, bucket counts are tiny, and only the boundary bucket is
ranked row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.clean import unit_hash, unit_uniform
from canopy.operators.distributions import running_totals
from canopy.session import WorkTables

# Hash buckets used to rank rows: the top 16 bits of the 32-bit hash.
RANK_BUCKET_BITS = 16


def replicate(df: DataFrame, k: int, copy_col: str = "copy") -> DataFrame:
    """Exactly k copies of every row, numbered 1..k; one scan, constant plan size."""
    if k < 1:
        raise ValueError("replication factor must be at least 1")
    return df.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias(copy_col), "*")


def split_side(seed: int | str, keys: list[str], train_weight: float = 0.5) -> Column:
    """'train' when the key's uniform hash falls below the train weight, else 'test'."""
    return F.when(unit_uniform(f"split-{seed}", *keys) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.5, 0.5), seed: int = 42,
                 keys: list[str] | None = None) -> DataFrame:
    """Add `side`: each key independently in train with probability weights[0]."""
    keys = keys or ["record_id"]
    total = float(sum(weights))
    if total <= 0 or min(weights) < 0:
        raise ValueError("weights must be non-negative and not all zero")
    return df.withColumn("side", split_side(seed, keys, weights[0] / total))


def kfold_column(seed: int | str, keys: list[str], k: int) -> Column:
    """Fold 0..k-1 with equal probability, independent of the split hash."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return F.least(F.floor(unit_uniform(f"fold-{seed}", *keys) * F.lit(k)), F.lit(k - 1)).cast("int")


def kfold_assign(df: DataFrame, k: int = 2, seed: int = 42, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["record_id"]
    return df.withColumn("fold", kfold_column(seed, keys, k))


def _ranked(df: DataFrame, seed: int | str, keys: list[str]) -> DataFrame:
    return df.withColumn("_h", unit_hash(f"order-{seed}", *keys)).withColumn(
        "_b", F.shiftright(F.col("_h"), 32 - RANK_BUCKET_BITS)
    )


def exact_split(df: DataFrame, test_size: float = 0.5, seed: int = 42, keys: list[str] | None = None) -> DataFrame:
    """Add `side` with exactly ceil(test_size * n) 'test' rows, first in seeded order.

    The order is (hash, keys).  Bucket counts (at most 2^16 rows) locate the
    bucket holding the cut; only that bucket is ranked with a window.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie in (0, 1)")
    keys = keys or ["record_id"]
    h = _ranked(df, seed, keys)
    counts = sorted((r["_b"], r["n"]) for r in h.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    need = math.ceil(test_size * n)
    cut_bucket, before = -1, 0
    for b, c in counts:
        if before + c >= need:
            cut_bucket = b
            break
        before += c
    take = need - before
    order = Window.partitionBy("_b").orderBy("_h", *keys)
    boundary = h.where(F.col("_b") == cut_bucket).withColumn(
        "side", F.when(F.row_number().over(order) <= take, "test").otherwise("train")
    )
    rest = h.where(F.col("_b") != cut_bucket).withColumn(
        "side", F.when(F.col("_b") < cut_bucket, "test").otherwise("train")
    )
    return boundary.unionByName(rest).drop("_h", "_b")


def stratified_kfold(df: DataFrame, label: str = "label", k: int = 5, seed: int = 42,
                     keys: list[str] | None = None) -> DataFrame:
    """Add `fold`: within each label, rank in seeded order, fold = rank mod k.

    The global rank per label is (rows in earlier hash buckets) + (rank inside
    the bucket).  The bucket offset table has at most labels x 2^16 rows; the
    per-bucket windows spread over many tasks.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    keys = keys or ["record_id"]
    h = _ranked(df, f"strat-{seed}", keys)
    counts = h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    order = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    offsets = offsets.select(F.col(label).alias("_label"), F.col("_b").alias("_ob"), "_off")
    same = F.col(label).eqNullSafe(F.col("_label")) & (F.col("_b") == F.col("_ob"))  # NULL is a label of its own
    ranked = h.join(offsets, same).withColumn("_rank", F.col("_off") + F.row_number().over(order) - 1)
    fold = F.pmod(F.col("_rank"), F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("_h", "_b", "_label", "_ob", "_off", "_rank")


def shuffled_keys(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Pair every key with another one at random, so that each is the `other` of exactly one (key, other).

    Keys are distinct.  They are numbered in two random orders, and equal numbers meet.
    """
    tables, results = WorkTables(df.sparkSession, "random-orders"), WorkTables(df.sparkSession, "shuffled-keys")

    def numbered(name: str) -> DataFrame:
        place = F.struct(unit_hash(f"{name}-{seed}", key), F.col(key).alias("key"))
        rows = df.select(F.lit(0).alias("all"), place.alias("place"), F.lit(1).alias("n"))
        return running_totals(rows, "all", "place", ["n"], tables).select(F.col("place.key").alias(name), "n_upto")

    pairs = results.keep(numbered("own").join(numbered("other"), "n_upto").select(F.col("own").alias(key), "other"))
    tables.drop()
    return pairs
