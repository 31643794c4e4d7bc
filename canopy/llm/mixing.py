"""Mix sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue, followed by the same
queue again for sources that are to be repeated.  A document's virtual finish
time is the size of its queue up to its end, divided by the source's target.
All queues are then served in the order of finish times until the budget is
spent, so every source has received its share at any moment.

Running totals are taken in fixed ranges (of the shuffle, then of time) to which
the totals of earlier ranges are added.  No source, however large, has to pass
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import checkpoint_root

SHUFFLE_RANGES = 1024
TIME_RANGES = 4096  # per unit of virtual time; the budget runs out close to time 1


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int) -> DataFrame:
    """Target size of each source, from rows of `source_key`, `source` and `source_size`.

    Sources by code point, null last, take the weights in turn and share
    `budget_share` times the whole size.  A target stops at `max_repeats` times
    the size of its source; the rest goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("time_full", "source_key")
    whole = Window.partitionBy()
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(max_repeats)
    left = F.sum("source_size").over(whole) * F.lit(float(budget_share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("time_full", limit / F.col("weight"))  # growing by weight, the target would reach its limit then
        .withColumn("time", left / F.sum("weight").over(after))  # when the budget ends if only earlier sources are full
        .withColumn("end", F.max(F.when(F.col("time") <= F.col("time_full"), F.col("time"))).over(whole))
        .withColumn("target", F.least(limit, F.col("end") * F.col("weight")))  # without an end, all sources are full
        .select("source_key", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    key: str = "doc_id",
    source: str = "source",
    place: Column | None = None,
) -> DataFrame:
    """How often to take each document: the key, size, source_size, target, copies (0 to max_repeats) and taken.

    `taken` is size times copies.  A source misses its target by less than its
    largest document, plus a share of what others miss.  Documents of size 0
    (or null) are taken as their place in the queue has it.  Null is a source of
    its own.  The order depends on the keys alone, so reruns agree; rows with
    equal keys are told apart by size.  `place`, a 64-bit hash, shuffles the queues
    instead of the hash of the key.
    """
    checkpoint_root(docs.sparkSession)
    name = F.col(source).cast("string")
    sizes = docs.select(
        F.col(key).alias("key"),
        name.alias("source"),
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("source_key"),  # never null, so it can be joined
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (F.xxhash64(F.col(key)) if place is None else place).alias("place"),
    ).withColumn("range", F.shiftrightunsigned("place", 64 - SHUFFLE_RANGES.bit_length() + 1)).checkpoint()

    ranges = sizes.groupBy("source_key", "range").agg(F.first("source").alias("source"), F.sum("size").alias("range_size"))
    sources = ranges.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("range_size").alias("source_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(source_targets(sources, weights, budget_share, max_repeats), "source_key")
    queue = Window.partitionBy("source_key", "range").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sizes.withColumn("queued", F.sum("size").over(queue))
        .join(ranges.select("source_key", "range", "before", "source_size", "target"), ["source_key", "range"])
        .withColumn("queued", F.col("queued") + F.col("before"))
        .select("key", "place", "size", "source_size", "target", "queued")
        .checkpoint()
    )

    def slot(turn: Column) -> Column:
        """Finish time in the given round of the queue, with what settles ties."""
        finish = F.when(F.col("target") > 0, (F.col("queued") + F.col("source_size") * turn) / F.col("target"))
        return F.struct(F.coalesce(finish, F.lit(0.0)).alias("finish"), "place", "key", turn.alias("turn"))

    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    served = placed.select("*", turns.alias("round")).select("size", slot(F.col("round")).alias("slot"))
    served = served.withColumn("range", F.least(F.floor(F.col("slot.finish") * TIME_RANGES), F.lit(2 * TIME_RANGES)))
    budget = F.sum("size").over(Window.partitionBy()) / max_repeats * F.lit(float(budget_share))
    times = served.groupBy("range").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.orderBy("range"))
    times = times.select("range", (total - F.col("size")).alias("before"), total.alias("after"), budget.alias("budget"))
    last = times.filter(F.col("after") > F.col("budget")).orderBy("range").first()  # the range in which the budget ends
    if last is None:
        copies = F.lit(max_repeats)
    else:
        total = F.sum("size").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)) + last["before"]
        first_left = served.filter(F.col("range") == last["range"]).select("slot", total.alias("total"))
        end = first_left.filter(F.col("total") > last["budget"]).agg(F.min("slot").alias("end")).first()["end"]
        types = {field.name: field.dataType for field in served.schema["slot"].dataType.fields}
        end = F.struct(*(F.lit(end[name]).cast(kind).alias(name) for name, kind in types.items()))
        copies = sum((slot(F.lit(turn)) < end).cast("int") for turn in range(max_repeats))
    return placed.withColumn("copies", copies).select(
        F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )
