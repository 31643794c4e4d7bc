"""Groups that share category values: frequent combinations, and trees that branch by value.

Both work on the distinct combinations of values with their counts, which are far
fewer than the rows.  Values are texts and not NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.exact_tree import entropy, majority
from canopy.session import WorkTables

TIE = 1e-9  # gains that differ by no more are equal


def combination_counts(df: DataFrame, fields: list[str], label: str = "label") -> DataFrame:
    """rows and positives (label 1) of every combination of values that occurs."""
    return df.groupBy(*fields).agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("positives"))


def frequent_combinations(df: DataFrame, fields: list[str], percent: int = 1, label: str = "label") -> DataFrame:
    """Combinations of one or more values that at least `percent` of the rows share.

    Fields that a combination leaves open are NULL.  A value that is too rare on its
    own is in no frequent combination, so only frequent values are combined: at most
    100 / percent of a field.
    """
    tables, results = WorkTables(df.sparkSession, "combinations"), WorkTables(df.sparkSession, "frequent-combinations")
    counts = tables.keep(combination_counts(df, fields, label))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).first()["n"]
    frequent = F.sum("rows") * 100 >= percent * total
    values = counts.select("rows", *fields).unpivot("rows", fields, "field", "value").groupBy("field", "value").agg(frequent.alias("kept"))
    kept: dict[str, list[str]] = {field: [] for field in fields}
    for row in values.where("kept").collect():  # at most 100 / percent values of a field
        kept[row["field"]].append(row["value"])
    common = counts.select(*[F.when(F.col(f).isin(kept[f]), F.col(f)).alias(f) for f in fields], "rows", "positives")
    common = common.groupBy(*fields).agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    found = common.cube(*fields).agg(
        F.sum("rows").alias("n"), F.sum("positives").alias("p"), *[F.grouping(f).alias(f"_open_{f}") for f in fields]
    )
    named = reduce(and_, ((F.col(f"_open_{f}") == 1) | F.col(f).isNotNull() for f in fields))
    some = F.greatest(*[F.col(f).isNotNull() for f in fields]) if len(fields) > 1 else F.col(fields[0]).isNotNull()
    found = found.where(named & some & (F.col("n") * 100 >= percent * total))
    result = results.keep(found.select(*fields, F.col("n").alias("rows"), F.col("p").alias("positives"), (F.col("p") / F.col("n")).alias("positive_rate")))
    tables.drop()
    return result


def grow_by_value(df: DataFrame, fields: list[str], max_depth: int = 5, label: str = "label") -> DataFrame:
    """Grow an ID3 tree: each node is split by the field of highest information gain, with a branch per value.

    No field is tested twice on a path; of fields with equal gain the first one wins.
    Returns one row per node: the values on its path (NULL for untested fields), depth,
    split_field (NULL for leaves), rows, positives and prediction (majority, 0 on ties).
    """
    tables, results = WorkTables(df.sparkSession, "value-tree"), WorkTables(df.sparkSession, "value-tree-nodes")
    root = F.array().cast("array<struct<field:int,value:string>>")  # the tests on the path to a node
    active = tables.keep(combination_counts(df, fields, label).withColumn("path", root))
    levels = []
    for depth in range(max_depth + 1):
        sums = [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]
        nodes = active.groupBy("path").agg(*sums)
        if depth < max_depth:
            tests = active.select("path", "rows", "positives", F.posexplode(F.array(*fields)).alias("field", "value"))
            tests = tests.where(~F.exists("path", lambda test: test["field"] == F.col("field")))
            branches = tests.groupBy("path", "field", "value").agg(*sums).withColumn("left", F.col("rows") * F.expr(entropy("positives", "rows")))
            gains = branches.groupBy("path", "field").agg(*sums, F.sum("left").alias("left"))
            gains = gains.withColumn("gain", F.expr(entropy("positives", "rows")) - F.col("left") / F.col("rows"))
            best = F.max("gain").over(Window.partitionBy("path"))
            chosen = gains.withColumn("best", best).where((F.col("best") >= TIE) & (F.col("gain") >= F.col("best") - TIE))
            nodes = nodes.join(chosen.groupBy("path").agg(F.min("field").alias("split")), "path", "left")
        else:
            nodes = nodes.withColumn("split", F.lit(None).cast("int"))
        levels.append(results.keep(nodes.withColumn("depth", F.lit(depth))))
        splits = levels[-1].where("split IS NOT NULL").select("path", "split")
        if not splits.take(1):
            break
        test = F.struct(F.col("split").alias("field"), F.element_at(F.array(*fields), F.col("split") + 1).alias("value"))
        active = tables.keep(active.join(splits, "path").withColumn("path", F.concat("path", F.array(test))).drop("split"))
    tables.drop()
    nodes = reduce(DataFrame.union, levels)
    on_path = lambda i: F.try_element_at(F.map_from_entries("path"), F.lit(i))
    return nodes.select(
        *[on_path(i).alias(f) for i, f in enumerate(fields)], "depth", F.get(F.array(*map(F.lit, fields)), F.col("split")).alias("split_field"),
        "rows", "positives", majority(F.col("positives"), F.col("rows")).alias("prediction"),
    )
