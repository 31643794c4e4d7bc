"""Trees trained on counted rows against trees trained on the rows themselves."""

import pandas as pd
from pyspark.sql import functions as F

from canopy.operators import binned_tree, sampling

COLUMNS = ["a", "b"]


def table(spark):
    rows = spark.range(600).select("id", (F.col("id") * 37 % 101).cast("int").alias("a"), (F.col("id") * 11 % 7).cast("int").alias("b"))
    return rows.withColumn("label", ((F.col("a") > 40) & (F.col("b") < 5) | (F.col("id") % 17 == 0)).cast("int"))


def test_copies_are_counted_not_kept(spark):
    rows = table(spark)
    bins = binned_tree.fit_bins(rows, COLUMNS)
    points, copies = (binned_tree.binned_points(data, bins) for data in (rows, sampling.replicate(rows, 50)))
    assert copies.count() == points.count() <= 600
    assert copies.agg(F.sum("weight")).first()[0] == 50 * 600


def test_thresholds_of_bins_part_the_same_rows(spark):
    rows = table(spark)
    bins = binned_tree.fit_bins(rows, COLUMNS, max_bins=10)
    assert all(len(edges) <= 11 for edges in bins.getSplitsArray())
    for feature, edges in zip(COLUMNS, bins.getSplitsArray(), strict=True):
        nodes = [{"feature": feature, "threshold": i + 0.5} for i in range(len(edges) - 2)]
        for i, node in enumerate(binned_tree.unbinned(nodes, bins)):
            wrong = (F.col(feature) <= node["threshold"]) != (F.col(f"{feature}_bin") <= i)
            assert bins.transform(rows).where(wrong).count() == 0
