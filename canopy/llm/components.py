"""Connected components of a graph of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import WorkTables


def connect(links: DataFrame, tables: WorkTables) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    `links` has columns a and b, in either direction and possibly repeated.
    Every pass gives an id the smallest component among its neighbours and then
    the component of that component, so long chains shrink fast.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    both = tables.keep(both)
    found = tables.keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        near = found.join(near, "id").select("id", F.least("component", "near").alias("near"), F.col("component").alias("old"))
        root = found.select(F.col("id").alias("near"), F.col("component").alias("root"))
        new = near.join(root, "near").select("id", F.least("near", "root").alias("component"), "old")
        new = tables.keep(new)
        changed = new.filter("component <> old").limit(1).count()
        found = new.select("id", "component")
        if not changed:
            return found
