"""The first member of every group, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import WorkTables


def with_first(rows: DataFrame, group: list[str], key: str, tables: WorkTables) -> DataFrame:
    """Add `first`, the smallest key among the rows with the same group columns (not null).

    Rows are dealt by ranges of group and key, so a group of any size spans as many
    tasks as it needs; only one row per group and task is compared across tasks.
    """
    placed = tables.keep(rows.repartitionByRange(*group, key).withColumn("task", F.spark_partition_id()))
    parts = placed.groupBy(*group, "task").agg(F.min(key).alias("own"))
    parts = parts.select(*group, "task", F.min("own").over(Window.partitionBy(*group)).alias("first"))
    return placed.join(parts, [*group, "task"]).drop("task")
