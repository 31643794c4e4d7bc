"""Weight a sample to a population by raking: its totals are fitted to one set of cells after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import WorkTables


def rake(sample: DataFrame, population: DataFrame, controls: list[list[str]], weight: str = "weight", rounds: int = 6) -> DataFrame:
    """Scale the sample's weights so that they add up to the population's in the cells of each control.

    A control is a list of columns (not NULL); rows with equal values are a cell.  The
    controls are applied in turn, `rounds` times over.  Cells that the population lacks
    get weight 0, and zero weights stay so.  Rows that agree in all control columns are
    scaled alike, so the rounds work on one row per such group.
    """
    tables, results = WorkTables(sample.sparkSession, "raking"), WorkTables(sample.sparkSession, "raking-factors")
    columns = list(dict.fromkeys(c for control in controls for c in control))
    groups = sample.groupBy(*columns).agg(F.sum(F.col(weight).cast("double")).alias("first"))
    people = tables.keep(population.groupBy(*columns).agg(F.sum(F.col(weight).cast("double")).alias("people")))
    for i, control in enumerate(controls):
        groups = groups.join(people.groupBy(*control).agg(F.sum("people").alias(f"target{i}")), control, "left")
    groups = tables.keep(groups.withColumn("now", F.col("first")))
    for _ in range(rounds):
        for i, control in enumerate(controls):
            total = F.sum("now").over(Window.partitionBy(*control))
            scaled = F.try_divide(F.col("now") * F.coalesce(f"target{i}", F.lit(0.0)), total)
            groups = groups.withColumn("now", F.coalesce(scaled, F.lit(0.0)))
    factors = results.keep(groups.select(*columns, F.coalesce(F.try_divide("now", "first"), F.lit(0.0)).alias("factor")))
    tables.drop()
    return sample.join(factors, columns).withColumn(weight, F.col(weight) * F.col("factor")).drop("factor")
