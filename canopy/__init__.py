"""canopy: decision-tree classification of large tables on Spark.

The package loads and cleans tabular survey data, encodes features, splits and
replicates tables repeatably, trains binned (MLlib) and exact-threshold
(DataFrame) trees, scores and evaluates them, and analyses how training time
grows with data volume and task slots.  Every job is a DataFrame plan: rows stay
on the executors and only small results (vocabularies, tree nodes, metrics)
reach the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
