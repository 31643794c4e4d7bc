"""Binned decision trees with `pyspark.ml`, and their node tables.

`DecisionTreeClassifier` bins each continuous feature into at most `maxBins`
candidate thresholds from a sample, then aggregates class statistics per
node and bin on the executors, one pass per level.  Defaults follow the census
workload: entropy, depth 5, 42 bins (Spark's own are gini and 32).

The node table is read from the model's saved data (Parquet), the format
Spark writes for `model.write().save(path)`.  A tree model is held by the
Spark driver by design, so renumbering its nodes there is bounded by the
model, not the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from canopy.session import new_work_path

# Deepest tree MLlib can build.
MAX_BINNED_DEPTH = 30
# Rows, on average, that the edges of bins are taken from.
EDGE_ROWS = 20_000


def assemble(df: DataFrame, features: list[str], output: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack feature columns into one vector in column order (NULL raises by default)."""
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid=handle_invalid).transform(df)


def labeled_points(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """(label double, features vector); the label is chosen by name."""
    return assemble(df, features).withColumn("label", F.col(label).cast("double"))


def two_classes(df: DataFrame, label: str = "label") -> DataFrame:
    """Mark a 0/1 label as having two classes, which a trainer cannot see if all its rows have the same one."""
    classes = {"ml_attr": {"name": label, "type": "nominal", "num_vals": 2}}
    return df.withColumn(label, F.col(label).alias(label, metadata=classes))


def binned_classifier(impurity: str = "entropy", max_depth: int = 5, max_bins: int = 42, seed: int = 42,
                      label: str = "label", features: str = "features") -> DecisionTreeClassifier:
    if max_depth > MAX_BINNED_DEPTH:
        raise ValueError(f"binned trees cannot be deeper than {MAX_BINNED_DEPTH} (asked {max_depth})")
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, seed=seed, cacheNodeIds=True, checkpointInterval=10,
    )


def train_binned(train: DataFrame, impurity: str = "entropy", max_depth: int = 5, max_bins: int = 42,
                 seed: int = 42) -> DecisionTreeClassificationModel:
    """Fit a binned tree on (label double, features vector) rows."""
    return binned_classifier(impurity, max_depth, max_bins, seed).fit(train)


def cuts(values: np.ndarray, max_bins: int) -> list[float]:
    """Thresholds between at most `max_bins` bins: between all values if they are few, else with about equal shares."""
    distinct, counts = np.unique(values, return_counts=True)
    last = np.arange(len(distinct) - 1)  # number of the last value of each bin but the highest
    if len(distinct) > max_bins:
        shares = np.arange(1, max_bins) * len(values) / max_bins
        last = np.unique(np.searchsorted(np.cumsum(counts), shares))
        last = last[last < len(distinct) - 1]
    return ((distinct[last] + distinct[last + 1]) / 2).tolist()


def fit_bins(rows: DataFrame, features: list[str], max_bins: int = 42, seed: int = 42) -> Bucketizer:
    """Bins of each feature, as columns `<feature>_bin`; their edges come from a sample, as in MLlib's own trainer."""
    share = min(1.0, EDGE_ROWS / max(rows.count(), 1))
    sample = rows.select(*[F.col(f).cast("double").alias(f) for f in features]).sample(share, seed).toPandas()
    # A bin starts at its edge, but a value at a threshold belongs below it.
    edges = [np.nextafter(cuts(sample[f].to_numpy(), max_bins) or [0.0], np.inf).tolist() for f in features]
    return Bucketizer(splitsArray=[[-np.inf, *e, np.inf] for e in edges], inputCols=features, outputCols=[f"{f}_bin" for f in features])


def binned_points(rows: DataFrame, bins: Bucketizer, label: str = "label") -> DataFrame:
    """(label, features, weight): how many rows have each label and combination of bins.

    A binned trainer cannot tell such rows apart.  They are counted inside the map
    tasks, so what is left to train on hardly grows with the number of rows.
    """
    names = bins.getOutputCols()
    keys = [F.col(label).cast("double").alias(label), *[F.col(name).cast("int").alias(name) for name in names]]  # as numbers, not as categories
    counted = bins.transform(rows).groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return two_classes(assemble(counted, names).select(label, "features", "weight"), label)


def unbinned(nodes: list[dict], bins: Bucketizer) -> list[dict]:
    """Nodes of a tree over bins, with thresholds for the features themselves."""
    edges = dict(zip(bins.getInputCols(), bins.getSplitsArray(), strict=True))
    return [n | {"threshold": n["feature"] and float(np.nextafter(edges[n["feature"]][int(n["threshold"]) + 1], -np.inf))} for n in nodes]


def save_model(model: DecisionTreeClassificationModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(path)


NODE_SCHEMA = StructType([
    StructField("node_id", LongType()), StructField("parent_id", LongType()),
    StructField("depth", IntegerType()), StructField("is_leaf", BooleanType()),
    StructField("feature", StringType()), StructField("threshold", DoubleType()),
    StructField("prediction", DoubleType()), StructField("probability", DoubleType()),
    StructField("rows", LongType()),
])


def _raw_nodes(spark: SparkSession, model_path: str) -> list[dict]:
    data = spark.read.parquet(f"{model_path}/data")
    cols = ["id", "prediction", "impurityStats", "leftChild", "rightChild", "split"]
    if "rawCount" in data.columns:
        cols.append("rawCount")
    return [r.asDict(recursive=True) for r in data.select(*cols).collect()]


def node_rows(spark: SparkSession, model_path: str, features: list[str], merge_same_leaves: bool = False) -> list[dict]:
    """Nodes of a saved tree, numbered root 1 and children 2n (<= threshold), 2n+1."""
    raw = {r["id"]: r for r in _raw_nodes(spark, model_path)}
    root = min(raw)
    out: list[dict] = []

    def leaf_of(r):
        stats = r["impurityStats"] or []
        total = float(sum(stats))
        prob = (stats[1] / total) if total > 0 and len(stats) > 1 else None
        return prob, int(r.get("rawCount") or 0)

    def visit(rid: int, node_id: int, parent: int | None, depth: int):
        r = raw[rid]
        prob, count = leaf_of(r)
        is_leaf = r["leftChild"] < 0
        if not is_leaf and merge_same_leaves:
            lft, rgt = raw[r["leftChild"]], raw[r["rightChild"]]
            if lft["leftChild"] < 0 and rgt["leftChild"] < 0 and lft["prediction"] == rgt["prediction"]:
                is_leaf = True
        rec = {
            "node_id": node_id, "parent_id": parent, "depth": depth, "is_leaf": is_leaf,
            "feature": None if is_leaf else features[r["split"]["featureIndex"]],
            "threshold": None if is_leaf else float(r["split"]["leftCategoriesOrThreshold"][0]),
            "prediction": float(r["prediction"]), "probability": prob, "rows": count,
        }
        out.append(rec)
        if not is_leaf:
            visit(r["leftChild"], 2 * node_id, node_id, depth + 1)
            visit(r["rightChild"], 2 * node_id + 1, node_id, depth + 1)

    visit(root, 1, None, 0)
    if merge_same_leaves:
        out = _merge_until_stable(out)
    return out


def _merge_until_stable(nodes: list[dict]) -> list[dict]:
    """Merge sibling leaves with the same prediction into their parent, repeatedly."""
    by_id = {n["node_id"]: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for nid, n in list(by_id.items()):
            if n["is_leaf"]:
                continue
            lft, rgt = by_id.get(2 * nid), by_id.get(2 * nid + 1)
            if lft and rgt and lft["is_leaf"] and rgt["is_leaf"] and lft["prediction"] == rgt["prediction"]:
                n.update(is_leaf=True, feature=None, threshold=None)
                del by_id[2 * nid], by_id[2 * nid + 1]
                changed = True
    return sorted(by_id.values(), key=lambda n: n["node_id"])


def node_table(spark: SparkSession, model_path: str, features: list[str], merge_same_leaves: bool = False) -> DataFrame:
    return spark.createDataFrame(node_rows(spark, model_path, features, merge_same_leaves), NODE_SCHEMA)


def persist_model(spark: SparkSession, model: DecisionTreeClassificationModel, name: str) -> str:
    """Save a model under the checkpoint root; returns its path."""
    return save_model(model, new_work_path(spark, name))
