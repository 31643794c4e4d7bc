"""Studies of trained trees: kinds of model, amount of data, and how they would have done month by month."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.clean import unit_uniform, utc_date
from canopy.operators import binned_tree, encoding, evaluation, sampling, versions
from canopy.plans.trees import FEATURES, fit_binned, score_binned, spread, training_base, with_probability
from canopy.session import WorkTables
from canopy.sources import census

TREES = 20  # of a forest, or in a row
TREE_LIMITS = {"maxDepth": 5, "maxBins": 42, "cacheNodeIds": True, "checkpointInterval": 10}


def ensemble_models(seed: int) -> dict[str, Callable]:
    """A single tree, a forest of trees on random samples, and trees that each correct those before."""
    return {
        "tree": DecisionTreeClassifier(impurity="entropy", seed=seed, **TREE_LIMITS),
        "forest": RandomForestClassifier(impurity="entropy", numTrees=TREES, seed=seed, **TREE_LIMITS),
        "boosted": GBTClassifier(maxIter=TREES, seed=seed, **TREE_LIMITS),
    }


def held_out_quality(scored: DataFrame) -> dict:
    """Rows, positives, misclassified share and ROC area of scored rows (NULL area if they have one class)."""
    scored = scored.select("label", "prediction", "probability").persist(StorageLevel.MEMORY_AND_DISK)
    wrong = (F.col("label") != F.col("prediction")).cast("int")
    counts = scored.agg(F.count("*").alias("test_rows"), F.sum("label").cast("long").alias("positives"), F.avg(wrong).alias("test_error"))
    found = counts.first().asDict()
    area = evaluation.area_under_roc(scored, []).first()
    scored.unpersist()
    return found | {"area_under_roc": area and area["area_under_roc"]}


def ensemble_comparison(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Held-out quality and training time of a tree, a forest and boosted trees on one split of the census."""
    points = binned_tree.two_classes(binned_tree.labeled_points(spread(training_base(spark, folder), spark), FEATURES))
    split = sampling.random_split(points, (0.5, 0.5), seed).select("label", "features", "side").persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    rows = []
    if train.take(1) and test.take(1):
        for name, model in ensemble_models(seed).items():
            started = time.perf_counter()
            fitted = model.fit(train)
            taken = time.perf_counter() - started
            rows.append({"model": name, "train_time": taken} | held_out_quality(with_probability(fitted.transform(test))))
    split.unpersist()
    schema = "model string, test_rows long, positives long, train_time double, test_error double, area_under_roc double"
    return spark.createDataFrame(rows, schema)


def learning_curve(spark: SparkSession, folder: str, percentages: tuple[int, ...] = (1, 3, 10, 30, 100), seed: int = 42) -> DataFrame:
    """Training and held-out error of trees trained on growing shares of the training half.

    Every share contains the smaller ones, so the errors differ by the added records alone.
    """
    data = sampling.random_split(spread(training_base(spark, folder), spark), (0.5, 0.5), seed)
    data = data.withColumn("place", unit_uniform(f"share-{seed}", "record_id") * 100).persist(StorageLevel.MEMORY_AND_DISK)
    test = data.where(F.col("side") == "test")
    rows = []
    for percentage in percentages:
        share = data.where((F.col("side") == "train") & (F.col("place") < percentage))
        if share.take(1):
            model = fit_binned(share, seed=seed)
            trained, held_out = (evaluation.test_error(score_binned(model, part), []).first() for part in (share, test))
            rows.append((percentage, trained["rows"], held_out["rows"], trained["test_error"], held_out["test_error"]))
    positives = test.where("label = 1").count()
    data.unpersist()
    schema = "percentage int, train_rows long, test_rows long, positives long, train_error double, test_error double"
    return spark.createDataFrame([(*row[:3], positives, *row[3:]) for row in rows], schema)


def monthly_backtest(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """How a tree retrained each month would have done on that month's records.

    It learns from the records collected before the month, in the version that had
    arrived by then, and is tested on the latest version of the month's records.
    """
    keys = ["record_id", "collected_at", "ingested_at"]
    records = census.numeric_census(census.read_census_records(spark, folder), keep=keys)
    tables = WorkTables(spark, "census-versions")
    spans = versions.version_spans(records, "record_id", "ingested_at").withColumn("day", utc_date("collected_at"))
    spans = tables.keep(spans.dropna(subset=FEATURES).select("record_id", "label", *FEATURES, "day", "since", "until"))
    month = F.trunc("day", "month")
    latest = spans.where("until IS NULL")
    rows = []
    for start in sorted(r["month"] for r in latest.select(month.alias("month")).distinct().collect()):  # a row per calendar month
        train = versions.as_of(spans, start).where(F.col("day") < F.lit(start))
        if train.take(1):
            model = fit_binned(spread(train, spark), seed=seed)
            quality = held_out_quality(score_binned(model, latest.where(month == F.lit(start))))
            rows.append({"month": start, "train_rows": train.count()} | quality)
    tables.drop()
    schema = "month date, train_rows long, test_rows long, positives long, test_error double, area_under_roc double"
    return spark.createDataFrame(rows, schema)


def field_importance(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """How much the held-out error of a tree grows when one field's values are shuffled among the records.

    Categories count by how frequent they are among the training rows.  `tests` is the
    number of nodes that look at the field.
    """
    tables = WorkTables(spark, "importance")
    clean = census.clean_census(census.current_records(spark, folder)).dropna(subset=FEATURES)
    data = tables.keep(sampling.random_split(spread(clean, spark), (0.5, 0.5), seed))
    index = encoding.fit_string_index(data.where("side = 'train'"), census.CATEGORY_FIELDS, trim=False)
    names = [*FEATURES, *census.CATEGORY_FIELDS]
    columns = [*FEATURES, *(f"{f}_idx" for f in census.CATEGORY_FIELDS)]
    values = F.array(*[F.col(c).cast("double") for c in columns]).alias("values")
    data = tables.keep(index.transform(data, trim=False).select("record_id", "side", F.col("label").cast("double").alias("label"), values))
    train, test = (data.where(F.col("side") == side) for side in ("train", "test"))
    schema = "feature string, tests int, test_rows long, positives long, test_error double, shuffled_error double"
    if not (train.take(1) and test.take(1)):
        return spark.createDataFrame([], schema)
    points = spread(train, spark).select("label", array_to_vector("values").alias("features"))
    model = binned_tree.train_binned(binned_tree.two_classes(points), seed=seed)
    nodes = binned_tree.node_rows(spark, binned_tree.persist_model(spark, model, "importance_tree"), names)

    others = test.select(F.col("record_id").alias("other"), F.col("values").alias("other_values"))
    rows = test.join(sampling.shuffled_keys(test, "record_id", seed), "record_id").join(others, "other")
    # Field -1 stands for the rows as they are.
    rows = rows.withColumn("field", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))))
    mixed = F.transform("values", lambda v, i: F.when(i == F.col("field"), F.get("other_values", i)).otherwise(v))
    scored = model.transform(rows.select("field", "label", array_to_vector(mixed).alias("features")))
    wrong = F.avg((F.col("label") != F.col("prediction")).cast("int"))
    found = {r["field"]: r for r in scored.groupBy("field").agg(F.count("*").alias("n"), F.sum("label").alias("p"), wrong.alias("e")).collect()}
    tables.drop()
    tests = [node["feature"] for node in nodes]
    result = [(f, tests.count(f), found[i]["n"], int(found[i]["p"]), found[-1]["e"], found[i]["e"]) for i, f in enumerate(names)]
    return spark.createDataFrame(result, schema)
