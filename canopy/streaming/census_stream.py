"""Structured Streaming jobs over the census delivery stream.

Sources are file streams (any folder Spark can list, with files arriving over
time).  Sinks are idempotent, so a micro-batch replayed after a failure (same
batch id, same rows) neither loses nor repeats rows:

* clean and scored rows are appended after an anti-join against the rows
  already stored for the same ingest days (exact repeats share ingested_at,
  so they always fall on the same day partition; the check reads only those
  partitions);
* the current table is a `LatestVersionTable`, whose merge is a maximum;
* daily counts use Spark's own watermark, state store and exactly-once file
  sink in append mode, so each day is emitted once, after its allowance.

Progress lives in the query's checkpoint folder; a restart resumes there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.functions.clean import utc_date
from canopy.operators import exact_tree
from canopy.plans.upsert import LatestVersionTable
from canopy.session import task_slots
from canopy.sources import census

KEYS = ["record_id", "ingested_at"]


def delivery_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Census deliveries read as a file stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def append_new(batch: DataFrame, table: str, keys: list[str] = KEYS, day_col: str = "ingest_day") -> None:
    """Append rows whose keys the table lacks, looking only into the batch's own days.

    Days that the table lacks need no comparison, so a batch costs the same however
    many days are stored.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        folders = [f"{table}/{day_col}={r[0]}" for r in batch.select(day_col).distinct().collect()]
        if not folders:
            return
        new, known = batch, [folder for folder in folders if _exists(spark, folder)]
        if known:
            stored = spark.read.schema(batch.drop(day_col).schema).parquet(*known).select(*keys)
            new = batch.join(stored, on=keys, how="left_anti")
        new.write.mode("append").partitionBy(day_col).parquet(table)
    finally:
        batch.unpersist()


def _deliveries(batch: DataFrame) -> DataFrame:
    """Each delivery of a batch once, in as many parts as the cluster runs tasks at once.

    Every part writes a file for each of its days, so more parts would only make more
    tasks and files.
    """
    parts = task_slots(batch.sparkSession)
    return batch.where(F.col("record_id").isNotNull()).repartition(parts, *KEYS).dropDuplicates(KEYS)


def _clean_batch(batch: DataFrame) -> DataFrame:
    deduped = _deliveries(batch)
    clean = census.clean_census(deduped, keep=["record_id", "ingested_at", "office_id", "collected_at"])
    return clean.withColumn("ingest_day", utc_date("ingested_at"))


def start_clean(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned, de-duplicated deliveries to `table` (partitioned by ingest day)."""
    return (stream.writeStream.foreachBatch(lambda df, _id: append_new(_clean_batch(df), table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_upsert(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch into a latest-version-per-record table."""
    def merge(df: DataFrame, _id: int) -> None:
        LatestVersionTable(df.sparkSession, table, "record_id", "ingested_at").merge(
            df.where(F.col("record_id").isNotNull())
        )

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def daily_class_counts(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Deliveries and positives per office and UTC collection day, late rows dropped.

    Rows without a record_id are end-of-input heartbeats: they advance event
    time (and so close the last days) but are not counted.
    """
    watermarked = stream.withWatermark("collected_at", lateness)
    deduped = watermarked.dropDuplicates(["record_id", "ingested_at", "collected_at"])
    counted = deduped.where(F.col("record_id").isNotNull())
    return counted.groupBy("office_id", F.window("collected_at", "1 day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(census.binary_label("label", census.POSITIVE_CLASS)).cast("bigint").alias("positives"),
    ).select("office_id", utc_date("window.start").alias("day"), "deliveries", "positives")


def start_daily_counts(stream: DataFrame, table: str, checkpoint: str, lateness: str = "7 days") -> StreamingQuery:
    """Append closed days to `table`.

    Every batch stores the state of every shuffle partition, whether it changed or not,
    so a new query has no more partitions than the cluster runs tasks at once.  The
    number stays with the checkpoint.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(name)
    conf.set(name, min(int(partitions), task_slots(stream.sparkSession)))
    try:
        return (daily_class_counts(stream, lateness).writeStream.outputMode("append").format("parquet")
                .option("path", table).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    finally:
        conf.set(name, partitions)  # the started query has a copy of its own


def start_scoring(stream: DataFrame, nodes_path: str, table: str, checkpoint: str) -> StreamingQuery:
    """Score each delivery with a persisted exact tree, loaded once, and append predictions."""
    spark = stream.sparkSession
    nodes = spark.read.parquet(nodes_path)
    rows = spark.createDataFrame(nodes.collect(), nodes.schema)

    def score(df: DataFrame, _id: int) -> None:
        numeric = census.numeric_census(_deliveries(df), keep=KEYS).dropna(subset=census.NUMERIC_FEATURES)
        scored = exact_tree.score_with_tree(numeric, rows, census.NUMERIC_FEATURES).select(
            *KEYS, "prediction", "probability", utc_date("ingested_at").alias("ingest_day")
        )
        append_new(scored, table)

    return (stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
