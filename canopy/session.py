"""Session-level helpers: the shared work folder and the number of task slots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write intermediate tables, models and stream checkpoints under it, so
    they survive the loss of an executor.  The folder must be set by whoever
    starts the session; the library never picks a machine-local one itself.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/canopy/{name}-{uuid.uuid4().hex[:12]}"


def task_slots(spark: SparkSession) -> int:
    """Number of tasks the cluster runs at once (cores of the run)."""
    return int(spark.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class WorkTables:
    """Intermediate Parquet tables of one job, in a fresh folder under the checkpoint root.

    A written table survives the loss of an executor and cuts lineage.  Unlike a
    `Dataset.checkpoint`, it carries no constraints of the plan that made it, so
    iterated plans do not pile up inferred predicates from step to step.  `drop`
    deletes the folder, and with it only what this object wrote; call it once
    nothing that is still to be computed reads the tables.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = new_work_path(spark, name)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and return it as read from storage.

        What was shuffled for it is deleted right away, as nothing reads it again.
        Tables are large and short-lived, so they are stored with a codec that saves space.
        """
        self._count += 1
        path = f"{self._root}/{self._count}"
        conf, name = self._spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = conf.get(name, "false")
        conf.set(name, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            conf.set(name, before)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete every table that this object wrote."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._root)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
