"""A persisted "latest version per key" table that takes batches of changes.

A merge appends the batch's latest versions as a part of its own, so it writes in
proportion to the batch; readers resolve the latest version over the parts.  Once
the changes have outgrown the last full part, all are written into a new full one,
where reading then starts.  The full parts double in size, so each row is rewritten
only a few times.

A part counts once Spark has marked it complete.  Because "latest per key" is a
maximum, merging a batch a second time, or in any order, leaves the same table; an
interrupted merge is simply redone, so a stop loses and duplicates nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from canopy.sources.census import latest_versions


class LatestVersionTable:
    def __init__(self, spark: SparkSession, path: str, key: str, version: str):
        self.spark, self.path, self.key, self.version = spark, path.rstrip("/"), key, version

    def parts(self) -> list[tuple[int, str]]:
        """Number and path of the complete parts that make up the table: the last full one and all since."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files, root = self._files(), path(self.path)
        done = []
        for status in files.listStatus(root) if files.exists(root) else []:
            name = re.fullmatch(r"(full|changes)=(\d+)", status.getPath().getName())
            if name and files.exists(path(status.getPath(), "_SUCCESS")):
                done.append((int(name.group(2)), name.group(1)))
        start = max((number for number, kind in done if kind == "full"), default=0)
        return [(number, f"{self.path}/{kind}={number}") for number, kind in sorted(done) if number >= start]

    def read(self) -> DataFrame:
        """The latest version of every key."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"no complete part under {self.path}")
        rows = self.spark.read.parquet(*(part for _, part in parts))
        return rows if len(parts) == 1 else latest_versions(rows, self.key, self.version)

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of deliveries."""
        parts = self.parts()
        if parts:
            batch = batch.select(*self.spark.read.parquet(parts[0][1]).columns)
        number = parts[-1][0] + 1 if parts else 0
        latest_versions(batch, self.key, self.version).write.mode("overwrite").parquet(f"{self.path}/{'changes' if parts else 'full'}={number}")
        sizes = [self._size(part) for _, part in self.parts()]
        if sum(sizes[1:]) > sizes[0]:
            self.read().write.mode("overwrite").parquet(f"{self.path}/full={number + 1}")

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _size(self, path: str) -> int:
        return self._files().getContentSummary(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)).getLength()
