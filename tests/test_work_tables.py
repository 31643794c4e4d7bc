"""What a stored intermediate table leaves on disk."""

import time
from pathlib import Path

from canopy.session import WorkTables


def shuffled_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for disk in disks for file in Path(disk).glob("*/shuffle_*.data")}


def test_nothing_shuffled_for_a_table_is_left(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffled_files(spark), spark.conf.get(setting)
    tables = WorkTables(spark, "made-up")
    kept = tables.keep(spark.range(1000).repartition(3, "id"))
    for _ in range(100):  # files are deleted in the background
        if not shuffled_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffled_files(spark) - before
    assert kept.count() == 1000
    assert spark.conf.get(setting) == value
    tables.drop()
