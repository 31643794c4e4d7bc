"""Result-file parsing and reports, and the latest-version table's merge laws."""

import datetime as dt
import uuid

import pytest
from canopy.plans.upsert import LatestVersionTable
from canopy.session import checkpoint_root

# Invented result files for the tests: a volume sweep, a cloud core sweep, a comparison and an unknown layout.
VOLUME = "Garantie-du-passage-a-l-echelle_LOCAL_4_CORES.csv"
CORES = "Necessite-de-la-distribution-de-l-apprentissage_CLOUD_1000x.csv"
COMPARE = "Decisiontree_compare_CLOUD_32_CORES.csv"
LINES = [
    (VOLUME, 1, ",train_time,predict_time,time,dataset_rows,dataset_size_num,dataset_size,number_of_cores"),
    (VOLUME, 2, "0,09.5,0,9.5,100,1,1000,4"),
    (VOLUME, 3, "1,19.0,0,19.0,1000,10,10000,4"),
    (VOLUME, 4, ""),
    (CORES, 1, ",time,dataset_rows,dataset_size_num,dataset_size,number_of_cores"),
    (CORES, 2, "0,100.0,5000,1000,200000000,4"),
    (CORES, 3, "1,50.0,5000,1000,200000000,8"),
    (COMPARE, 1, ",dataset_size_num,dataset_size,pyspark_time,pyspark_train_time,pyspark_predict_time,"
                 "sklearn_time,sklearn_train_time,sklearn_predict_time"),
    (COMPARE, 2, "0,1,0,3.0,3.0,0.0,1.0,0.0,0.0"),
    (COMPARE, 3, "1,2,200000000,4.0,4.0,0.0,5.0,4.0,1.0"),
    ("Garantie-du-passage-a-l-echelle_X.csv", 1, "a,b"),
    ("Garantie-du-passage-a-l-echelle_X.csv", 2, "1,2"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_latest_version_merge_laws(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, t0, "a"), (1, t0 + dt.timedelta(days=1), "b"), (2, t0, "c"), (2, t0, "c"), (3, t0, "d")]
    df = spark.createDataFrame(rows, "record_id long, ingested_at timestamp, v string")
    first, second = df.where("v in ('b', 'c')"), df.where("v in ('a', 'd')")
    expected = {(1, "b"), (2, "c"), (3, "d")}
    for order in ([first, second], [second, first], [first, second, first]):
        table = LatestVersionTable(spark, f"{checkpoint_root(spark)}/t-{uuid.uuid4().hex}", "record_id", "ingested_at")
        for batch in order:
            table.merge(batch)
        assert {(r["record_id"], r["v"]) for r in table.read().collect()} == expected


def test_a_merge_writes_its_own_rows_and_parts_are_joined_now_and_then(spark):
    t0 = dt.datetime(2026, 1, 1)
    table = LatestVersionTable(spark, f"{checkpoint_root(spark)}/t-{uuid.uuid4().hex}", "record_id", "ingested_at")
    batch = lambda keys, day: spark.createDataFrame(
        [(k, t0 + dt.timedelta(days=day), f"{k}-{day}-{uuid.uuid4()}") for k in keys], "record_id long, ingested_at timestamp, v string"
    )
    table.merge(batch(range(20_000), 0))
    expected, lengths = {k: 0 for k in range(20_000)}, []
    for day in range(1, 9):
        keys = range(day * 1000, day * 1000 + 4000)
        before = len(table.parts())
        table.merge(batch(keys, day))
        expected |= {k: day for k in keys}
        lengths.append(len(table.parts()))
        if lengths[-1] > before:
            assert spark.read.parquet(table.parts()[-1][1]).count() == len(keys)
        assert {r["record_id"]: int(r["v"].split("-")[1]) for r in table.read().collect()} == expected
    assert lengths.count(1) == 1 and max(lengths) > 4
