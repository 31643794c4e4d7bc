"""What a batch of deliveries costs: it looks at its own days only, and keeps few parts of state."""

import datetime as dt
from pathlib import Path

from canopy.session import task_slots
from canopy.sources import census
from canopy.streaming import census_stream

SCHEMA = "record_id long, ingested_at timestamp, office_id long, collected_at timestamp, label string"


def at(day):
    return dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)


def test_a_batch_looks_into_its_own_days_only(spark, tmp_path):
    table = f"{tmp_path}/table"
    rows = lambda *found: spark.createDataFrame([(key, at(day), at(day).date()) for key, day in found], "record_id long, ingested_at timestamp, ingest_day date")
    census_stream.append_new(rows((1, 1), (2, 1), (3, 2)), table)
    other = Path(table, "ingest_day=2026-01-09", "office=1")  # a day that cannot be read together with the others
    other.mkdir(parents=True)
    (other / "part-0.parquet").write_text("not a table")
    census_stream.append_new(rows((2, 1), (4, 1), (3, 2), (5, 3)), table)
    days = {day: spark.read.parquet(f"{table}/ingest_day=2026-01-0{day}") for day in (1, 2, 3)}
    assert {day: sorted(r["record_id"] for r in found.collect()) for day, found in days.items()} == {1: [1, 2, 4], 2: [3], 3: [5]}


def test_daily_counts_keep_no_more_parts_than_tasks_run(spark, tmp_path):
    rows = [(1, at(1), 7, at(1), " >50K"), (2, at(1), 7, at(1), "<=50K"), (None, at(3), None, at(30), None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in")  # one file, as files written at once have no order
    before = spark.conf.get("spark.sql.shuffle.partitions")
    many = task_slots(spark) + 5
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        stream = census_stream.delivery_stream(spark, f"{tmp_path}/in", SCHEMA)
        census_stream.start_daily_counts(stream, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(many)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(7, dt.date(2026, 1, 1), 2, 1)]
    parts = [p for p in Path(tmp_path, "progress", "state", "0").iterdir() if p.name.isdigit()]
    assert len(parts) == task_slots(spark)


def test_a_batch_is_written_in_no_more_parts_than_tasks_run(spark, tmp_path):
    rows = [(key, at(1), 7, at(1), " >50K") for key in range(500)]
    answers = ["age int", *(f"{name} string" for name in census.CENSUS_FIELDS[1:-1])]
    filled = ", ".join([SCHEMA, *answers])
    spark.createDataFrame([(*row, 30, *["1"] * (len(answers) - 1)) for row in rows], filled).write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * task_slots(spark))
    try:
        stream = census_stream.delivery_stream(spark, f"{tmp_path}/in", filled, files_per_batch=100)
        census_stream.start_clean(stream, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 500
    assert len(list(Path(tmp_path, "out").glob("ingest_day=*/*.parquet"))) <= task_slots(spark)
