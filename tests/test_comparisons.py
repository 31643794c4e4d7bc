"""Versions at a day against a plain loop, and the laws of the jobs that compare trained trees."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from canopy.operators import sampling, versions
from canopy.plans import comparisons
from canopy.session import read_table
from canopy.sources import census

DAY = dt.timedelta(days=1)


def at(day, hour=0):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + day * DAY + dt.timedelta(hours=hour)


def latest_before(rows, day):
    """Latest version of each record that arrived before the start of a day."""
    best = {}
    for key, version in rows:
        if version.date() < day and (key not in best or version > best[key]):
            best[key] = version
    return best


def test_versions_as_of_a_day_match_a_plain_loop(spark):
    rows = [(key, at(key * 3 % 7 + 5 * i, i * 7 % 24)) for key in range(40) for i in range(key % 4 + 1)]
    rows += rows[:20] + [(99, at(4)), (99, at(4, 23)), (99, at(5))]  # copies, and several versions on one day
    spans = versions.version_spans(spark.createDataFrame(rows, "key long, version timestamp"), "key", "version").cache()
    for day in (dt.date(2026, 1, 1) + i * DAY for i in range(25)):
        found = [(r["key"], r["stamp"]) for r in versions.as_of(spans, day).select("key", F.unix_seconds("version").alias("stamp")).collect()]
        assert len(found) == len(dict(found))
        assert dict(found) == {key: int(version.timestamp()) for key, version in latest_before(rows, day).items()}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_backtest_counts_match_a_plain_loop(spark, folder):
    stamp = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c)
    clean = census.numeric_census(read_table(spark, folder, "census_records"), keep=["record_id", "collected_at", "ingested_at"])
    deliveries = defaultdict(dict)
    for key, collected, ingested, *values in clean.withColumns({c: stamp(c) for c in ("collected_at", "ingested_at")}).collect():
        deliveries[key][ingested] = (collected, values)
    complete = lambda values: None not in values[1:]
    latest = [versions_[max(versions_)] for versions_ in deliveries.values()]
    expected = {}
    for month in sorted({collected[:7] for collected, _ in latest}):
        start = f"{month}-01"
        arrived = [{i: v for i, v in own.items() if i < start} for own in deliveries.values()]
        train = sum(own[max(own)][0] < start and complete(own[max(own)][1]) for own in arrived if own)
        test = [values for collected, values in latest if collected[:7] == month and complete(values)]
        if train and test:
            expected[start] = (train, len(test), sum(values[0] for values in test))
    found = comparisons.monthly_backtest(spark, folder).collect()
    assert {str(r["month"]): (r["train_rows"], r["test_rows"], r["positives"]) for r in found} == expected
    for r in found:
        assert r["train_rows"] < 2000 or r["test_rows"] < 2000 or r["test_error"] < r["positives"] / r["test_rows"]


def test_models_share_one_split(spark, folder):
    found = {r["model"]: r for r in comparisons.ensemble_comparison(spark, folder).collect()}
    assert set(found) == {"tree", "forest", "boosted"}
    assert len({(r["test_rows"], r["positives"]) for r in found.values()}) == 1
    for r in found.values():
        assert r["train_time"] > 0 and r["test_error"] < r["positives"] / r["test_rows"] and r["area_under_roc"] >= 0.7
    assert found["boosted"]["area_under_roc"] > found["tree"]["area_under_roc"]


def test_learning_curve_grows_by_nested_shares(spark, folder):
    found = comparisons.learning_curve(spark, folder).orderBy("percentage").collect()
    used = census.clean_numeric_current(spark, folder).count()
    assert [r["percentage"] for r in found] == [1, 3, 10, 30, 100]
    assert len({(r["test_rows"], r["positives"]) for r in found}) == 1
    assert found[-1]["train_rows"] + found[-1]["test_rows"] == used
    for r in found:
        assert abs(r["train_rows"] - used / 2 * r["percentage"] / 100) <= 0.03 * used
    assert found[-1]["test_error"] < found[-1]["positives"] / found[-1]["test_rows"]
    assert found[0]["test_error"] - found[0]["train_error"] > found[-1]["test_error"] - found[-1]["train_error"]


def test_shuffling_pairs_every_key_once(spark):
    pairs = sampling.shuffled_keys(spark.range(500).repartition(4), "id").collect()
    assert sorted(r["id"] for r in pairs) == sorted(r["other"] for r in pairs) == list(range(500))
    assert sum(r["id"] == r["other"] for r in pairs) < 10


def test_only_tested_fields_matter(spark, folder):
    found = comparisons.field_importance(spark, folder).collect()
    assert [r["feature"] for r in found] == [*census.NUMERIC_FEATURES, *census.CATEGORY_FIELDS]
    assert len({(r["test_rows"], r["positives"], r["test_error"]) for r in found}) == 1
    assert 0 < sum(r["tests"] for r in found) <= 31
    assert all(r["shuffled_error"] == r["test_error"] for r in found if not r["tests"])
    assert found[0]["test_error"] < found[0]["positives"] / found[0]["test_rows"]
    assert max(r["shuffled_error"] for r in found) > found[0]["test_error"] + 0.01


def write_census(spark, path, labels):
    """A made-up census with one clean record per label, collected over two months."""
    rows = [(i, 1, at(i % 50), at(i % 50, 1), 20 + i % 40, label) for i, label in enumerate(labels)]
    table = spark.createDataFrame(rows, "record_id long, office_id long, collected_at timestamp, ingested_at timestamp, age int, label string")
    answers = {f: F.lit(" 7") for f in census.CENSUS_FIELDS if f not in ("age", "label")}
    table.withColumns(answers).write.parquet(f"{path}/census_records.parquet")
    return str(path)


def test_records_of_one_class_and_no_records(spark, tmp_path):
    one_class = write_census(spark, tmp_path / "one", [" <=50K"] * 100)
    (row,) = comparisons.monthly_backtest(spark, one_class).collect()
    assert (row["positives"], row["test_error"], row["area_under_roc"]) == (0, 0.0, None)
    assert all(r["test_error"] == 0 for r in comparisons.learning_curve(spark, one_class).collect())
    none = write_census(spark, tmp_path / "none", [])
    for job in (comparisons.monthly_backtest, comparisons.learning_curve, comparisons.ensemble_comparison):
        assert job(spark, none).collect() == []
