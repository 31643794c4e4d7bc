"""Inputs at the edge of what the tables hold; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.operators import profile, sampling
from canopy.sources import census, libsvm


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_index_beyond_int_is_rejected(spark):
    lines = spark.createDataFrame([(1, "1 1:2"), (2, "1 99999999999:2")], "line_id long, line string")
    good, bad = libsvm.read_libsvm_lines(lines)
    assert [r["line_id"] for r in good.collect()] == [1] and [r["line_id"] for r in bad.collect()] == [2]


def test_folds_keep_rows_without_label(spark):
    df = spark.range(50).select(F.col("id").alias("record_id"), F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("label"))
    assert sampling.stratified_kfold(df).count() == 50


def test_weeks_are_utc_in_any_session(new_york):
    monday = dt.datetime(2026, 1, 5, 1, tzinfo=dt.timezone.utc)  # still Sunday in New York
    df = new_york.createDataFrame([(1, monday, ">50K")], "office_id long, collected_at timestamp, label string")
    assert profile.weekly_class_share(df).first()["week"] == dt.date(2026, 1, 5)


def test_csv_files_bind_by_position(spark, tmp_path):
    full = '44, Private,1,"Masters, old",14,D,S,U,W,F,0,0,45,Canada, >50K,extra'
    (tmp_path / "survey.csv").write_text(f"{full}\r\n\n   \nx, ?\n")
    first, short = census.read_census_csv(spark, str(tmp_path)).orderBy(F.desc("age")).collect()
    assert (first["age"], first["education"], first["label"], first["file_name"]) == (44, "Masters, old", " >50K", "survey.csv")
    assert (short["age"], short["workclass"], short["fnlwgt"]) == (None, " ?", None)


def test_csv_files_keep_their_names_and_lines(spark, tmp_path):
    for name in ("a+b.csv", "a=b c.csv", "50%25.csv"):
        (tmp_path / name).write_text('39, x,"1,2"\r\n\n   \n\t\n')
    found = sorted((r["file_name"], r["age"], r["workclass"], r["fnlwgt"]) for r in census.read_census_csv(spark, str(tmp_path)).collect() if r["age"])
    assert found == [(name, 39, " x", "1,2") for name in ("50%25.csv", "a+b.csv", "a=b c.csv")]
    assert census.read_census_csv(spark, str(tmp_path)).count() == 6  # a tab is data
