"""Evaluation jobs over the scored-rows table (one row per run and record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.clean import trim_spaces
from canopy.operators import evaluation
from canopy.sources import census
from canopy.session import read_table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_rows")


def label_prediction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_counts(_scored(spark, folder), ["run_id"])


def test_error(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.test_error(_scored(spark, folder), ["run_id"])


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.misclassified_rows(_scored(spark, folder))


def curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.curve_points(_scored(spark, folder), ["run_id"])


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.area_under_roc(_scored(spark, folder), ["run_id"])


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.area_under_pr(_scored(spark, folder), ["run_id"])


def confusion_by_category(spark: SparkSession, folder: str, field: str = "workclass") -> DataFrame:
    """Error rate per run and category of the scored record (space-trimmed)."""
    cats = census.current_records(spark, folder).select("record_id", trim_spaces(field).alias("category"))
    return evaluation.confusion_by_category(_scored(spark, folder), cats)
