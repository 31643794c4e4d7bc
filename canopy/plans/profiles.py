"""Profiling jobs over census deliveries and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import encoding, profile
from canopy.sources import census
from canopy.session import read_table


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    names = ["census_records", "census_lines", "scored_rows"]
    return profile.row_count({n: read_table(spark, folder, n) for n in names})


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_distribution(census.current_records(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(census.current_records(spark, folder))


def category_target_rates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_target_rates(census.current_records(spark, folder))


def census_office_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.census_office_summary(census.current_records(spark, folder))


def weekly_class_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.weekly_class_share(census.current_records(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.delivery_audit(census.read_census_records(spark, folder))


def census_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.census_quality_profile(census.current_records(spark, folder))


def table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Logical bytes of the clean current census (without the record key)."""
    clean = census.clean_census(census.current_records(spark, folder), keep=[])
    return profile.table_size(clean)


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_records(census.read_census_records(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str, bins: int = 42) -> DataFrame:
    numeric = census.numeric_census(census.current_records(spark, folder))
    return profile.approx_feature_quantiles(numeric, bins)


def string_index_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    vocab = encoding.vocabulary(census.current_records(spark, folder), census.CATEGORY_FIELDS)
    return vocab.select("field", "value", "rows", "idx")


def category_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator name of every (field, value), flagging collisions."""
    current = census.current_records(spark, folder)
    vocab = encoding.vocabulary(current, census.CATEGORY_FIELDS)
    others = [c for c in current.columns if c not in census.CATEGORY_FIELDS]
    return encoding.category_slugs(vocab, others).select(
        "field", "value", "slug", F.col("collides").cast("boolean")
    )
