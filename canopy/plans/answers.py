"""Jobs on the category answers of the current census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.clean import is_blank
from canopy.operators import categories
from canopy.plans.preparation import UNKNOWN
from canopy.sources import census


def known_answers(spark: SparkSession, folder: str) -> DataFrame:
    """label and the eight category fields of current records; missing answers count as unknown."""
    clean = census.clean_census(census.current_records(spark, folder))
    return clean.select("label", *[F.when(is_blank(f), UNKNOWN).otherwise(F.col(f)).alias(f) for f in census.CATEGORY_FIELDS])


def answer_patterns(spark: SparkSession, folder: str, percent: int = 1) -> DataFrame:
    """Every combination of answers that at least 1% of the records share, with its high-income share."""
    return categories.frequent_combinations(known_answers(spark, folder), census.CATEGORY_FIELDS, percent)


def id3_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A tree on the category answers as they are, with one branch per answer."""
    return categories.grow_by_value(known_answers(spark, folder), census.CATEGORY_FIELDS)
