"""Jobs that run before training or scoring: fill gaps, and check new files for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.clean import is_blank
from canopy.operators import distributions, raking
from canopy.session import WorkTables, read_table
from canopy.sources import census

UNKNOWN = "?"  # the survey's mark for an unknown category


def complete_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean current records without gaps, so that none is lost to training.

    A missing number becomes the field's median over all current records, a missing
    or empty category the survey's mark for unknown.  `filled` counts the fields
    filled this way.  Values that are present stay, however unlikely.
    """
    clean = WorkTables(spark, "clean-census").keep(census.clean_census(census.current_records(spark, folder)))
    medians = distributions.medians(clean, census.NUMERIC_FEATURES)
    fills = {f: F.lit(m).cast("int") for f, m in medians.items() if m is not None}
    gaps = {f: F.col(f).isNull() for f in fills} | {f: is_blank(f) for f in census.CATEGORY_FIELDS}
    fills |= {f: F.lit(UNKNOWN) for f in census.CATEGORY_FIELDS}
    filled = sum((gap.cast("int") for gap in gaps.values()), F.lit(0))
    fields = [F.when(gaps[f], fills[f]).otherwise(F.col(f)).alias(f) if f in gaps else F.col(f) for f in census.CENSUS_FIELDS[:-1]]
    return clean.select("record_id", "label", *fields, filled.alias("filled"))


def new_data_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each field of newly received survey files is from the current records.

    Read it before scoring: a model learned from the current records says little about
    files whose fields are distributed differently.
    """
    current = census.clean_census(census.current_records(spark, folder))
    new = census.clean_census_lines(read_table(spark, folder, "census_lines"))
    found = distributions.distances(current, new, census.NUMERIC_FEATURES, census.CATEGORY_FIELDS)
    names = {"left_values": "current_values", "left_missing": "current_missing", "right_values": "new_values", "right_missing": "new_missing"}
    return found.withColumnsRenamed(names)


# The survey's controls: its weights add up to the population in the cells of each.
WEIGHT_CONTROLS = [["native_country", "sex", "age_group"], ["race", "sex", "age_group"]]


def weight_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Weight newly received survey files to the population of the current records, so that totals compare.

    People above 16 with a survey weight (fnlwgt) above 1 take part, as in the survey itself.
    """
    def weighted(clean: DataFrame) -> DataFrame:
        known = {f: F.when(is_blank(f), UNKNOWN).otherwise(F.col(f)) for f in ("native_country", "race", "sex")}
        rows = clean.where("age > 16 AND fnlwgt > 1").withColumns(known)
        return rows.withColumns({"age_group": F.floor(F.col("age") / 10), "weight": F.col("fnlwgt").cast("double")})

    new = weighted(census.clean_census_lines(read_table(spark, folder, "census_lines")))
    new = new.select("file_name", "line_no", "weight", *dict.fromkeys(sum(WEIGHT_CONTROLS, [])))
    new = WorkTables(spark, "new-files").keep(new)  # for both fitting and weighting
    current = weighted(census.clean_census(census.current_records(spark, folder)))
    return raking.rake(new, current, WEIGHT_CONTROLS).select("file_name", "line_no", "weight")
