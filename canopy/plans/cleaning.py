"""Census loading and cleaning jobs.

Each job takes the folder holding the input tables (and, where it writes, an
output path) and returns a DataFrame.  Outputs are written with overwrite
semantics into a path of their own, so a failed run can be rerun without
duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.clean import lenient_int, trim_spaces
from canopy.operators import profile
from canopy.sources import census
from canopy.session import new_work_path, read_table

# Positions (0-based) of the six numeric fields in a census line.
NUMERIC_POSITIONS = [census.CENSUS_FIELDS.index(f) for f in census.NUMERIC_FEATURES]
# Label values a valid census line may carry (after trimming spaces).
VALID_LABELS = [">50K", "<=50K"]


def read_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Bind headerless census lines to the raw 15-field schema by position."""
    return census.bind_census_lines(read_table(spark, folder, "census_lines"))


def census_ingest_clean(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse census CSV lines by position, clean every field, write the clean table.

    The table is written with overwrite semantics, so rerunning a failed load
    replaces rather than duplicates rows.
    """
    clean = census.clean_census_lines(read_table(spark, folder, "census_lines"))
    output = output or new_work_path(spark, "census_clean")
    clean.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def validate_census_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """First broken rule of every census line that breaks the 15-field layout.

    Rejected lines, with their text, are written to a quarantine table.
    """
    lines = read_table(spark, folder, "census_lines")
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(text, ",", -1)
    n = F.size(parts)
    bad_number = None
    for pos in NUMERIC_POSITIONS:
        v = trim_spaces(F.get(parts, pos))
        bad = ~((v == "?") | lenient_int(v).isNotNull())
        bad_number = bad if bad_number is None else (bad_number | bad)
    label = trim_spaces(F.get(parts, 14))
    reason = (
        F.when(F.trim(text) == "", "blank")
        .when(n < 15, "short")
        .when(n > 15, "long")
        .when(bad_number, "bad_number")
        .when(~label.isin(VALID_LABELS), "bad_label")
    )
    checked = lines.select("file_name", "line_no", "line", reason.alias("reason"), n.cast("int").alias("fields"))
    rejected = checked.where(F.col("reason").isNotNull())
    quarantine = quarantine or new_work_path(spark, "census_quarantine")
    rejected.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("file_name", "line_no", "reason", "fields")


# The loader's cleaning statement; `{records}` is bound to a DataFrame, so the
# name cannot clash with other views of the session.
CLEAN_SQL = r"""
SELECT
  record_id,
  CASE WHEN trim(label) = '>50K' THEN 1 ELSE 0 END AS label,
  age,
  trim(workclass) AS workclass,
  {fnlwgt} AS fnlwgt,
  trim(education) AS education,
  {education_num} AS education_num,
  trim(marital_status) AS marital_status,
  trim(occupation) AS occupation,
  trim(relationship) AS relationship,
  trim(race) AS race,
  trim(sex) AS sex,
  {capital_gain} AS capital_gain,
  {capital_loss} AS capital_loss,
  {hours_per_week} AS hours_per_week,
  trim(native_country) AS native_country
FROM {{records}}
"""


def _sql_lenient_int(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {t} RLIKE '^[+-]?[0-9]+([.][0-9]*)?\\\\z' "
        f"THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INT) "
        f"WHEN {t} RLIKE '^[+-]?[.][0-9]+\\\\z' THEN 0 END"
    )


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Clean current records with one SQL statement over a session-unique view."""
    current = census.current_records(spark, folder)
    text = CLEAN_SQL.format(**{f: _sql_lenient_int(f) for f in census.NUMERIC_TEXT_FIELDS})
    return spark.sql(text, records=current)


def census_latest_versions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge deliveries, one month of arrivals per batch, into a current table."""
    from canopy.plans.upsert import LatestVersionTable

    records = census.read_census_records(spark, folder)
    month = F.date_trunc("month", F.col("ingested_at"))
    months = [r[0] for r in records.select(month.alias("m")).distinct().orderBy("m").collect()]
    store = LatestVersionTable(spark, table or new_work_path(spark, "census_current"), key="record_id",
                               version="ingested_at")
    for m in months:
        store.merge(records.where(month == F.lit(m)))
    return store.read()


# Simple per-record projections of current records.


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    return profile.binarize_label(census.read_census_records(spark, folder))


def cast_ints(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cast_ints(census.current_records(spark, folder))


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    return profile.trim_strings(census.current_records(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return profile.select_features(census.current_records(spark, folder))


DEFAULT_DROPPED = ["label", "office_id", "collected_at", "ingested_at"]


def drop_columns(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    return profile.drop_columns(census.read_census_records(spark, folder), DEFAULT_DROPPED if names is None else names)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return profile.preview_rows(census.read_census_records(spark, folder), n)
