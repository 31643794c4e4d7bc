"""Census survey sources: raw deliveries, current versions and raw CSV lines.

The raw export has 15 answer fields.  `age` is an int; all others are text,
numbers included, each carrying the export's leading space.  The cleaning rules
(label rule, lenient integers, space trimming) live in `canopy.functions.clean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from canopy.functions.clean import binary_label, lenient_int, strict_int, trim_spaces, unquote
from canopy.session import read_table

# The 15 answer fields of the survey export, in file order.
CENSUS_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "label",
]
# Numeric features used for training, in declared order.
NUMERIC_FEATURES = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
# Numeric fields delivered as text.
NUMERIC_TEXT_FIELDS = ["fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
# Category fields, in declared order.
CATEGORY_FIELDS = [
    "workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
    "native_country",
]
POSITIVE_CLASS = ">50K"

# Raw schema of a headerless census CSV: age as int, every other field as text.
RAW_CSV_SCHEMA = StructType(
    [StructField("age", IntegerType(), True)]
    + [StructField(f, StringType(), True) for f in CENSUS_FIELDS[1:]]
)


def read_census_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census_records")


def latest_versions(records: DataFrame, key: str = "record_id", version: str = "ingested_at") -> DataFrame:
    """One row per key: the delivery with the greatest version timestamp.

    Rows sharing (key, version) are identical copies, so no tie-break is needed.
    `row_number() == 1` over a window lets Spark insert a partial
    WindowGroupLimit before the shuffle: each map task keeps only its newest
    row per key, so exact repeats and a hot key are reduced map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        records.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current census table: latest delivery per record_id, raw values."""
    return latest_versions(read_census_records(spark, folder))


def clean_columns(prefix_cols: list[str] | None = None) -> list:
    """Cleaning projection: label first, then the answer fields in file order."""
    cols = [F.col(c) for c in (prefix_cols or [])]
    cols.append(binary_label("label", POSITIVE_CLASS).alias("label"))
    for f in CENSUS_FIELDS[:-1]:
        if f == "age":
            cols.append(F.col("age").cast("int").alias("age"))
        elif f in NUMERIC_TEXT_FIELDS:
            cols.append(lenient_int(f).alias(f))
        else:
            cols.append(trim_spaces(f).alias(f))
    return cols


def clean_census(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean raw answers: 0/1 label, lenient ints, space-trimmed categories."""
    return df.select(*clean_columns(keep if keep is not None else ["record_id"]))


def numeric_census(df: DataFrame, keep: list[str] | None = None, drop_nulls: bool = False) -> DataFrame:
    """Label and the six numeric features as int, from raw deliveries."""
    cols = [F.col(c) for c in (keep if keep is not None else ["record_id"])]
    cols.append(binary_label("label", POSITIVE_CLASS).alias("label"))
    cols.append(F.col("age").cast("int").alias("age"))
    cols += [lenient_int(f).alias(f) for f in NUMERIC_TEXT_FIELDS]
    out = df.select(*cols)
    if drop_nulls:
        out = out.dropna(subset=NUMERIC_FEATURES)
    return out


def clean_numeric_current(spark: SparkSession, folder: str, drop_nulls: bool = True) -> DataFrame:
    """Training base: current records, label and six int features, NULL rows left out."""
    return numeric_census(current_records(spark, folder), drop_nulls=drop_nulls)


# ---------------------------------------------------------------------------
# Headerless CSV lines


def _line_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip one trailing CR, drop empty lines, split on every comma."""
    line = F.col(line_col)
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return (
        lines.withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("_parts", F.split("_text", ",", -1))
    )


def bind_census_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bind CSV lines to the raw 15-field schema by position, without cleaning.

    Short lines are padded with NULL, extra fields dropped; text is kept exactly
    (leading spaces, quotes).  age is read only when it is plain digits.
    """
    keys = keys if keys is not None else ["file_name", "line_no"]
    parts = _line_fields(lines)
    cols = [F.col(k) for k in keys]
    for i, f in enumerate(CENSUS_FIELDS):
        piece = F.get(F.col("_parts"), i)
        cols.append(strict_int(piece).alias(f) if f == "age" else piece.alias(f))
    return parts.select(*cols)


def clean_census_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Parse and clean CSV lines: label first, lenient ints, trimmed categories.

    A field wrapped in double quotes (after trimming) loses the quotes; lines of
    spaces only are dropped.
    """
    keys = keys if keys is not None else ["file_name", "line_no"]
    parts = _line_fields(lines).where(F.trim("_text") != "")
    # As the output of a generator, a line is split once, however often later expressions use its fields.
    rows = parts.select(*keys, F.explode(F.array(F.transform("_parts", unquote))).alias("_fields"))
    rows = rows.select(*keys, *[F.get("_fields", F.lit(i)).alias(f) for i, f in enumerate(CENSUS_FIELDS)])
    cols = [F.col(k) for k in keys]
    cols.append(binary_label("label", POSITIVE_CLASS).alias("label"))
    for f in CENSUS_FIELDS[:-1]:
        cols.append((lenient_int(f) if f == "age" or f in NUMERIC_TEXT_FIELDS else trim_spaces(f)).alias(f))
    return rows.select(*cols)


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headerless census CSV files with the fixed raw schema by position.

    Numbers stay text (age excepted), so the lenient rules can be applied
    afterwards.  Short rows are padded with NULL and fields beyond the last
    dropped; an age that is no int is NULL.  Lines that are empty or hold only
    spaces give no row.  `file_name` is the name of the file, without folders.
    """
    schema = ", ".join(f"{f} string" for f in CENSUS_FIELDS)
    lines = spark.read.text(path).where(F.trim("value") != "")
    fields = F.from_csv("value", schema, {"mode": "PERMISSIVE", "quote": '"', "escape": '"'})
    # File names come encoded as in a URL, but with plus signs as they are.
    name = F.url_decode(F.replace(F.element_at(F.split(F.input_file_name(), "/"), -1), F.lit("+"), F.lit("%2B")))
    files = lines.select(name.alias("file_name"), fields.alias("fields")).select("file_name", "fields.*")
    age = F.when(F.col("age").rlike(r"^[+-]?[0-9]+\z"), F.col("age").try_cast("int"))
    return files.select("file_name", age.alias("age"), *CENSUS_FIELDS[1:])
