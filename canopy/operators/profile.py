"""Profiles and summaries of census tables.

Every summary is a single aggregation plan: Spark computes partial aggregates
inside each map task and shuffles only those, so a hot office or value costs a
few rows per task rather than a third of the table.  Field-by-field profiles
unpivot the fields first, which turns many separate scans into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.clean import binary_label, lenient_int, trim_spaces, utc_date
from canopy.sources.census import (
    CATEGORY_FIELDS,
    NUMERIC_FEATURES,
    NUMERIC_TEXT_FIELDS,
    POSITIVE_CLASS,
    clean_census,
)


def _unpivot(df: DataFrame, ids: list[str], fields: list[str], name: str, value: str) -> DataFrame:
    """Long form (ids..., name, value) of `fields`, which must share one type."""
    return df.unpivot(ids, fields, name, value)


# ---------------------------------------------------------------------------
# Row-level projections


def binarize_label(records: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """(record_id, ingested_at, raw_label, label) per distinct delivery."""
    return records.dropDuplicates(["record_id", "ingested_at"]).select(
        "record_id", "ingested_at", F.col("label").alias("raw_label"),
        binary_label("label", positive).alias("label"),
    )


def cast_ints(current: DataFrame) -> DataFrame:
    """Numeric text fields as lenient ints; age unchanged."""
    return current.select(
        "record_id", "age", *[lenient_int(f).alias(f) for f in NUMERIC_TEXT_FIELDS]
    )


def trim_strings(current: DataFrame) -> DataFrame:
    """The eight category fields with surrounding U+0020 spaces removed."""
    return current.select("record_id", *[trim_spaces(f).alias(f) for f in CATEGORY_FIELDS])


def select_features(current: DataFrame) -> DataFrame:
    """Label followed by the six numeric features as int, NULLs kept."""
    clean = clean_census(current)
    return clean.select("record_id", "label", *NUMERIC_FEATURES)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns by name, case-insensitively; unknown names are ignored."""
    lowered = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered])


def preview_rows(df: DataFrame, n: int = 20, order: tuple[str, ...] = ("record_id", "ingested_at")) -> DataFrame:
    """First n rows in a repeatable order (a top-n sort, not a full sort)."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------------------
# Counts and distributions


def row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows (NULLs equal) of each named table."""
    parts = []
    for name, df in tables.items():
        # One grouping by 128 bits for each row gives both counts in a single shuffle, of narrow rows.
        values = [F.col(f"`{c}`") for c in df.columns]
        values += [value.isNull() for value in values]  # the hash itself passes over NULLs
        per_row = df.groupBy(*[F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (1, 2)]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def class_distribution(current: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Current records per raw label value, with the 0/1 value it maps to."""
    return current.groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_label", binary_label("raw_label", positive).alias("label"), "rows"
    )


def distinct_values(current: DataFrame) -> DataFrame:
    """Distinct trimmed value of every category field, with record counts, in one pass."""
    trimmed = current.select(*[trim_spaces(f).alias(f) for f in CATEGORY_FIELDS])
    long = _unpivot(trimmed, [], CATEGORY_FIELDS, "column_name", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def category_target_rates(current: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Positive share for every (field, value), NULL being a value of its own."""
    clean = current.select(
        binary_label("label", positive).alias("label"),
        *[trim_spaces(f).alias(f) for f in CATEGORY_FIELDS],
    )
    long = _unpivot(clean, ["label"], CATEGORY_FIELDS, "field", "value")
    return (
        long.groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))
        .withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("rows")))
    )


def census_office_summary(current: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Per office: current records, high-income share, mean age and hours."""
    return current.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(binary_label("label", positive)).cast("bigint").alias("positives"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(lenient_int("hours_per_week").cast("double")).alias("mean_hours"),
    ).select(
        "office_id", "records", "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("records")).alias("positive_rate"),
        "mean_age", "mean_hours",
    )


def weekly_class_share(current: DataFrame, positive: str = POSITIVE_CLASS) -> DataFrame:
    """Per office and collection week (Monday, UTC): records and positive share."""
    week = F.trunc(utc_date("collected_at"), "week")
    return (
        current.groupBy("office_id", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(binary_label("label", positive)).cast("bigint").alias("positives"),
        )
        .withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("records")))
    )


def delivery_audit(records: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per office: deliveries, records, exact repeats, re-submissions, late arrivals.

    Three shrinking aggregations (delivery, record, office) replace several
    COUNT(DISTINCT) that would otherwise expand every row once per distinct.
    """
    delay_s = F.col("ingested_at").cast("double") - F.col("collected_at").cast("double")
    late = (delay_s > F.lit(late_after_days * 86400.0)).cast("long")
    per_delivery = records.groupBy("office_id", "record_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(late).alias("late"),
        F.max(delay_s).alias("max_delay_s"),
    )
    per_record = per_delivery.groupBy("office_id", "record_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("late").alias("late"),
        F.max("max_delay_s").alias("max_delay_s"),
    )
    return per_record.groupBy("office_id").agg(
        F.sum("rows").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        (F.sum("versions") - F.count(F.lit(1))).cast("bigint").alias("resubmissions"),
        F.sum("late").cast("bigint").alias("late"),
        (F.max("max_delay_s") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def census_quality_profile(current: DataFrame) -> DataFrame:
    """Per answer field: rows, NULLs, '?' unknowns, invalid values, distinct values.

    The fields are unpivoted to (column_name, trimmed value); one aggregation per
    distinct value shrinks the data, and a second one per field finishes it.
    """
    fields = ["age"] + CATEGORY_FIELDS + NUMERIC_TEXT_FIELDS + ["label"]
    as_text = current.select(
        F.col("age").cast("string").alias("age"),
        *[trim_spaces(f).alias(f) for f in CATEGORY_FIELDS + NUMERIC_TEXT_FIELDS + ["label"]],
    )
    long = _unpivot(as_text, [], fields, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    numeric_text = F.col("column_name").isin(NUMERIC_TEXT_FIELDS)
    age_bad = (F.col("column_name") == "age") & (
        (F.col("value").try_cast("int") < 17) | (F.col("value").try_cast("int") > 90)
    )
    invalid = F.when(
        F.col("value").isNotNull() & ((numeric_text & lenient_int("value").isNull()) | age_bad),
        F.col("n"),
    ).otherwise(0)
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "?", F.col("n")).otherwise(0)).cast("bigint").alias("unknowns"),
        F.sum(invalid).cast("bigint").alias("invalid"),
        F.count("value").alias("distinct_values"),
    )


def table_size(clean: DataFrame) -> DataFrame:
    """Logical bytes of a clean table: 4 per non-NULL int, UTF-8 length per string."""
    terms: list[Column] = []
    for field in clean.schema.fields:
        name = F.col(f"`{field.name}`")
        t = field.dataType.simpleString()
        if t == "int":
            terms.append(F.when(name.isNotNull(), F.lit(4)).otherwise(F.lit(0)))
        elif t == "string":
            terms.append(F.coalesce(F.octet_length(name), F.lit(0)))
        elif t == "bigint" or t == "double" or t == "timestamp":
            terms.append(F.when(name.isNotNull(), F.lit(8)).otherwise(F.lit(0)))
    row_bytes = reduce(lambda a, b: a + b, terms).cast("bigint")
    return clean.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).cast("bigint").alias("logical_bytes")
    ).withColumn("bytes_per_row", F.try_divide(F.col("logical_bytes").cast("double"), F.col("rows")))


# ---------------------------------------------------------------------------
# Approximate summaries


def approx_distinct_records(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct record_id per office, capped by deliveries."""
    return records.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("record_id", rsd=relative_sd).alias("approx"),
    ).select(
        "office_id", "deliveries", F.least(F.col("approx"), F.col("deliveries")).cast("bigint").alias("approx_records")
    )


def approx_feature_quantiles(numeric: DataFrame, bins: int = 42, accuracy: int = 10000,
                             features: list[str] | None = None) -> DataFrame:
    """Quantiles k/bins (k = 1..bins-1) of each feature, rank error about 1/accuracy.

    `percentile_approx` keeps a mergeable Greenwald-Khanna summary per task, so
    only summaries are shuffled; values returned always occur in the data.
    """
    features = features or NUMERIC_FEATURES
    probs = [k / bins for k in range(1, bins)]
    long = _unpivot(numeric.select(*[F.col(f).cast("int").alias(f) for f in features]),
                    [], features, "feature", "value").where(F.col("value").isNotNull())
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("qs")
    )
    return agg.select("feature", F.posexplode("qs").alias("pos", "value")).select(
        "feature",
        (F.col("pos") + 1).cast("int").alias("k"),
        ((F.col("pos") + 1) / F.lit(float(bins))).alias("p"),
        F.col("value").cast("int").alias("value"),
    )
