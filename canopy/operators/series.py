"""Operators over timed-run tables: unit scaling, growth ratios, speed-ups, crossings.

A series is small (one sweep of runs), but the table of series can grow with the
data, so bases are found with an aggregation (min_by) and joined back rather
than with a window that funnels a large series through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.clean import round_half_even

RUN_DOUBLE_COLUMNS = ["train_time", "predict_time", "time"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (repeated log rows are identical copies)."""
    return runs.dropDuplicates(["run_id"])


def rename_columns(df: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
    """Pick `columns` and rename them by position to `names` (a report projection)."""
    if len(columns) != len(names):
        raise ValueError("columns and names must have the same length")
    return df.select(*[F.col(f"`{c}`") for c in columns]).toDF(*names)


def derive_columns(runs: DataFrame) -> DataFrame:
    """size_1e8, time_minutes, other_time and rows_per_second; /0 gives NULL."""
    return runs.select(
        "run_id",
        F.try_divide(F.col("dataset_size").cast("double"), F.lit(1e8)).alias("size_1e8"),
        F.try_divide(F.col("time"), F.lit(60.0)).alias("time_minutes"),
        (F.col("time") - F.col("train_time")).alias("other_time"),
        F.try_divide(F.col("dataset_rows").cast("double"), F.col("train_time")).alias("rows_per_second"),
    )


def round_numeric(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column half to even after scaling in double arithmetic."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(round_half_even(c, digits).alias(f.name) if f.dataType.simpleString() == "double" else c)
    return df.select(*cols)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.try_divide(num.cast("double"), den.cast("double")))


def scale_factors(runs: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Size and train-time growth against each series' first valid run."""
    series = series or ["series_id", "trainer"]
    valid = runs.where(F.col("train_time").isNotNull() & (F.col("train_time") != 0))
    order = F.struct("dataset_size_num", "number_of_cores", "started_at", "run_id")
    base = valid.groupBy(*series).agg(
        F.min_by(F.struct(F.col("dataset_size").alias("_bs"), F.col("train_time").alias("_bt")), order).alias("_b")
    ).select(*series, "_b._bs", "_b._bt")
    joined = runs.join(base, on=series, how="left")
    sf_size = _ratio(F.col("dataset_size"), F.col("_bs"))
    sf_time = _ratio(F.col("train_time"), F.col("_bt"))
    return joined.select(
        "run_id", *series, "dataset_size_num",
        sf_size.alias("sf_dataset_size"), sf_time.alias("sf_train_time"),
        (sf_size - sf_time).alias("sf_difference"),
    )


def core_speedup(runs: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Speed-up and efficiency against the fewest-core valid run of each series."""
    series = series or ["series_id"]
    valid = runs.where(F.col("train_time").isNotNull() & (F.col("train_time") != 0))
    order = F.struct("number_of_cores", "started_at", "run_id")
    base = valid.groupBy(*series).agg(
        F.min_by(F.struct(F.col("train_time").alias("_bt"), F.col("number_of_cores").alias("_bc")), order).alias("_b")
    ).select(*series, "_b._bt", "_b._bc")
    joined = runs.join(base, on=series, how="left")
    speedup = _ratio(F.col("_bt"), F.col("train_time"))
    return joined.select(
        "run_id", *series, "number_of_cores",
        speedup.alias("speedup"),
        _ratio(speedup * F.col("_bc"), F.col("number_of_cores")).alias("efficiency"),
    )


def crossings(points: DataFrame, series: list[str], x: str = "x", a: str = "a", b: str = "b") -> DataFrame:
    """Where two piecewise-linear curves a(x) and b(x) meet, per series.

    With d = a - b, consecutive points with nonzero d of opposite signs give a
    crossing at t = d0 / (d0 - d1); a point with d = 0 gives one at itself.
    """
    order = Window.partitionBy(*series).orderBy(x)
    d = F.col(a) - F.col(b)
    seq = points.select(
        *series, F.col(x).alias("_x1"), F.col(a).alias("_a1"), d.alias("_d1"),
        F.lag(F.col(x)).over(order).alias("_x0"),
        F.lag(F.col(a)).over(order).alias("_a0"),
        F.lag(d).over(order).alias("_d0"),
    )
    t = F.col("_d0") / (F.col("_d0") - F.col("_d1"))
    between = seq.where(
        (F.col("_d0") != 0) & (F.col("_d1") != 0) & (F.signum("_d0") != F.signum("_d1"))
    ).select(
        *series,
        (F.col("_x0") + t * (F.col("_x1") - F.col("_x0"))).alias("crossing_x"),
        (F.col("_a0") + t * (F.col("_a1") - F.col("_a0"))).alias("crossing_y"),
    )
    touching = seq.where(F.col("_d1") == 0).select(
        *series, F.col("_x1").alias("crossing_x"), F.col("_a1").alias("crossing_y")
    )
    return between.unionByName(touching).select(
        *series, F.col("crossing_x").cast("double"), F.col("crossing_y").cast("double")
    )


def comparison_points(runs: DataFrame, metric: str = "train_time") -> DataFrame:
    """(series_id, x, a, b) of comparison runs with exactly one value per trainer."""
    cmp = runs.where(F.col("experiment") == "compare")
    has = F.col(metric).isNotNull()
    per = cmp.groupBy("series_id", "dataset_size_num").agg(
        F.sum((has & (F.col("trainer") == "pyspark")).cast("int")).alias("_np"),
        F.sum((has & (F.col("trainer") == "sklearn")).cast("int")).alias("_ns"),
        F.max(F.when(has & (F.col("trainer") == "pyspark"), F.col(metric))).alias("a"),
        F.max(F.when(has & (F.col("trainer") == "sklearn"), F.col(metric))).alias("b"),
        F.max(F.when(has & (F.col("trainer") == "pyspark"), F.col("dataset_rows"))).alias("x"),
    )
    return per.where((F.col("_np") == 1) & (F.col("_ns") == 1)).select(
        "series_id", F.col("x").cast("double").alias("x"), "a", "b"
    )


def series_crossover(runs: DataFrame) -> DataFrame:
    return crossings(comparison_points(runs), ["series_id"])
