"""Evaluation of scored rows: confusion counts, error, ROC and PR curves.

Curves are computed per run from counts per distinct score (an aggregation
that shrinks rows to distinct scores), then running sums by ranges of scores.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_UNIT = 1024  # ranges of scores in a unit of score


def confusion_counts(scored: DataFrame, group: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (group..., label, prediction); NULLs form their own groups."""
    return scored.groupBy(*group, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def test_error(scored: DataFrame, group: list[str], label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """rows, errors (label != prediction, NULLs not errors) and their ratio per group."""
    wrong = (F.col(label) != F.col(prediction)).cast("long")
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.coalesce(wrong, F.lit(0))), F.lit(0)).cast("bigint").alias("errors"),
    ).withColumn("test_error", F.try_divide(F.col("errors").cast("double"), F.col("rows")))


def misclassified_rows(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Scored rows whose prediction differs from the label (NULL on either side excluded)."""
    return scored.where(F.col(label) != F.col(prediction))


def holdout_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row tn, fp, fn, tp and test_error for 0/1 labels and predictions."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return scored.agg(
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        F.try_divide((F.col("fp") + F.col("fn")).cast("double"), F.col("_n")).alias("test_error"),
    )


def _running_counts(scored: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives of each distinct score, and of all scores from it upwards.

    Running sums stay inside narrow ranges of scores, to which the counts of the
    higher ranges are added.  So the scores of one large run are summed by many
    tasks.
    """
    per_score = scored.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.coalesce(F.sum((F.col(label) == 1).cast("long")), F.lit(0)).alias("_pos"),
        F.coalesce(F.sum((F.col(label) != 1).cast("long")), F.lit(0)).alias("_neg"),
    ).withColumn("_range", F.rint(F.col("threshold") * RANGES_PER_UNIT))
    keys = [*group, "_range"]
    whole = Window.partitionBy(*group)
    down = whole.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = per_score.groupBy(*keys).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).select(
        *[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)],
        (F.sum("_p").over(down) - F.col("_p")).alias("_p_above"), F.sum("_p").over(whole).alias("_P"),
        (F.sum("_n").over(down) - F.col("_n")).alias("_n_above"), F.sum("_n").over(whole).alias("_N"),
    )
    inside = Window.partitionBy(*keys).orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = per_score.withColumns({"_tp": F.sum("_pos").over(inside), "_fp": F.sum("_neg").over(inside)})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)))
    return summed.join(ranges, same).select(
        *group, "threshold", "_pos", "_neg", "_P", "_N",
        (F.col("_tp") + F.col("_p_above")).alias("tp"), (F.col("_fp") + F.col("_n_above")).alias("fp"),
    )


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole)


def curve_points(scored: DataFrame, group: list[str], score: str = "probability",
                 label: str = "label") -> DataFrame:
    """ROC and PR points per group and distinct score (threshold).

    tp and fp count positive and negative rows with score >= threshold; a
    ratio with a zero denominator is NULL.
    """
    tp, fp = F.col("tp"), F.col("fp")
    return _running_counts(scored, group, score, label).select(
        *group, "threshold", "tp", "fp",
        _ratio(tp, F.col("_P")).alias("tpr"), _ratio(fp, F.col("_N")).alias("fpr"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, F.col("_P")).alias("recall"),
    )


def _area(scored: DataFrame, group: list[str], score: str, label: str, x, y, name: str) -> DataFrame:
    """Trapezoid area between each point and the one before it; NULL if a point has no x or y.

    `x` and `y` compute a coordinate from tp and fp.  The point before has the
    same counts without the score's own rows.
    """
    tp, fp = F.col("tp"), F.col("fp")
    before = tp - F.col("_pos"), fp - F.col("_neg")
    sides = _running_counts(scored, group, score, label).select(
        *group, x(tp, fp).alias("_x"), y(tp, fp).alias("_y"),
        x(*before).alias("_x0"), F.coalesce(y(*before), y(tp, fp)).alias("_y0"),
    )
    return sides.groupBy(*group).agg(
        F.sum((F.col("_x") - F.col("_x0")) * (F.col("_y") + F.col("_y0")) / 2.0).alias("_a"),
        F.max(F.col("_x").isNull() | F.col("_y").isNull()).alias("_undef"),
    ).select(*group, F.when(~F.col("_undef"), F.col("_a")).alias(name))


def area_under_roc(scored: DataFrame, group: list[str], score: str = "probability",
                   label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC points, starting at (0, 0); NULL without both classes."""
    return _area(scored, group, score, label, lambda tp, fp: _ratio(fp, F.col("_N")),
                 lambda tp, fp: _ratio(tp, F.col("_P")), "area_under_roc")


def area_under_pr(scored: DataFrame, group: list[str], score: str = "probability",
                  label: str = "label") -> DataFrame:
    """Trapezoid area over recall, starting at (0, precision of the first point); NULL without positives."""
    return _area(scored, group, score, label, lambda tp, fp: _ratio(tp, F.col("_P")),
                 lambda tp, fp: _ratio(tp, tp + fp), "area_under_pr")


def confusion_by_category(scored: DataFrame, categories: DataFrame, key: str = "record_id",
                          run: str = "run_id", category: str = "category") -> DataFrame:
    """Error rate per (run, category); scored rows without a match fall in NULL.

    `categories` holds one row per key.  Scored rows are pre-aggregated per
    (run, key) only implicitly (they are unique there), so the join is a plain
    sort-merge join on the key; AQE splits a skewed key if one appears.
    """
    joined = scored.join(categories.select(key, category), on=key, how="left")
    wrong = F.coalesce((F.col("label") != F.col("prediction")).cast("long"), F.lit(0))
    return joined.groupBy(run, category).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(wrong).cast("bigint").alias("errors"),
        F.sum((F.col("label") == 1).cast("long")).cast("bigint").alias("positives"),
    ).withColumn("error_rate", F.try_divide(F.col("errors").cast("double"), F.col("rows")))
