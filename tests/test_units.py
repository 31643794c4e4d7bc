"""Edge cases of the cleaning rules, encodings, splits, evaluation, series and trees."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.functions.clean import binary_label, category_slug, lenient_int, round_half_even, trim_spaces, unquote
from canopy.operators import evaluation, sampling, series
from canopy.sources import census, libsvm


def col_values(df, c):
    return [r[c] for r in df.collect()]


def test_lenient_int(spark):
    vals = [" 77", "12.7", "-12.7", ".5", "5.", "?", "", "1e3", "3000000000", " n/a", " -", "077", "\t7", None,
            "+5", "-.5", "2147483647", "2147483648"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, s string").orderBy("i")
    got = col_values(df.select(lenient_int("s").alias("x")), "x")
    assert got == [77, 12, -12, 0, 5, None, None, None, None, None, None, 77, None, None, 5, 0, 2147483647, None]


def test_trim_keeps_tabs_and_nbsp(spark):
    df = spark.createDataFrame([(" a\t ",), (" b ",), ("   ",), (None,)], "s string")
    assert col_values(df.select(trim_spaces("s").alias("t")), "t") == ["a\t", " b", "", None]


def test_binary_label(spark):
    df = spark.createDataFrame([(" >50K",), ("<=50K",), (" >50K.",), (" >50k",), (None,), (">50K\t",)], "s string")
    assert col_values(df.select(binary_label("s").alias("y")), "y") == [1, 0, 0, 0, 0, 0]


def test_unquote(spark):
    df = spark.createDataFrame([(' "Private"',), ('"',), ('x"',), (' plain ',)], "s string")
    assert col_values(df.select(unquote("s").alias("u")), "u") == ["Private", '"', 'x"', "plain"]


def test_round_half_even_like_numpy(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,), (None,)], "x double")
    assert col_values(df.select(round_half_even("x", 2).alias("r")), "r") == [0.12, 2.68, 1.01, None]


def test_category_slug(spark):
    df = spark.createDataFrame([("w", "Self-emp-inc"), ("w", "?"), ("c", "México")], "f string, v string")
    assert col_values(df.select(category_slug("f", "v").alias("s")), "s") == ["w_self_emp_inc", "w_unknown", "c_méxico"]


def test_replicate(spark):
    df = spark.range(5).withColumn("label", (F.col("id") % 2).cast("int"))
    assert sampling.replicate(df, 1).count() == 5
    assert sampling.replicate(df, 3).groupBy("label").count().orderBy("label").collect()[1]["count"] == 6
    with pytest.raises(ValueError):
        sampling.replicate(df, 0)


def test_exact_split_seven_rows(spark):
    df = spark.range(7).withColumnRenamed("id", "record_id")
    sides = col_values(sampling.exact_split(df, 0.5), "side")
    assert sides.count("test") == 4 and sides.count("train") == 3
    with pytest.raises(ValueError):
        sampling.exact_split(df, 1.0)


def test_splits_ignore_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "record_id")
    a = {r["record_id"]: r["side"] for r in sampling.random_split(df.repartition(7)).collect()}
    b = {r["record_id"]: r["side"] for r in sampling.random_split(df.repartition(3)).collect()}
    assert a == b
    c = {r["record_id"]: r["side"] for r in sampling.exact_split(df.repartition(5), 0.3).collect()}
    d = {r["record_id"]: r["side"] for r in sampling.exact_split(df.coalesce(1), 0.3).collect()}
    assert c == d and list(c.values()).count("test") == 600


def test_stratified_folds_balance(spark):
    df = spark.range(1003).select(F.col("id").alias("record_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    out = sampling.stratified_kfold(df, "label", 5)
    counts = {(r["label"], r["fold"]): r["count"] for r in out.groupBy("label", "fold").count().collect()}
    for y in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == y)
        assert {v for (lab, _), v in counts.items() if lab == y} <= {n // 5, -(-n // 5)}


def _scored(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame([(y, p, p) for y, p in rows], "label double, prediction double, probability double")


def test_error_and_areas_for_hard_scores(spark):
    df = _scored(spark, 3, 1, 2, 4)
    assert evaluation.test_error(df, []).collect()[0]["test_error"] == pytest.approx(0.3)
    assert evaluation.area_under_roc(df, []).collect()[0]["area_under_roc"] == pytest.approx(0.7)
    assert evaluation.area_under_pr(df, []).collect()[0]["area_under_pr"] == pytest.approx(0.7)
    swapped = df.select(F.col("prediction").alias("label"), F.col("label").alias("probability"))
    assert evaluation.area_under_roc(swapped, []).collect()[0]["area_under_roc"] == pytest.approx(0.708333, abs=1e-6)
    assert evaluation.area_under_pr(swapped, []).collect()[0]["area_under_pr"] == pytest.approx(0.575)


def test_crossings(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 3.0), (1, 2.0, 4.0, 1.0)], "s int, x double, a double, b double")
    assert [tuple(r) for r in series.crossings(pts, ["s"]).collect()] == [(1, 1.0, 2.0)]
    parallel = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (1, 1.0, 1.0, 2.0)], "s int, x double, a double, b double")
    assert series.crossings(parallel, ["s"]).count() == 0
    touch = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (1, 1.0, 2.0, 2.0), (1, 2.0, 3.0, 4.0)],
                                  "s int, x double, a double, b double")
    assert [tuple(r) for r in series.crossings(touch, ["s"]).collect()] == [(1, 1.0, 2.0)]


def test_scale_factors(spark):
    runs = spark.createDataFrame(
        [(1, 1, "p", 1, 1, None, 10, 2.0), (2, 1, "p", 4, 1, None, 40, 5.0)],
        "run_id long, series_id long, trainer string, dataset_size_num int, number_of_cores int, "
        "started_at timestamp, dataset_size long, train_time double",
    )
    row = series.scale_factors(runs).where("run_id = 2").collect()[0]
    assert (row["sf_dataset_size"], row["sf_train_time"], row["sf_difference"]) == (4.0, 2.5, 1.5)


def test_nested_cleaning_reads_a_value_once(spark):
    cleaned = spark.createDataFrame([('"12.7"',)], "s string").select(lenient_int(unquote("s")).alias("n"))
    assert cleaned.first()["n"] == 12
    assert cleaned._jdf.queryExecution().analyzed().toString().count("trim(s#") == 1


def test_census_line_binding(spark):
    # Invented census lines for the test: a short line, a long one, a quoted value and a CR ending.
    lines = spark.createDataFrame([
        ("f", 1, '44, "Private", 120500, Masters, 14, Divorced, Sales, Unmarried, White, Female, 5100, 0, 45, '
                 'Canada, >50K\r'),
        ("f", 2, "23, ?, 98000"),
        ("f", 3, "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16"),
        ("f", 4, "   "),
    ], "file_name string, line_no long, line string")
    raw = {r["line_no"]: r for r in census.bind_census_lines(lines).collect()}
    assert set(raw) == {1, 2, 3, 4}  # a line of spaces is a row
    assert raw[1]["workclass"] == ' "Private"' and raw[1]["label"] == " >50K"
    assert raw[2]["education"] is None and raw[3]["label"] == "15"
    clean = {r["line_no"]: r for r in census.clean_census_lines(lines).collect()}
    assert set(clean) == {1, 2, 3}
    assert clean[1]["workclass"] == "Private" and clean[1]["label"] == 1 and clean[1]["fnlwgt"] == 120500


def test_libsvm_parsing(spark):
    lines = spark.createDataFrame([(1, "1 1:5.1 2:3.5 3:1.4 4:0.2 "), (2, "2.0 1:6 3:5"), (3, "0 1:x5"),
                                   (4, "0 0:1"), (5, "  ")], "line_id long, line string")
    good, bad = libsvm.read_libsvm_lines(lines, 4)
    rows = {r["line_id"]: (r["label"], list(r["features"])) for r in good.collect()}
    assert rows == {1: (1.0, [5.1, 3.5, 1.4, 0.2]), 2: (2.0, [6.0, 0.0, 5.0, 0.0])}
    assert sorted(col_values(bad, "line_id")) == [3, 4]


def _entropy(p, n):
    if n == 0 or p == 0 or p == n:
        return 0.0
    q = p / n
    return -(q * math.log2(q) + (1 - q) * math.log2(1 - q))


def _brute_tree(rows, nfeat, max_depth, min_split):
    """Plain recursive greedy tree with the same rules, for comparison."""
    out = {}

    def grow(node, part, depth):
        n, p = len(part), sum(y for *_, y in part)
        best = None
        if depth < max_depth and n >= min_split:
            for f in range(nfeat):
                vals = sorted({r[f] for r in part})
                for a, b in zip(vals, vals[1:]):
                    thr = (a + b) / 2
                    left = [r for r in part if r[f] <= thr]
                    ln, lp = len(left), sum(r[-1] for r in left)
                    g = round(_entropy(p, n) - ln / n * _entropy(lp, ln) - (n - ln) / n * _entropy(p - lp, n - ln), 12)
                    if g > 0 and (best is None or (g, -f, -thr) > (best[0], -best[1], -best[2])):
                        best = (g, f, thr)
        out[node] = (depth, None if best is None else best[1], None if best is None else best[2], n, p,
                     1 if 2 * p > n else 0)
        if best:
            grow(2 * node, [r for r in part if r[best[1]] <= best[2]], depth + 1)
            grow(2 * node + 1, [r for r in part if r[best[1]] > best[2]], depth + 1)

    grow(1, rows, 0)
    return out
