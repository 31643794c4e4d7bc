"""LIBSVM text lines to (label, dense features), with malformed lines set aside.

Parsing uses Spark's higher-order array functions, so it runs in the JVM with
no Python worker; the number of features is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_PAIR = r"^([0-9]+):(.*)\z"


def parse_libsvm(lines: DataFrame, num_features: int, key: str = "line_id", line: str = "line") -> DataFrame:
    """Add `_ok`, `label`, `features` to each non-blank line.

    A line is malformed when its label or a value is not a decimal number or an
    index lies outside 1..num_features.  Absent indexes are 0.0.
    """
    text = F.trim(F.col(line))
    toks = F.split(text, " +")
    parsed = (
        lines.where(text != "")
        .withColumn("_tok", toks)
        .withColumn("_label_txt", F.col("_tok")[0])
        .withColumn(
            "_pairs",
            F.transform(
                F.slice(F.col("_tok"), F.lit(2), F.size("_tok")),
                lambda t: F.struct(
                    F.regexp_extract(t, _PAIR, 1).alias("i_txt"),
                    F.regexp_extract(t, _PAIR, 2).alias("v_txt"),
                    t.rlike(_PAIR).alias("has_colon"),
                ),
            ),
        )
    )
    def pair_ok(p):
        index = p["i_txt"].try_cast("int")
        return p["has_colon"] & p["v_txt"].rlike(_DECIMAL) & (index >= 1) & (index <= num_features)

    # An index beyond int range is NULL, and so is its check.
    ok = F.coalesce(F.col("_label_txt").rlike(_DECIMAL) & F.forall("_pairs", pair_ok), F.lit(False))
    feats = F.transform(
        F.sequence(F.lit(1), F.lit(num_features)),
        lambda k: F.coalesce(
            F.try_element_at(
                F.filter("_pairs", lambda p: p["i_txt"].try_cast("int") == k), F.lit(-1)
            )["v_txt"].try_cast("double"),
            F.lit(0.0),
        ),
    )
    return parsed.select(
        F.col(key), F.col(line), ok.alias("_ok"),
        F.when(ok, F.col("_label_txt").try_cast("double")).alias("label"),
        F.when(ok, feats).alias("features"),
    )


def read_libsvm_lines(lines: DataFrame, num_features: int = 4) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): parsed (line_id, label, features) and malformed (line_id, line)."""
    parsed = parse_libsvm(lines, num_features)
    good = parsed.where(F.col("_ok")).select("line_id", "label", "features")
    bad = parsed.where(~F.col("_ok")).select("line_id", "line")
    return good, bad


def read_libsvm_file(spark, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files with Spark's own reader (label, sparse vector)."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
