"""Row counts of a made-up table."""

from canopy.operators import profile


def test_rows_are_compared_without_moving_their_texts(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", "", 1.0), ("", "a", 1.0), (None, None, None), (None, None, None)]
    found = profile.row_count({"made up": spark.createDataFrame(rows, "left string, right string, `a.b` double")})
    assert [tuple(row) for row in found.collect()] == [("made up", 7, 5)]
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert moved and not any("left#" in line or "right#" in line for line in moved)
