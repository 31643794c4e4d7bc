"""Stated laws of the approximate, tree and tuning jobs on the small tables."""

from pyspark.sql import functions as F
from canopy.plans import profiles
from canopy.sources import census


def test_approx_distinct_records_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r["office_id"]: (r["approx_records"], r["deliveries"])
              for r in profiles.approx_distinct_records(spark, folder).collect()}
    exact = {r["office_id"]: r["n"] for r in census.read_census_records(spark, folder).groupBy("office_id")
             .agg(F.countDistinct("record_id").alias("n")).collect()}
    for office, n in exact.items():
        est, deliveries = approx[office]
        assert est <= deliveries
        assert abs(est - n) <= (0.05 * n if n >= 1000 else max(0.1 * n, 10))


def test_approx_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    q = profiles.approx_feature_quantiles(spark, folder).collect()
    numeric = census.numeric_census(census.current_records(spark, folder)).collect()
    for r in q:
        values = sorted(x[r["feature"]] for x in numeric if x[r["feature"]] is not None)
        n = len(values)
        assert r["value"] in set(values)
        lo = sum(1 for v in values if v < r["value"])
        hi = sum(1 for v in values if v <= r["value"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
