"""Raking against a plain loop; all rows are made up."""

import math
import random
from collections import defaultdict

from canopy.operators import raking
from canopy.plans import preparation

CONTROLS = [["a", "s"], ["b", "s"]]
SCHEMA = "a string, b string, s int, weight double, id int"


def made_rows(seed, count, values):
    pick = random.Random(seed)
    return [(pick.choice(values), pick.choice("pqr"), pick.randrange(2), float(pick.randrange(5)), i) for i in range(count)]


def plain_rake(sample, population, rounds):
    weights = [row[3] for row in sample]
    for _ in range(rounds):
        for cell in (lambda row: (row[0], row[2]), lambda row: (row[1], row[2])):
            target, total = defaultdict(float), defaultdict(float)
            for row in population:
                target[cell(row)] += row[3]
            for row, weight in zip(sample, weights, strict=True):
                total[cell(row)] += weight
            weights = [w * target[cell(r)] / total[cell(r)] if total[cell(r)] else 0.0 for r, w in zip(sample, weights, strict=True)]
    return weights


def test_raking_matches_a_plain_loop(spark):
    sample, population = made_rows(1, 300, "xyzn"), made_rows(2, 500, "xyzo")  # n is missing there, o here
    tables = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (sample, population)]
    found = {r["id"]: r["weight"] for r in raking.rake(*tables, CONTROLS, rounds=4).collect()}
    expected = plain_rake(sample, population, 4)
    assert len(found) == len(sample) and sum(expected) > 0
    assert all(math.isclose(found[i], weight, rel_tol=1e-9, abs_tol=1e-9) for i, weight in enumerate(expected))
    assert raking.rake(tables[0].limit(0), tables[1], CONTROLS).count() == 0
    assert {r["weight"] for r in raking.rake(tables[0], tables[1].limit(0), CONTROLS).collect()} == {0.0}


def test_new_files_reach_the_current_totals(spark, data_dir):
    weights = preparation.weight_new_files(spark, f"{data_dir}/sf0.001").toArrow().to_pydict()
    assert len(weights["weight"]) == len(set(zip(weights["file_name"], weights["line_no"], strict=True))) > 1000
    assert min(weights["weight"]) >= 0 and sum(weights["weight"]) > 0
