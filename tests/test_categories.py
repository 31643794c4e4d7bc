"""Frequent combinations and trees by value against plain Python; all rows are made up."""

import itertools
import math
import random
from collections import Counter

import pytest

from canopy.operators import categories

FIELDS = ["a", "b", "c", "d"]


def made_rows(seed, count):
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        a, b, c = pick.choice("xxyz"), pick.choice(["?", "p", "P"]), f"rare{i}" if pick.random() < 0.2 else pick.choice("uv")
        rows.append((a, b, c, a, int((a == "x") ^ (b == "p") ^ (pick.random() < 0.2))))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, c string, d string, label int").repartition(3)


@pytest.mark.parametrize("percent", [1, 5, 50])
def test_frequent_combinations_match_counting_all(spark, percent):
    rows = made_rows(1, 700)
    counts, positives = Counter(), Counter()
    for *values, label in rows:
        for named in itertools.product((True, False), repeat=len(FIELDS)):
            key = tuple(v if n else None for v, n in zip(values, named, strict=True))
            counts[key] += any(named)
            positives[key] += label
    expected = {key: (n, positives[key], positives[key] / n) for key, n in counts.items() if n and 100 * n >= percent * len(rows)}
    found = categories.frequent_combinations(table(spark, rows), FIELDS, percent).collect()
    assert len(found) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


def entropy(rows):
    share = sum(r[-1] for r in rows) / len(rows)
    return 0.0 if share in (0, 1) else -share * math.log2(share) - (1 - share) * math.log2(1 - share)


def plain_tree(rows, depth, max_depth, path=(None,) * 4):
    positives, gains = sum(r[-1] for r in rows), {}
    branches = lambda i: {v: [r for r in rows if r[i] == v] for v in {r[i] for r in rows}}
    for i in range(4):
        if path[i] is None and depth < max_depth:
            gains[i] = entropy(rows) - sum(len(part) * entropy(part) for part in branches(i).values()) / len(rows)
    best = max(gains.values(), default=0)
    split = min(i for i in gains if gains[i] >= best - 1e-9) if best >= 1e-9 else None
    nodes = [(*path, depth, None if split is None else FIELDS[split], len(rows), positives, int(2 * positives > len(rows)))]
    for value, part in branches(split).items() if split is not None else ():
        nodes += plain_tree(part, depth + 1, max_depth, (*path[:split], value, *path[split + 1 :]))
    return nodes


@pytest.mark.parametrize(("seed", "max_depth"), [(2, 3), (3, 1), (4, 0)])
def test_tree_by_value_matches_a_plain_one(spark, seed, max_depth):
    rows = made_rows(seed, 300)
    found = categories.grow_by_value(table(spark, rows), FIELDS, max_depth).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_tree(rows, 0, max_depth), key=str)


def test_no_rows(spark):
    assert categories.frequent_combinations(table(spark, []), FIELDS).collect() == []
    assert categories.grow_by_value(table(spark, []), FIELDS).collect() == []
