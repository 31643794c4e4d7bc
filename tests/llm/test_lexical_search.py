"""Ranked search against scoring every document for every query."""

import math
import random
import re
import string
from collections import Counter

import numpy as np

from canopy.llm import lexical_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_search(queries, docs, count):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    docs = [(key, Counter(split(text))) for key, text in docs if split(text)]
    sizes = [sum(terms.values()) for _, terms in docs]
    frequency = Counter(term for _, terms in docs for term in terms)
    weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in frequency.items()}
    found = []
    for query, text in queries:
        scores = []
        for (key, terms), size in zip(docs, sizes, strict=True):
            norm = 75 + 25 * size * len(docs) // sum(sizes)
            score = sum(weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 12 * norm)) for t in split(text) if t in terms)
            scores += [(-score, key)] if score > 0 else []
        found += [(query, i, key, -score) for i, (score, key) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found, key=str)


def found(spark, queries, docs, count):
    queries = spark.createDataFrame(queries, "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, lexical_search.search(queries, docs, count).collect()), key=str)


def made_texts(seed, count, longest):
    """Texts of common and rare made-up words."""
    pick = random.Random(seed)
    word = lambda: f"W{int(pick.paretovariate(0.6)) % 500}"
    return [" ".join(word() for _ in range(pick.randrange(longest))) for _ in range(count)]


def test_search_matches_scoring_everything(spark, monkeypatch):
    docs = list(enumerate([None, "", "!?", "É é É", "a" * 70_000, "w1 w2", "W2, W1", "_w1_w2_", *made_texts(1, 600, 90)]))
    queries = list(enumerate([None, "", "no such word", "é É", "w1 w2 w2", *made_texts(2, 12, 30)]))
    expected = plain_search(queries, docs, 7)
    assert found(spark, queries, docs, 7) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 5)  # several passes, small pieces of text
    monkeypatch.setattr(lexical_search, "PIECE", 10)
    assert found(spark, queries, docs, 7) == expected


def test_repeated_rows_and_empty_tables(spark):
    docs = [(1, "x y"), (1, "x y"), (2, "z")]
    assert [row[:3] for row in found(spark, [(5, "x"), (5, "x")], docs, 9)] == [(5, 1, 1), (5, 1, 1), (5, 2, 1), (5, 2, 1)]
    assert found(spark, [], docs, 9) == found(spark, [(5, "x")], [], 9) == []


def test_branches_are_left_out_but_no_result_is_lost(monkeypatch):
    pick = np.random.default_rng(3)
    rows = [np.flatnonzero(pick.random(60) < 0.5 / (1 + np.arange(60) / 8)) for _ in range(2000)]
    rows[7] = np.arange(60)  # one document nested in many branches
    sizes, terms = np.array([len(row) for row in rows]), np.concatenate(rows)
    uses, norms = pick.integers(1, 4, len(terms)), pick.integers(80, 150, len(rows))
    tree = lexical_search.DocumentTree(np.arange(len(rows)), norms, terms, uses, sizes, 60)
    asked, weights, best = np.array([0, 30, 50, 59]), np.array([1, 900, 2000, 3000]), []
    scored, impact = [], lexical_search.impact
    monkeypatch.setattr(lexical_search, "impact", lambda uses, norm: scored.append(len(uses)) or impact(uses, norm))
    tree.search(asked, weights, 5, best)
    scores = impact(tree.uses[:, asked].astype(np.int64), tree.norms[:, None]) @ weights
    assert sorted(best, reverse=True) == sorted(zip(scores.tolist(), (-tree.ids).tolist(), strict=True), reverse=True)[:5]
    assert sum(scored[1:]) < len(rows)  # the first call scores branches
