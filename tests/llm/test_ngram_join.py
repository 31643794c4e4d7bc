"""The n-gram join against comparing all pairs of texts; all texts are made up."""

import itertools
import random
import re
import string

import numpy as np
import pytest

from canopy.llm import ngram_join
from canopy.llm.groups import with_first
from canopy.session import WorkTables

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ngrams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_join(texts, size, percent):
    sets, group = [ngrams(text, size) for text in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def joined(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, text, "kept", "x") for i, text in enumerate(texts)], "doc_id long, text string, n string, pivot string")
    found = ngram_join.join(docs.repartition(3), size, percent).collect()
    assert len(found) == len(texts)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in found}


def words(pick, count, vocabulary=5000):
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def edited(pick, text, edits):
    text = list(text)
    for _ in range(edits):
        text[pick.randrange(len(text))] = f"new{pick.randrange(10**6)}"
    return text


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60)])
def test_join_matches_comparing_all_pairs(spark, size, percent):
    pick = random.Random(size)
    texts = [None, "", " \n", "a", "A", "a b", "a B", "É é", "é É", "x" * 50_000, "same words in here", "Same words in here"]
    for _ in range(6):
        original = words(pick, 120)
        texts += [" ".join(edited(pick, original, pick.randrange(8))) for _ in range(12)]
    common = words(pick, 100)  # pages with the same frame around a short text of their own
    texts += [" ".join(common + words(pick, pick.randrange(4, 30))) for _ in range(60)]
    chain = words(pick, 80)
    for _ in range(15):  # each links with the next one only
        chain = edited(pick, chain, 1)
        texts.append(" ".join(chain))
    pick.shuffle(texts)
    assert joined(spark, texts, size, percent) == plain_join(texts, size, percent)


def test_hot_groups_over_split_rings(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", 2000)
    monkeypatch.setattr(ngram_join, "LONG_SET", 50)
    pick = random.Random(5)
    frame = words(pick, 60)
    texts = ["all the same"] * 200 + [" ".join(frame + words(pick, pick.randrange(3, 12))) for _ in range(250)]
    assert joined(spark, texts, 4, 85) == plain_join(texts, 4, 85)


def test_regions_around_pivots_lose_no_pair():
    pick = np.random.default_rng(2)
    sets = []
    for _ in range(40):
        centre = pick.integers(0, 1 << 40, 60)
        sets += [np.unique(np.concatenate((centre[pick.random(60) > 0.06], pick.integers(0, 1 << 40, 3)))) for _ in range(15)]
    flat = np.concatenate(sets).astype(np.uint64), np.array([len(s) for s in sets])
    pairs = ngram_join.near_pairs(ngram_join.set_distance(flat), 0.2, np.arange(len(sets)))
    found = {(min(p), max(p)) for a, b in pairs for p in zip(a.tolist(), b.tolist(), strict=True) if p[0] != p[1]}
    sets = [set(s.tolist()) for s in sets]
    expected = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert expected and found == expected
    colours = ngram_join.read_colours(ngram_join.colour_counts(flat))
    everything = np.arange(len(sets))
    bound, exact = (distance(everything, everything) for distance in (ngram_join.colour_distance(colours), ngram_join.set_distance(flat)))
    assert (bound <= exact + 1e-12).all() and bound.mean() > 0.2


def test_first_of_groups_that_span_tasks(spark):
    rows = [(g, k) for g, size in (("hot", 500), ("b", 2), ("c", 1)) for k in range(size, 0, -1)]
    found = with_first(spark.createDataFrame(rows, "g string, k long"), ["g"], "k", WorkTables(spark, "test")).collect()
    assert sorted(map(tuple, found)) == sorted((g, k, 1) for g, k in rows)


def test_no_documents(spark):
    assert joined(spark, [], 4, 85) == {}
    assert joined(spark, [None, ""], 4, 85) == {0: (0, 0), 1: (0, 1)}
