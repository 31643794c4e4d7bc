"""Ranked lexical search: the documents that share the most telling terms with a query.

Queries are taken in blocks with a bounded number of terms.  For each block, every
document is reduced to the block's terms that it holds.  Each task then puts its
documents into trees, a few thousand at a time: documents are paths of their terms,
the most frequent first, so that those with common terms share branches.  Every
branch keeps the greatest count of each term and the smallest length below it.
Together they bound the scores there, so a search that goes down the best branches
first can leave out most of the others.  The best documents of all trees are merged.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.batches import offsets, text_function
from canopy.session import WorkTables

# Digits, letters and everything beyond ASCII, in UTF-8 after lower-casing A to Z.
TERM, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
PIECE = 1 << 20  # bytes of a text that are split at once
BLOCK_TERMS = 1 << 15  # terms of a block of queries; a longer query is a block of its own
BLOCK_QUERIES = 1 << 12
TREE_CELLS = 1 << 23  # documents times terms of a tree
TREE_DOCUMENTS = 1 << 12
LEAF = 32  # documents that are scored together


def split_terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a piece at a time."""
    data, start = text.encode("utf-8", "surrogatepass").lower(), 0
    while start < len(data):
        gap = GAP.search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        yield TERM.findall(data, start, end)
        start = end


def count_terms(texts: list[str], vocabulary: dict[bytes, int]) -> dict:
    """Number of all terms of each text, and which ones of the vocabulary it holds how often."""
    found = {"n": [], "terms": [], "uses": []}
    for text in texts:
        size, known = 0, [np.zeros(0, dtype=np.int32)]
        for terms in split_terms(text):
            size += len(terms)
            numbers = np.fromiter(map(vocabulary.get, terms, repeat(-1)), dtype=np.int32, count=len(terms))
            known.append(numbers[numbers >= 0])
        terms, uses = np.unique(np.concatenate(known), return_counts=True)
        for name, value in (("n", size), ("terms", terms), ("uses", uses.astype(np.int32))):
            found[name].append(value)
    return found


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, Counter]]]:
    """Queries with their terms, in blocks that fit into every task's memory; they come one by one."""
    block, known = [], set()
    for row in queries.select(F.col(key).alias("id"), F.col(text).alias("text")).toLocalIterator():
        terms = Counter(term for piece in split_terms(row["text"] or "") for term in piece)
        if block and (len(known | terms.keys()) > BLOCK_TERMS or len(block) == BLOCK_QUERIES):
            yield block
            block, known = [], set()
        block.append((row["id"], terms))
        known |= terms.keys()
    if block:
        yield block


def impact(uses: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much a term counts that occurs `uses` times in a document; grows with them and falls with the norm."""
    return 1_000_000_000 * uses // (1000 * uses + 12 * norm)


class DocumentTree:
    """Documents as paths of their terms.

    `terms` (numbers in order of frequency) and `uses` hold the terms of all documents
    one after the other, `sizes` how many each has.  Small neighbouring branches are one leaf.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, terms: np.ndarray, uses: np.ndarray, sizes: np.ndarray, width: int):
        starts = offsets(sizes)
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.norms = ids[order], norms[order]
        self.uses = np.zeros((len(ids), width), dtype=np.int32)
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.uses[np.repeat(place, sizes), terms] = uses
        shared = np.zeros(len(ids), dtype=np.int64)  # terms at the start that a path has in common with the one before
        for i in range(1, len(order)):
            above, own = (terms[starts[d] : starts[d + 1]] for d in (order[i - 1], order[i]))
            size = min(len(above), len(own))
            differ = np.flatnonzero(above[:size] != own[:size])
            shared[i] = differ[0] if len(differ) else size
        self.ranges, self.children = [(0, len(ids))], []
        for a, b in self.ranges:  # grows while branches are added
            cuts = self._forks(shared, a, b) if b - a > LEAF else []
            self.children.append(list(range(len(self.ranges), len(self.ranges) + max(0, len(cuts) - 1))))
            self.ranges += zip(cuts[:-1], cuts[1:], strict=True)
        self.most = np.zeros((len(self.ranges), width), dtype=np.int32)
        for i in range(len(self.ranges) - 1, -1, -1):
            below = self.most[self.children[i]] if self.children[i] else self.uses[slice(*self.ranges[i])]
            self.most[i] = below.max(axis=0)
        self.least = np.array([self.norms[a:b].min() for a, b in self.ranges])

    @staticmethod
    def _forks(shared: np.ndarray, a: int, b: int) -> list[int]:
        """Where the branches below documents a to b start and end; small neighbours stay together."""
        inside = shared[a + 1 : b]
        cuts, last = [a], a
        for fork in [*(np.flatnonzero(inside == inside.min()) + a + 1).tolist(), b]:
            if fork - cuts[-1] > LEAF and last > cuts[-1]:
                cuts.append(last)
            last = fork
        return [*cuts, b]

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int, best: list[tuple[int, int]]) -> None:
        """Put the documents that score highest into `best`, a heap of (score, minus id) with up to `count` entries."""
        bounds = impact(self.most[:, terms].astype(np.int64), self.least[:, None]) @ weights
        waiting = [0]
        while waiting:
            branch = waiting.pop()
            floor = best[0][0] if len(best) == count else 1
            if bounds[branch] < floor:
                continue
            if self.children[branch]:
                waiting += sorted(self.children[branch], key=bounds.__getitem__)
                continue
            a, b = self.ranges[branch]
            scores = impact(self.uses[a:b][:, terms].astype(np.int64), self.norms[a:b, None]) @ weights
            for i in np.flatnonzero(scores >= floor).tolist():
                entry = (int(scores[i]), -int(self.ids[a + i]))
                if len(best) < count:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _search_block(block: list[tuple[object, Counter]], docs: DataFrame, count: int, tables: WorkTables) -> DataFrame:
    """The best documents of one block of queries: query (its number in the block), id and score."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in block for term in terms}))}
    reduce = text_function(lambda texts: count_terms(texts, vocabulary), "n long, terms array<int>, uses array<int>")
    vectors = tables.keep(docs.select("id", reduce("text").alias("v")).select("id", "v.*").filter("n > 0"))
    total = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row per term of the block
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for row in held:
        frequency[row["term"]] = row["count"]
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    n_documents, n_terms = total["documents"], total["terms"]
    weigh = lambda uses: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(uses) + 1)))
    asked = []
    for _, terms in block:
        numbers = np.array([vocabulary[term] for term in terms], dtype=np.int64)
        asked.append((rank[numbers], np.array([n * weigh(frequency[i]) for i, n in zip(numbers, terms.values(), strict=True)], dtype=np.int64)))
    size = max(LEAF, min(TREE_DOCUMENTS, TREE_CELLS // max(1, len(vocabulary))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in block]
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start : start + size]
                sizes = part["terms"].map(len).to_numpy()
                terms, uses = rank[np.concatenate(part["terms"].tolist())], np.concatenate(part["uses"].tolist())
                order = np.lexsort((terms, np.repeat(np.arange(len(part)), sizes)))
                norms = 100 - 25 + 25 * part["n"].to_numpy() * n_documents // n_terms
                tree = DocumentTree(part["id"].to_numpy(), norms, terms[order], uses[order], sizes, len(vocabulary))
                for (numbers, weights), own in zip(asked, best, strict=True):
                    tree.search(numbers, weights, count, own)
        rows = [(query, -id_, score) for query, own in enumerate(best) for score, id_ in own]
        yield pd.DataFrame(rows, columns=["query", "id", "score"]).astype("int64")

    return vectors.filter(F.size("terms") > 0).select("id", "n", "terms", "uses").mapInPandas(search, "query long, id long, score long")


def search(queries: DataFrame, docs: DataFrame, count: int = 20, query_key: str = "item_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The `count` documents that score highest for each query, with a score above 0.

    Returns the query's key, rank (from 1), the document's key (a whole number) and
    score; equal scores are ranked by ascending key.  Both tables have a column `text`;
    null and empty texts match nothing.  Repeated queries are ranked each on its own,
    repeated documents each take a place.
    """
    spark = docs.sparkSession
    tables, results = WorkTables(spark, "lexical-search"), WorkTables(spark, "lexical-ranks")
    docs = docs.filter(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    key_field = queries.select(F.col(query_key).alias(query_key)).schema[0]
    ranked = None
    for block in query_blocks(queries, query_key, text):
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = _search_block(block, docs, count, tables).withColumn("rank", place).filter(F.col("rank") <= count)
        names = spark.createDataFrame([(i, id_) for i, (id_, _) in enumerate(block)], f"query long, {query_key} {key_field.dataType.simpleString()}")
        best = results.keep(best.join(F.broadcast(names), "query").select(query_key, "rank", F.col("id").alias(key), "score"))
        ranked = best if ranked is None else ranked.union(best)
    tables.drop()
    if ranked is None:
        return spark.createDataFrame([], f"{query_key} {key_field.dataType.simpleString()}, rank int, {key} long, score long")
    return ranked
