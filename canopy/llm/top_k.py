"""Exact top-k search by tiled matrix products.

Queries are cut into blocks and candidates into shards of fixed size.  Each
pair of block and shard is one tile: a matrix product, then the best k
candidates of each query within the tile.  The lists of a query are merged
group by group, as a tree, so no task ever holds more than a few lists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024  # queries of a tile
SHARD_ROWS = 8192  # candidates of a tile
MERGED_LISTS = 64  # lists that one step of the merge joins
LONG = np.iinfo(np.int64)


def grid_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Turn each component x into floor(scale * x), and leave out vectors that are null or hold null, NaN or infinity."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(finite).withColumn(vector, F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("double")))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-number vectors; beyond the range of long they end at its limits."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(candidates).T, LONG.min, LONG.max).astype(np.int64)


def _best_of_tile(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        candidates = candidates.sort_values("id", kind="stable")
        sizes = candidates["vector"].map(len).to_numpy() if len(candidates) else np.array([])
        for size, own in queries.groupby(queries["vector"].map(len)) if len(candidates) else ():
            pool = candidates[sizes == size]  # vectors of another length have no inner product
            if pool.empty:
                continue
            ids = pool["id"].to_numpy()
            rows = own["id"].to_numpy()
            scores = products(np.stack(own["vector"]), np.stack(pool["vector"]))
            cut = max(0, len(ids) - k - 1)  # one more than k, as the query itself may be among them
            query, place = np.nonzero(scores >= np.partition(scores, cut, axis=1)[:, cut : cut + 1])
            kept = pd.DataFrame({"query_id": rows[query], "vec_id": ids[place], "score": scores[query, place]})
            kept = kept[kept["query_id"] != kept["vec_id"]]
            kept = kept.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(kept.groupby("query_id").head(k))
        columns = {"query_id": "int64", "vec_id": "int64", "score": "int64"}
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})

    return lambda key, queries, candidates: best(queries, candidates).assign(shard=key[1])


def search(queries: DataFrame, candidates: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Vectors hold whole numbers as doubles (see `grid_vectors`).  A candidate
    with the query's own id is left out; ties go to the smaller id; a query
    with fewer candidates gets them all.  Ids are unique and not null.
    """
    columns = F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")
    queries, candidates = queries.select(*columns), candidates.select(*columns)
    blocks = queries.count() // BLOCK_ROWS + 1
    shards = candidates.count() // SHARD_ROWS + 1
    block, shard = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(shards))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tiles = (
        queries.select("*", block.alias("block"), every(shards).alias("shard"))
        .groupBy("block", "shard")
        .cogroup(candidates.select("*", every(blocks).alias("block"), shard.alias("shard")).groupBy("block", "shard"))
    )
    lists = tiles.applyInPandas(_best_of_tile(k), "query_id long, vec_id long, score long, shard long")
    while True:
        shards = -(-shards // MERGED_LISTS)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGED_LISTS))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
