"""Exact top-k search by inner product with the threshold algorithm.

Every dimension of a shard of vectors is a list sorted by value.  All lists are read in step, from
the top where the query's component is positive and from the bottom where it is negative.  Each vector
met gets its full score at once; reading stops when the score of an imagined vector that has the
values at the present depth in all lists cannot reach the k-th best score.  A tie at the bound reads on, so
equal scores always go to the smaller id.

Candidates and queries are dealt into blocks of bounded size and every pair of blocks is one group; each
returns its own best k, and the best k of those are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.sources.tables import read_table

#: Vectors of a shard and queries of a block, on average.
SHARD_ROWS, QUERY_ROWS = 4096, 512
FIRST_DEPTH = 64
#: The largest double that fits a long.
LARGEST = float(2 ** 63 - 1024)


def threshold_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its best ``k`` vectors; ``ids`` ascend, and ``own`` are the queries' ids."""
    n = len(vectors)
    order = np.argsort(-vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    scores, seen = np.full((len(queries), n), -np.inf), np.zeros((len(queries), n), bool)
    active, top, depth = np.arange(len(queries)), 0, min(FIRST_DEPTH, n)
    while active.size:
        wanted, met = queries[active], np.zeros((len(active), n), bool)
        for d in range(vectors.shape[1]):
            met[np.ix_(wanted[:, d] > 0, order[top:depth, d])] = True
            met[np.ix_(wanted[:, d] < 0, order[n - depth:n - top, d])] = True
            if depth == n:
                met[:] = True
        new = met & ~seen[active]
        columns = np.flatnonzero(new.any(axis=0))
        full = np.where(new[:, columns] & (ids[columns] != own[active, None]), wanted @ vectors[columns].T, scores[np.ix_(active, columns)])
        scores[np.ix_(active, columns)] = full
        seen[active] |= met
        if depth == n:
            break
        bound = np.maximum(wanted, 0) @ lists[depth - 1] + np.minimum(wanted, 0) @ lists[n - depth]
        kth = np.partition(scores[active], n - k, axis=1)[:, n - k] if k < n else np.full(len(active), -np.inf)
        active, top, depth = active[bound >= kth], depth, min(2 * depth, n)
    best = []
    for row in scores:
        least = np.partition(row, n - k)[n - k] if k < n else -np.inf
        found = np.flatnonzero((row >= least) & (row > -np.inf))
        found = found[np.argsort(-row[found], kind="stable")][:k]
        best.append((found, row[found]))
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query row with every other row.

    ``vectors`` has ``vec_id`` and ``embedding``; components become ``floor(scale * x)``, so scores are exact
    integers up to 2**53, above that rounded, and at most those of a long.  Rows without id or vector, or with a null or non-finite component, take no part;
    of rows that repeat an id, the one with the smallest vector counts.  Only vectors of equal length are
    compared, and a query with fewer than ``k`` partners gets them all.  Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
            .select("vec_id", is_query.alias("asks"), F.size("embedding").alias("width"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    n_rows, n_asks = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, parts = -(-n_rows // SHARD_ROWS) or 1, -(-n_asks // QUERY_ROWS) or 1
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "width", "v", F.lit(False).alias("asks"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(parts).alias("part"))
    queries = rows.where("asks").select("vec_id", "width", "v", "asks", every(shards).alias("shard"), F.pmod(place, F.lit(parts)).cast("int").alias("part"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        asks = group["asks"].to_numpy()
        matrix, ids = np.stack(group["v"].to_numpy()).astype(np.float64), group["vec_id"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        found = threshold_search(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k)
        return pd.DataFrame({"query_id": np.repeat(ids[asks], [len(x) for x, _ in found]),
                             "vec_id": ids[~asks][np.concatenate([x for x, _ in found])],
                             "score": np.clip(np.concatenate([s for _, s in found]), -LARGEST, LARGEST).astype(np.int64)})

    best = candidates.union(queries).groupBy("width", "shard", "part").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
