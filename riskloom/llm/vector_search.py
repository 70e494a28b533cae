"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks, and every block of queries meets every block of candidates once. In
a block each dimension has its candidates sorted by value. All queries of a block walk all lists at
once, from both ends, since a query wants high values where its own are positive and low ones where
they are negative. Each round scores the candidates met for the first time, for every query still
open, in one product. What has not been met scores at most the sum of the values reached, so a query
is finished when its k-th score is above that sum. The best of all blocks are merged per query.

Vectors are arrays of whole numbers. Null vectors and vectors holding null take no part; shorter
vectors count as filled up with zeros. Equal scores go to the smaller id, and copies of a vector under
other ids each take a place. A query never finds rows of its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.vectors import best_columns, exact, least, matrix, meet


def threshold_search(ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, own: np.ndarray, queries: np.ndarray,
                     k: int, step: int = 8) -> np.ndarray:
    """Scores of each query (rows) with all vectors that can be among its k best; the others stay at the least value.

    ``order`` sorts each dimension of ``vectors``; ``own`` holds the ids of the queries.
    """
    n, dims, none = len(ids), np.arange(vectors.shape[1]), least(vectors.dtype)
    scores = np.full((len(queries), n), none, vectors.dtype)
    best = np.full((len(queries), k), none, vectors.dtype)          # in ascending order
    above, below = np.maximum(queries, 0), np.minimum(queries, 0)
    still, met, depth = np.arange(len(queries)), np.zeros(n, bool), 0
    while len(still):
        reach = min(n, depth + step)
        ends = np.zeros(n, bool)
        ends[order[depth:reach]] = ends[order[n - reach:n - depth]] = True
        new = np.flatnonzero(ends & ~met if len(dims) else ~met)
        met[new] = True
        fresh = queries[still] @ vectors[new].T
        fresh[own[still, None] == ids[new]] = none
        scores[np.ix_(still, new)] = fresh
        both = np.concatenate([best[still], fresh], axis=1)
        best[still] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, both.shape[1] - k:], axis=1)
        if met.all():
            break
        bound = above[still] @ vectors[order[n - reach, dims], dims] + below[still] @ vectors[order[reach - 1, dims], dims]
        still = still[best[still, 0] <= bound]
        depth, step = reach, step * 4
    return scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
          query_rows: int = 32768, candidate_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best candidates."""
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(block):
            block = block.sort_values("id")                         # so that the first of equal scores has the smallest id
            width = max(map(len, [*asked["v"], *block["v"]]))
            vectors, wanted = exact(matrix(block["v"], width), matrix(asked["v"], width))
            ids, own, order = block["id"].to_numpy(), asked["id"].to_numpy(), np.argsort(vectors, axis=0, kind="stable")
            for i in range(0, len(own), 1024):                      # bounds the table of scores
                scores = threshold_search(ids, vectors, order, own[i:i + 1024], wanted[i:i + 1024], k)
                row, at, score = best_columns(scores, k)
                found.append(pd.DataFrame({"query_id": own[i + row], "vec_id": ids[at], "score": score.astype(np.int64)}))
        return pd.concat(found)

    found = meet(usable(queries), usable(candidates), query_rows, candidate_rows).applyInPandas(
        search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
