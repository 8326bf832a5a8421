"""Exact top-k inner-product search with Fagin's threshold algorithm.

Queries and candidates meet in blocks.  A block of candidates keeps one list per dimension, sorted by
value.  A query reads the lists from their better end, scores what it meets, and stops once no unread
vector can beat its kth score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CANDIDATES = 32_768
_QUERIES = 2_048


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a null vector or one with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def threshold_search(query: np.ndarray, vectors: np.ndarray, ascending: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` that may hold the query's k best scores, ties included, and their scores.

    ``ascending`` holds, per dimension, the rows in order of their value.
    """
    count = len(vectors)
    used = np.flatnonzero(query)
    seen = np.zeros(count, bool)
    rows, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    begin, depth = 0, max(k, count // 16)
    while True:
        depth = min(depth, count)
        fresh = np.zeros(count, bool)
        bound = 0
        for d in used:
            better = ascending[d, ::-1] if query[d] > 0 else ascending[d]
            fresh[better[begin:depth]] = True
            bound += query[d] * vectors[better[depth - 1], d]
        if not len(used) or depth == count:
            fresh[:] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        rows = np.concatenate([rows, new])
        scores = np.concatenate([scores, vectors[new] @ query])
        kth = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        if len(rows) == count or kth > bound:
            return rows[scores >= kth], scores[scores >= kth]
        begin, depth = depth, depth * 2


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each query its ``k`` other rows of highest integer inner product: query_id, rank, key, score.

    ``vector`` holds whole numbers whose products sum to less than 2**53.  Ties go to the smaller key.  Null vectors
    and null keys take no part, vectors of another length than the query's do not match it, and repeated
    rows count each.  Fewer than ``k`` rows come back where fewer candidates exist.
    """
    usable = F.col("id").isNotNull() & F.col("v").isNotNull()
    candidates = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(usable)
    asked = queries.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(usable)
    columns = max(1, -(-candidates.count() // _CANDIDATES))
    lines = max(1, -(-asked.count() // _QUERIES))

    def blocks(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        ).withColumn("size", F.size("v"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            # Whole numbers stay exact in double precision, which multiplies faster.
            matrix, ids = np.array(found.v.tolist(), np.float64), found.id.to_numpy()
            ascending = np.argsort(matrix, axis=0, kind="stable").T.copy()
            for query, vector_ in zip(wanted.id, wanted.v):
                rows, scores = threshold_search(np.array(vector_, np.float64), matrix, ascending, k + 1)
                other = ids[rows] != query
                rows, scores = rows[other], scores[other]
                best = np.lexsort((ids[rows], -scores))[:k]
                out += [(query, ids[rows[i]], int(scores[i])) for i in best]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    keys = ["column", "line", "size"]
    near = (
        blocks(candidates, "column", columns, "line", lines).groupBy(*keys)
        .cogroup(blocks(asked, "line", lines, "column", columns).groupBy(*keys))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
