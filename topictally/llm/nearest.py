"""Exact nearest vectors by inner product with the threshold algorithm.

Candidates are dealt into blocks. In a block each dimension has a list of the vectors
sorted by that component. For a query the lists are read from their better end, all to
the same depth; vectors met are scored in full. What no list has shown yet scores at most
the sum of the query's components times the values at that depth. When this bound can't
reach the kth score the block is done.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and queries that meet it in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def threshold_top(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best vectors whose id isn't ``own``; equal scores go to the smaller id.

    ``lists`` holds, per dimension, the positions of the vectors in ascending order of that component.
    """
    used = np.flatnonzero(query)
    rising, weight = query[used] < 0, query[used]
    scores, met = np.zeros(len(ids), np.int64), ids == own
    seen, depth, step = np.zeros(0, np.int64), 0, 16
    while depth < len(ids):
        end = min(depth + step, len(ids))
        low, high = lists[depth:end, used[rising]], lists[len(ids) - end : len(ids) - depth, used[~rising]]
        fresh = np.zeros(len(ids), bool)
        fresh[low.ravel()] = fresh[high.ravel()] = True
        fresh = np.flatnonzero(fresh & ~met) if len(used) else np.flatnonzero(~met)
        met[fresh] = True
        scores[fresh] = vectors[fresh] @ query
        seen = np.concatenate([seen, fresh])
        depth, step = end, step * 2
        if len(seen) >= k:
            kth = np.partition(scores[seen], len(seen) - k)[len(seen) - k]
            seen = seen[scores[seen] >= kth]
            last = np.where(rising, vectors[lists[end - 1, used], used], vectors[lists[len(ids) - end, used], used])
            if last @ weight < kth:
                break
    best = seen[np.lexsort((ids[seen], -scores[seen]))][:k]
    return best, scores[best]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(queries) or not len(candidates):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    vectors, ids = np.stack(candidates["vector"]), candidates["vec_id"].to_numpy()
    lists = np.argsort(vectors, 0, kind="stable")
    parts = []
    for own, query in zip(queries["vec_id"], queries["vector"]):
        best, scores = threshold_top(vectors, ids, lists, query, own, k)
        parts.append(pd.DataFrame({"query_id": own, "vec_id": ids[best], "score": scores}))
    return pd.concat(parts)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for every query.

    ``vectors`` has (vec_id, embedding). Components x count as floor(scale * x). Vectors
    that are null or empty, or hold a null or a non-finite component, take no part; nor do
    rows without an id. Vectors meet only those of the same length. Rows with the query's
    id are its own and never among its results; a repeated query is answered once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~unfit)
    candidates = fit.select("vec_id", whole.alias("vector"), F.size("embedding").alias("width"))
    queries = fit.where(is_query).select("vec_id", whole.alias("vector"), F.size("embedding").alias("width")).dropDuplicates(["vec_id"])
    blocks = max(1, -(-candidates.count() // BLOCK_VECTORS))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows in blocks by a hash of their id, each beside every block of the other side."""
        numbered = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("bigint")))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))))

    left = dealt(queries, "part", parts, "block", blocks).groupBy("width", "part", "block")
    right = dealt(candidates, "block", blocks, "part", parts).groupBy("width", "part", "block")
    found = left.cogroup(right).applyInPandas(lambda q, c: _search(q, c, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
