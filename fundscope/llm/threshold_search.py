"""Exact top-k search by inner product with the threshold algorithm.

The vectors are dealt into blocks. A block keeps, for every dimension, its vectors in order
of that component. A query walks down the lists of its own dimensions, from the top where
its weight is positive and from the bottom where it is negative, and scores every vector it
meets. No unmet vector can score more than the query against the components at the present
depth; once that bound is below the k-th best score, the block is done. The best k of each
block then meet in one ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
QUERY_BLOCK = 2048  # queries that one task holds at a time
SCALE = 1024


class SortedLists:
    """A block of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.repeated = len(np.unique(ids)) < len(ids)
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()  # ascending, by dimension
        self.sorted = np.sort(vectors, axis=0).T.copy()

    def top(self, query: np.ndarray, own: int | None, k: int) -> list[tuple[int, int]]:
        """The k highest ``(score, id)``, ties to the smaller id, without the id ``own``.
        An id with several vectors counts once, with its best score."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        if not len(dims):
            met = np.arange(n)
            return self._best(met, np.zeros(n), own, k)
        up = query[dims] > 0
        seen = np.zeros(n, dtype=bool)
        met, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        depth, step = 0, max(2 * k // len(dims), 4)
        while depth < n:
            end = min(n, depth + step)
            below = np.concatenate([self.order[dims[up], n - end : n - depth].ravel(), self.order[dims[~up], depth:end].ravel()])
            fresh = np.unique(below[~seen[below]])
            seen[fresh] = True
            met = np.concatenate([met, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            at = np.where(up, self.sorted[dims, n - end], self.sorted[dims, end - 1])
            depth, step = end, step * 2
            # One more id than k, as the query's own may be among them. A tie could still go to a smaller id.
            each = self._by_id(self.ids[met], scores)[1]
            if len(each) > k and at @ query[dims] < np.partition(each, -k - 1)[-k - 1]:
                break
        return self._best(met, scores, own, k)

    def _by_id(self, ids, scores):
        """Each id once, with its best score."""
        if not self.repeated:
            return ids, scores
        order = np.lexsort((-scores, ids))
        ids, first = np.unique(ids[order], return_index=True)
        return ids, scores[order][first]

    def _best(self, met, scores, own, k):
        ids, scores = self._by_id(self.ids[met], scores)
        if own is not None:
            ids, scores = ids[ids != own], scores[ids != own]
        best = np.lexsort((ids, -scores))[:k]
        return list(zip(scores[best].astype(np.int64).tolist(), ids[best].tolist()))


def quantized(embedding: Column) -> Column:
    """Components as ``floor(1024 * x)``; null where the vector holds a null or is not finite."""
    usable = embedding.isNotNull() & F.forall(
        embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each id of ``vectors`` (``vec_id``, ``embedding``) with a row where ``is_query`` holds,
    the ``k`` best other ids by integer inner product: ``query_id, rank, vec_id, score``.

    Only vectors of the same length are compared. Vectors that are null or hold a null or non-finite
    component take no part. Ties go to the smaller id. Rows without an id take no part. Fewer
    than ``k`` other ids give fewer results. Repeated rows count once; if the rows of an id
    differ, the best score between any row of the query and any row of the other id counts.
    """
    usable = vectors.select("vec_id", quantized(F.col("embedding")).alias("v"), is_query.alias("asks")).filter(
        F.col("v").isNotNull() & F.col("vec_id").isNotNull()
    )
    n = usable.count()
    blocks = max(1, -(-n // BLOCK_VECTORS))
    # The stated queries meet every block, a bounded number of them at a time.
    asking = usable.filter("asks")
    parts = max(1, -(-asking.count() // QUERY_BLOCK))
    cell = F.struct(F.size("v").alias("length"), F.col("block"), F.col("part"))
    placed = usable.select(
        "vec_id", "v", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks).cast("bigint")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    ).unionByName(
        asking.select(
            "vec_id", "v", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
        )
    ).withColumn("cell", cell)

    def search(batches: pa.Table) -> pa.Table:
        asks = batches["asks"].to_numpy(zero_copy_only=False) if batches.num_rows else np.empty(0, bool)
        ids = batches["vec_id"].to_numpy()
        flat = batches["v"].combine_chunks().flatten().to_numpy()
        rows = flat.reshape(len(ids), len(flat) // max(1, len(ids)))
        # Sums of products below 2**53 are exact as floats, which multiply much faster.
        if not rows.size or float(np.abs(rows).max()) ** 2 * rows.shape[1] < 1 << 53:
            rows = rows.astype(float)
        found = []
        if not asks.all():
            lists = SortedLists(ids[~asks], rows[~asks])
            queries = {(own, query.tobytes()): query for own, query in zip(ids[asks].tolist(), rows[asks])}
            for (own, _), query in queries.items():
                found += [(own, vec, score) for score, vec in lists.top(query, own, k)]
        query_id, vec_id, score = (np.array([f[i] for f in found], dtype=np.int64) for i in range(3))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    best = placed.select("cell", "vec_id", "v", "asks").groupBy("cell").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    # Dealt by query once, for both the best score of each id and the ranking.
    best = best.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
