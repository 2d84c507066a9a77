"""Clustering of integer vectors around centroids, with a vantage-point tree over the centroids.

Each round builds a tree over the present centroids and sends it to all tasks; it is as small as
the centroids are few. A node has one centroid as its vantage point and parts the others by their
distance to it. A vector searches best first: it opens the node that could hold the nearest
centroid, until no unopened node can hold one as near as the best so far. A node at exactly that
distance is still opened, since it may tie with a smaller number. Every vector has a queue of its
own, and numpy takes all vectors of a batch one node further at a time.

Distances are exact integers. Only the bounds use square roots, and these are rounded down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.session import materialize

LEAF = 4  # centroids that are compared one by one
BATCH = 4096  # vectors that search at the same time
ROUNDING = 1e-12
EXACT = 1 << 27  # below this, squared distances of 64 components fit 64 bits


@dataclass
class Node:
    """``members`` are compared one by one; the rest lies below ``children``, each with the least and
    the greatest distance of its centroids to the vantage point, the only member."""

    members: np.ndarray
    children: list[tuple[int, float, float]]


def _integers(vectors: np.ndarray) -> np.ndarray:
    """64-bit integers, or Python's own where squares could be too large for these."""
    return vectors.astype(object) if len(vectors) and np.abs(vectors).max() >= EXACT else vectors


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return (apart * apart).sum(axis=1)


class CentroidTree:
    """Finds the nearest of some centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = _integers(centroids)
        self.nodes: list[Node] = []
        self._build(np.arange(len(centroids)))

    def _build(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        node = Node(numbers, [])
        self.nodes.append(node)
        if len(numbers) > LEAF:
            node.members, others = numbers[:1], numbers[1:]
            far = np.sqrt(squared_distances(self.centroids[others], self.centroids[numbers[0]]).astype(float))
            order = np.argsort(far, kind="stable")
            for half in np.array_split(order, 2):
                node.children.append((self._build(np.sort(others[half])), far[half].min(), far[half].max()))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        vectors = _integers(vectors)
        exact = object if object in (vectors.dtype, self.centroids.dtype) else np.int64
        number = np.full(len(vectors), len(self.centroids))
        distance = np.full(len(vectors), 1 << 400 if exact is object else np.iinfo(np.int64).max, dtype=exact)
        reach = np.full(len(vectors), np.inf)  # distance of the best so far
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        while True:
            first = bound.argmin(axis=1)
            least = bound[np.arange(len(bound)), first]
            open_ = np.flatnonzero(np.isfinite(least) & (least <= reach))
            if not len(open_):
                return number, distance
            for at in np.unique(first[open_]):
                rows = open_[first[open_] == at]
                node = self.nodes[at]
                for member in node.members:
                    found = squared_distances(vectors[rows], self.centroids[member])
                    best = distance[rows]
                    better = (found < best) | ((found == best) & (member < number[rows]))
                    number[rows[better]], distance[rows[better]] = member, found[better]
                reach[rows] = np.sqrt(distance[rows].astype(float)) * (1 + ROUNDING)
                for child, near, far in node.children:
                    away = np.sqrt(found.astype(float))
                    apart = np.maximum(near - away, away - far) - ROUNDING * (away + far)
                    bound[rows, child] = np.maximum(apart, least[rows])
                bound[rows, at] = np.inf


def quantized(embedding: Column, scale: int, size: int) -> Column:
    """Components as ``floor(scale * x)``; null unless there are ``size`` of them, all finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = embedding.isNotNull() & (F.size(embedding) == size) & finite
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, tree: CentroidTree, size: int) -> dict[int, tuple[int, list[int]]]:
    """For each centroid with vectors: how many are nearest to it, and the sums of their components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(tree.centroids), size + 1), np.int64)
        for batch in batches:
            rows = _vectors(batch, size)
            for start in range(0, len(rows), BATCH):
                part = rows[start : start + BATCH]
                number, _ = tree.nearest(part)
                np.add.at(sums, number, np.column_stack([np.ones(len(part), np.int64), part]))
        used = np.flatnonzero(sums[:, 0])
        places = np.tile(np.arange(size + 1), len(used))
        columns = [np.repeat(used, size + 1), places, sums[used].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "place", "total"])

    parts = vectors.select("v").mapInArrow(add_up, "cluster bigint, place bigint, total bigint")
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # one row for each component of a centroid
        found.setdefault(row["cluster"], [0] * (size + 1))[row["place"]] = row["total"]
    return {cluster: (n, sums) for cluster, (n, *sums) in found.items()}


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, scale: int = 256, size: int = 64, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    The centroids start as the vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest. A round
    assigns every vector to the nearest centroid, ties to the smaller number, and moves every centroid
    that has vectors to their mean, rounded down. Returns ``vec_id, cluster, distance`` (squared) after
    one more assignment, and the centroids.

    Vectors that are null, of another length, or hold a null or non-finite component take no part.
    Fewer than ``k`` vectors give fewer centroids. Repeated rows count as often as they come, and other
    columns are left out. A distance that needs more than 64 bits is an error.
    """
    usable = vectors.select("vec_id", quantized(F.col("embedding"), scale, size).alias("v")).filter(F.col("v").isNotNull())
    usable = materialize(usable, "cluster-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = usable.select(order.alias("hash"), "v").orderBy("hash", "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        for number, (n, sums) in _sums(usable, CentroidTree(centroids), size).items():
            centroids[number] = [total // n for total in sums]
    tree = CentroidTree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                number, distance = tree.nearest(_vectors(part, size))
                columns = [part["vec_id"], pa.array(number, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    key = usable.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(assign, f"vec_id {key}, cluster int, distance bigint"), centroids


def cluster_report(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the summed distances of each vector's cluster and of all, and the digest of
    the cluster's centroid as comma-joined integers."""
    assigned = materialize(assigned, "clusters")
    # One row for each centroid, so both tables below are small whatever the input.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r["inertia"] for r in sums)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(r["cluster"], r["inertia"], total, digests[r["cluster"]]) for r in sums]
    about = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
