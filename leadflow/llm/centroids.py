"""Group vectors around centroids (k-means) in whole numbers, so that results are exact.

In every round, the centroids are arranged as a vantage-point tree and broadcast.  A vector visits
the tree's balls from the nearest on and leaves out those that cannot hold its nearest centroid."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.session import stored

# Components below this bound have squared distances that fit into 64 bits.
LARGEST = 1 << 27
LEAF = 4


class VantageTree:
    """Centroids in nested halves around vantage points.

    A node measures the distance to its vantage point, which is a centroid itself.  The other
    centroids below it are cut into a near and a far half, each with the least and greatest distance
    from that point."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple[list[int], list[tuple[float, float, int]]]] = []
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append((members.tolist(), []))
            return number
        point, others = members[0], members[1:]
        away = np.sqrt(_squares(self.centroids[others], self.centroids[point]))
        order = np.argsort(away, kind="stable")
        halves: list[tuple[float, float, int]] = []
        self.nodes.append(([int(point)], halves))
        for half in np.array_split(order, 2):
            halves.append((away[half[0]], away[half[-1]], self._grow(others[half])))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the number of its nearest centroid, ties to the smaller, and the squared distance.

        Every vector opens its nearest unopened ball next and stops when that is farther than the best
        centroid so far.  Balls at exactly that distance are opened: they may hold a tie."""
        n = len(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, len(self.centroids))
        least = np.full((n, len(self.nodes)), np.inf)
        least[:, :1] = 0
        rows = np.arange(n)
        while len(rows):
            node = least[rows, :].argmin(axis=1)
            promising = least[rows, node] <= np.sqrt(best[rows])
            rows, node = rows[promising], node[promising]
            for v in np.unique(node):
                here = rows[node == v]
                bound = least[here, v]
                least[here, v] = np.inf
                points, halves = self.nodes[v]
                for c in points:
                    distance = _squares(vectors[here], self.centroids[c])
                    better = (distance < best[here]) | ((distance == best[here]) & (c < number[here]))
                    best[here[better]], number[here[better]] = distance[better], c
                for low, high, child in halves:
                    away = np.sqrt(distance)
                    # The triangle inequality, less what square roots may be off by.
                    gap = np.maximum(away - high, low - away) - 1e-12 * (away + high)
                    least[here, child] = np.maximum(bound, gap)
        return number, best


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, d)


def _assign(tree, d: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _blocks(batches, d):
            number, distance = tree.value.nearest(vectors)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])
    return run


def _sums(tree, d: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in _blocks(batches, d):
            number, _ = tree.value.nearest(vectors)
            clusters, counts = np.unique(number, return_counts=True)
            totals = [vectors[number == c].sum(axis=0) for c in clusters]
            yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(counts), pa.array(totals, pa.list_(pa.int64()))],
                                             names=["cluster", "n", "totals"])
    return run


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Vectors of exactly ``dimensions`` finite components as whole numbers floor(scale * x): (id, v)."""
    v = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(vec_id).alias("id"), v.cast("array<int>").alias("v"))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Per vector its ``cluster``, the squared ``distance`` to its centroid, that distance summed
    over the cluster (``cluster_inertia``) and over all (``inertia``), and the ``centroid``.

    The first centroids are the ``k`` vectors whose ids have the smallest SHA-256 with the seed.
    Each round assigns all vectors and moves every centroid to the floored mean of its vectors; a
    centroid without vectors stays.  Equal distances go to the smaller centroid number.

    Left out are vectors that are null, of another length, or hold a component that is null, not
    finite, or so large (2**27 after scaling) that squared distances would not fit into 64 bits.  Rows
    that repeat an id are vectors of their own.  With fewer than ``k`` vectors there are fewer
    centroids; an empty table gives no rows.

    The driver holds the centroids and their sums, ``k`` rows each; vectors stay where they are read."""
    spark = vectors.sparkSession
    numbers = stored(whole_vectors(vectors, dimensions, scale, vec_id, embedding))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = numbers.orderBy(chance.asc_nulls_last(), "v").limit(k).select("v").collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        moved = (numbers.mapInArrow(_sums(tree, dimensions), "cluster int, n long, totals array<long>")
                 .select("cluster", "n", F.posexplode("totals").alias("at", "total"))
                 .groupBy("cluster", "at").agg((F.sum("total")).alias("total"), F.sum("n").alias("n")).collect())
        centroids = centroids.copy()
        for r in moved:
            centroids[r["cluster"], r["at"]] = r["total"] // r["n"]
        tree.unpersist()
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    schema = T.StructType([numbers.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = stored(numbers.mapInArrow(_assign(tree, dimensions), schema))
    inertia = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    described = spark.createDataFrame(
        [(c, s, sum(inertia.values()), centroids[c].tolist()) for c, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(described), "cluster")
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
