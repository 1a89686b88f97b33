"""Exact clustering of integer vectors around a fixed number of centroids.

For two centroids, the points nearer to one of them lie on one side of a plane. With integers,
that plane has an integer normal and threshold, so one inner product tells without rounding which
of the two is nearer. The nearest of ``k`` centroids is found in a tournament of ``k - 1`` such
tests, and only the winner's distance is computed. A point on the plane goes to the centroid with
the smaller number.

Every round reads the vectors once. A task returns one row of sums per centroid, so what travels
does not depend on how many vectors a cluster holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Vectors that a task compares at once.
_BLOCK = 8192


class Bisectors:
    """The planes between every two of the given centroids (integers, one row each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        norms = (centroids * centroids).sum(axis=1)
        self.thresholds = norms[None, :] - norms[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) for every row of ``points``."""
        largest = max(int(np.abs(points).max(initial=0)), int(np.abs(self.centroids).max(initial=0)))
        if 4 * points.shape[1] * largest**2 >= 2**63:
            raise ValueError(f"components as large as {largest} leave the range of exact 64-bit distances")
        winner = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        apart = points - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", apart, apart)


def _blocks(batches: Iterator[pa.RecordBatch], vector: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(start, _BLOCK)
            yield part, part.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def complete_vectors(vectors: DataFrame, width: int, vector: str = "vector") -> DataFrame:
    """Rows whose vector has exactly ``width`` components, none of them null."""
    whole = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull())
    return vectors.where(F.col(vector).isNotNull() & whole)


def first_centroids(vectors: DataFrame, k: int, seed: int, id_col: str = "vec_id", vector: str = "vector") -> np.ndarray:
    """The ``k`` vectors (all, if fewer) whose ids come first in the order of a seeded hash.

    The hash is the SHA-256 of ``<seed>:<id>``, a null id counting as no text. Rows that share an
    id are taken in the order of their vectors.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    first = vectors.select(F.sha2(name, 256).alias("place"), F.col(vector).alias("vector")).orderBy("place", "vector").limit(k)
    return np.array([row.vector for row in first.collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, vector: str = "vector") -> np.ndarray:
    """Every centroid moved to the mean of its vectors, each component rounded down; a centroid
    without vectors stays."""
    k, width = centroids.shape
    planes = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, points in _blocks(batches, vector, width):
            nearest, _ = planes.value.nearest(points)
            order = np.argsort(nearest, kind="stable")
            used, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
            sums[used] += np.add.reduceat(points[order], starts, axis=0) if len(used) else 0
            counts[used] += sizes
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select(vector).mapInArrow(add_up, "cluster long, n long, sums array<long>")
    exact = F.col("total").cast("decimal(20, 0)")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "total")).groupBy("cluster", "place").agg(F.sum(exact), F.sum("n"))
    moved = centroids.copy()
    for cluster, place, total, n in totals.collect():  # one row per component of a centroid
        moved[cluster, place] = int(total) // n
    return moved


def fit_centroids(vectors: DataFrame, k: int, rounds: int, seed: int = 1, id_col: str = "vec_id", vector: str = "vector") -> np.ndarray:
    """``k`` centroids after ``rounds`` of assigning every vector and moving every centroid."""
    centroids = first_centroids(vectors, k, seed, id_col, vector)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids, vector)
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray, id_col: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Rows (id, cluster, distance): the nearest centroid of every vector, at its squared distance."""
    planes = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids))
    added = [StructField("cluster", IntegerType()), StructField("distance", LongType())]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points in _blocks(batches, vector, centroids.shape[1]):
            nearest, distance = planes.value.nearest(points)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], [id_col, "cluster", "distance"])

    chosen = vectors.select(id_col, vector)
    return chosen.mapInArrow(assign, StructType([chosen.schema[id_col], *added]))


def cluster_vectors(
    vectors: DataFrame, width: int, k: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """Rows (id, cluster, distance, cluster_inertia, inertia, centroid), one for each vector.

    ``vector`` holds arrays of integers. Rows where it is null, holds a null or has another length
    than ``width`` take no part. The inertias are the distances summed over the row's cluster and
    over all clusters. Repeated rows each count and each get a row; an empty table gives none.
    Other columns of ``vectors`` are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    whole = complete_vectors(vectors.select(id_col, vector), width, vector)
    centroids = fit_centroids(whole, k, rounds, seed, id_col, vector)
    if not len(centroids):
        centroids = np.zeros((1, width), np.int64)  # no vector will ask for it
    assigned = assign_clusters(whole, centroids, id_col, vector)
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, sums[c], sum(sums.values()), centroids[c].tolist()) for c in sums]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
