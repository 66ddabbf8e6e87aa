"""Cluster vectors around centroids, with distance bounds from an n-simplex projection.

Every vector's distances to a few pivots are measured once.  Seen over the simplex that the
pivots span, they fix an apex: its place in the pivots' hyperplane and its height above it.  The
Euclidean distance of two apexes is never more than that of the vectors, and with one apex
mirrored below the hyperplane it is never less.  In each round these bounds leave few
centroids for a vector, and only those are compared exactly, in whole numbers.

Assignments never leave the executors.  A round returns one sum for each centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartshare.llm.fixed_point import fixed_point, lists, matrix
from chartshare.llm.staging import staged

PIVOTS = 16
# Pivots lower than this over the others' simplex, as a share of their distance, add only rounding errors.
_LEAST_HEIGHT = 0.01
# Rounding of heights near 0, as a share of the distance to the first pivot.
_SLACK = 1e-5


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((points - other) ** 2).sum(axis=1)


class Simplex:
    """The simplex over some pivots, which turns distances to them into apex coordinates."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        edges = (pivots[1:] - pivots[0]).astype(np.float64)
        self.edge_squares = (edges**2).sum(axis=1)
        self.inverse = np.linalg.inv(np.linalg.cholesky(edges @ edges.T)) if len(edges) else np.empty((0, 0))

    @classmethod
    def over(cls, candidates: np.ndarray) -> Simplex:
        """Use the candidates that rise clearly over the simplex of those before them."""
        simplex = cls(candidates[:1])
        for point in candidates[1:]:
            apex = simplex.apexes(point[None])[0]
            if apex[-1] > _LEAST_HEIGHT * max(np.linalg.norm(apex), 1):
                simplex = cls(np.concatenate([simplex.pivots, point[None]]))
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """One row for each point: its place in the pivots' hyperplane, and its height over it."""
        squares = np.stack([squared_distances(points, pivot) for pivot in self.pivots], axis=1).astype(np.float64)
        place = (squares[:, :1] + self.edge_squares - squares[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (place**2).sum(axis=1), 0))
        return np.column_stack([place, height])


def nearest(
    points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared distance."""
    beside = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(axis=2)
    height, other = apexes[:, -1:], centroid_apexes[:, -1]
    slack = _SLACK * (np.linalg.norm(apexes, axis=1)[:, None] + np.linalg.norm(centroid_apexes, axis=1) + 1)
    at_least = np.sqrt(beside + (height - other) ** 2) - slack
    at_most = np.sqrt(beside + (height + other) ** 2) + slack
    possible = at_least <= at_most.min(axis=1, keepdims=True)
    cluster = np.zeros(len(points), dtype=np.int32)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(points[rows], centroid)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance


def _placed(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch.column(1), simplex.pivots.shape[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(apexes, pa.float64())], names=["id", "point", "apex"])

    return run


def _assigned(simplex: Simplex, centroids: np.ndarray):
    """The nearest centroid of each row of one batch."""
    centroid_apexes = simplex.apexes(centroids)

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = matrix(batch.column(1), centroids.shape[1])
        apexes = matrix(batch.column(2), centroid_apexes.shape[1], np.float64)
        return points, *nearest(points, apexes, centroids, centroid_apexes)

    return assign


def _moved(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; empty ones stay."""
    assign = _assigned(simplex, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            points, cluster, _ = assign(batch)
            for number in np.unique(cluster):
                members = points[cluster == number]
                sums[number, :-1] += members.sum(axis=0)
                sums[number, -1] += len(members)
        number, at = np.indices(sums.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(at), pa.array(sums.reshape(-1))], names=["cluster", "at", "total"])

    parts = placed.mapInArrow(run, "cluster int, at int, total long")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for row in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row["at"]] = row.total
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    column: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    start: Column | None = None,
) -> DataFrame:
    """Assign every vector to a centroid: (key, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components count as floor(``scale`` * x).  The first ``clusters`` vectors in the order of ``start``, by
    default a hash of the key, are the first centroids; equal hashes are ordered by the vectors.  Each of
    ``rounds`` rounds assigns all vectors and moves the centroids to the rounded-down means.  Distances
    are squared; ``inertia`` is their sum.  ``centroid_sha256`` identifies the final centroid.

    Left out are vectors that are null, have another number of components than ``size``, or hold a null, NaN or
    infinite one.  Rows that repeat a key count and return one by one; a null key is kept.  With
    fewer vectors than centroids, each vector starts its own.  An empty table returns no rows.
    """
    spark = vectors.sparkSession
    start = F.sha2(F.col(key).cast("string"), 256) if start is None else start
    points = vectors.where(F.size(column) == size).select(F.col(key).alias("id"), fixed_point(column, scale).alias("point"), start.alias("start"))
    points = points.where("point is not null")
    first = points.orderBy(F.col("start").asc_nulls_last(), "point").limit(max(clusters, PIVOTS)).select("point").collect()
    id_type = vectors.schema[key].dataType.simpleString()
    named = F.col("id").alias(key)
    if not first:
        nothing = "0 as cluster, 0L as distance, 0L as cluster_inertia, 0L as inertia, '' as centroid_sha256"
        return points.limit(0).select(named, *map(F.expr, nothing.split(", ")))
    seeds = np.array([row.point for row in first], dtype=np.int64)
    simplex, centroids = Simplex.over(seeds), seeds[:clusters]
    placed = staged(
        points.select("id", "point").mapInArrow(_placed(simplex), f"id {id_type}, point array<int>, apex array<double>"), "apexes"
    )
    for _ in range(rounds):
        before, centroids = centroids, _moved(placed, simplex, centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    assign = _assigned(simplex, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = staged(placed.mapInArrow(run, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(named, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
