"""Clustering of embeddings around centroids, in exact integer arithmetic, with a LAESA pivot table.

Vectors are scaled and floored to integers once.  Beside each vector the table
keeps its distances to a few fixed pivots.  In every round the triangle
inequality turns differences of pivot distances into a lower bound for each
centroid; only centroids whose bound does not exceed the best distance found so
far receive an exact integer distance.  So all results equal those of a full
comparison, ties going to the centroid with the smaller number.

Tasks send only sums per centroid; what reaches the driver is as large as the
centroids and never grows with the vectors.

Defined results: vectors of another length, or with a component that is null,
not finite or beyond ``LARGEST`` once scaled, are left out.  Repeated rows are
vectors of their own.  With fewer vectors than clusters every vector starts a
cluster; an empty table gives an empty result.  Sums beyond 64 bits are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged

LARGEST = 1 << 27
PIVOTS = 16
# Vectors among which pivots far from each other are chosen.
PIVOT_CANDIDATES = 256
# Rounding of single-precision pivot distances, generously.
ROUNDING = 1e-6
SLICE_ROWS = 8_192


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, the floored components of all usable vectors times ``scale``."""
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return (vectors.where((F.size(vector_column) == components) & usable)
            .select(F.col(id_column).alias("id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def _squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows."""
    return ((vectors - others) ** 2).sum(axis=-1)


def _far_apart(candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct candidates, each as far as possible from those before."""
    chosen, nearest = candidates[:1], _squared(candidates, candidates[0])
    while len(chosen) < count and nearest.any():
        chosen = np.vstack([chosen, candidates[nearest.argmax()]])
        nearest = np.minimum(nearest, _squared(candidates, chosen[-1]))
    return chosen


def _matrix(column: pa.Array, rows: int, kind) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(rows, -1)


def _with_pivot_distances(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], batch.num_rows, np.int64)
            distances = np.sqrt(np.stack([_squared(vectors, p) for p in pivots], axis=1)).astype(np.float32)
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.ListArray.from_arrays(bounds, pa.array(distances.ravel()))], ["id", "vector", "to_pivots"])

    return measure


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of every vector, its squared distance, and how many exact distances that took."""
    of_centroids = np.sqrt(np.stack([_squared(pivots, c) for c in centroids]))
    bounds = np.stack([(np.abs(to_pivots - c) - ROUNDING * (to_pivots + c)).max(axis=1) for c in of_centroids], axis=1)
    first = bounds.argmin(axis=1)
    cluster, best, exact = first.copy(), _squared(vectors, centroids[first]), len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= np.sqrt(best)) & (first != number))
        found = _squared(vectors[rows], centroid)
        better = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = number, found[better]
        exact += len(rows)
    return cluster, best, exact


def _assigned(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            vectors = _matrix(part["vector"], part.num_rows, np.int64)
            yield part, vectors, *nearest_centroids(vectors, _matrix(part["to_pivots"], part.num_rows, np.float64), pivots, centroids)[:2]


def _sums(pivots: np.ndarray, centroids: np.ndarray):
    """Per task, for every centroid: the sum of each component of its vectors and, as a last place, their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, pivots, centroids):
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                totals[number, :-1] += own.sum(axis=0)
                totals[number, -1] += len(own)
        cluster, place = np.indices(totals.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, totals)], ["cluster", "place", "total"])

    return add


def _moved(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: floored means of their vectors; those without vectors stay."""
    sums = table.select("vector", "to_pivots").mapInArrow(_sums(pivots, centroids), "cluster int, place int, total long")
    totals = [[0] * (centroids.shape[1] + 1) for _ in centroids]
    for cluster, place, total in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[cluster][place] = int(total)
    return np.array([[x // of[-1] for x in of[:-1]] if of[-1] else old.tolist() for of, old in zip(totals, centroids)], np.int64)


def _assign(pivots: np.ndarray, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per usable vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and its final ``centroid``.

    Clusters start at the vectors whose ids, after the seed and a colon, have the
    smallest SHA-256; each of ``rounds`` rounds assigns all vectors and moves the
    centroids, and a last assignment gives the result.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    usable = integer_vectors(vectors, id_column, vector_column, components, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(max(clusters, PIVOT_CANDIDATES)).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    candidates = np.array([r["vector"] for r in first], np.int64)
    centroids, pivots = candidates[:clusters], _far_apart(candidates, PIVOTS)
    table = staged(usable.mapInArrow(_with_pivot_distances(pivots), f"id {kind}, vector array<int>, to_pivots array<float>"), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, pivots, centroids)
    assigned = staged(table.mapInArrow(_assign(pivots, centroids), f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}

    def fitting(total: int) -> int | None:
        return total if total < 1 << 63 else None

    found = spark.createDataFrame([(n, fitting(total), fitting(sum(inertia.values())), centroids[n].tolist()) for n, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster, whatever the number of vectors.
    return (assigned.join(F.broadcast(found), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
