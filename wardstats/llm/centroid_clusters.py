"""Clusters of vectors around centroids, in exact integer arithmetic.

Each vector's distances to a few fixed vectors, the pivots, are stored once. By
the triangle inequality, the difference between a vector's and a centroid's
distance to a pivot is a lower bound of their own distance. In each round the
bounds rule out most centroids, and only the others are compared with the vector
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, slices
from wardstats.sources.tables import read_table

#: Components of a vector, and integer steps per unit.
WIDTH, STEPS = 64, 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
PIVOTS = 6
#: Components beyond this have no squared distance that fits in 64 bits.
LARGEST = 1 << 27
BATCH_ROWS = 4096


def _lowest_hashes(vectors: DataFrame, seed: int, n: int) -> list[list[int]]:
    """The ``n`` vectors whose ids have the smallest hashes, in the order of these."""
    named = vectors.where("vec_id is not null").withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    return [r.vector for r in named.orderBy("hash", "vector").limit(n).collect()]


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def integer_vectors(embeddings: DataFrame, width: int = WIDTH, steps: int = STEPS) -> DataFrame:
    """vec_id and vector of the rows with ``width`` finite components, each as floor(steps * x)."""
    usable = F.size("embedding") == width
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * steps) < LARGEST, F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("long"))
    kept = embeddings.where(usable).where(F.forall("embedding", fits))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def with_pivots(vectors: DataFrame, pivots: list[list[int]]) -> DataFrame:
    """The vectors and their distances to the pivots."""
    points = np.array(pivots, np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            rows = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            apart = np.sqrt(np.stack([_squared(rows, p) for p in points], axis=1).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apart), pa.list_(pa.float64()))], ["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>")


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and exact squared distance of each row's nearest centroid, and how many distances that took.

    Of equally near centroids the one with the smallest number counts.
    """
    from_pivots = np.sqrt(np.stack([_squared(centroids, p) for p in pivots], axis=1).astype(np.float64))
    bounds = np.abs(to_pivots[:, None, :] - from_pivots[None, :, :]).max(axis=2)
    # Rounding of the roots must not rule out a centroid that is as near.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    first = bounds.argmin(axis=1)
    best, distance, measured = first.copy(), np.empty(len(rows), np.int64), len(rows)
    for c in range(len(centroids)):
        own = first == c
        distance[own] = _squared(rows[own], centroids[c])
    for c in range(len(centroids)):
        open_rows = np.flatnonzero((bounds[:, c] <= distance) & (first != c))
        found = _squared(rows[open_rows], centroids[c])
        nearer = (found < distance[open_rows]) | (found == distance[open_rows]) & (c < best[open_rows])
        best[open_rows[nearer]], distance[open_rows[nearer]] = c, found[nearer]
        measured += len(open_rows)
    return best, distance, measured


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("vector", "to_pivots"))


def move_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The floored means of the vectors nearest to each centroid; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            rows, to_pivots = _arrays(batch)
            cluster, _, _ = nearest(rows, to_pivots, centroids, pivots)
            for c in np.unique(cluster).tolist():
                own = rows[cluster == c]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.shape[1], c)), pa.array(np.arange(rows.shape[1])), pa.array(own.sum(axis=0)), pa.array(np.full(rows.shape[1], len(own)))], ["cluster", "place", "total", "n"])

    sums = table.mapInArrow(add, "cluster long, place long, total long, n long").groupBy("cluster", "place")
    moved = centroids.copy()
    for r in sums.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Assign each usable vector to the nearest of ``clusters`` centroids after so many rounds.

    Returns vec_id, cluster, the squared ``distance`` and the centroid, for each
    row of ``embeddings`` with vec_id and embedding. Rows with a NULL or another
    number of components, with one that is NULL, not finite or too large for
    exact 64-bit distances, are left out. With fewer vectors than ``clusters``
    there are as many centroids as vectors. A vector with a NULL vec_id is assigned but
    no first centroid; repeated rows count as often as they occur.
    """
    vectors = integer_vectors(embeddings)
    first = _lowest_hashes(vectors, seed, clusters)
    result = "vec_id long, cluster int, distance long, centroid array<long>"
    if not first:
        return embeddings.sparkSession.createDataFrame([], result)
    picked = _lowest_hashes(vectors, seed + 1, PIVOTS)
    table = keep_table(with_pivots(vectors, picked), "pivot-distances")
    centroids, pivots = np.array(first, np.int64), np.array(picked, np.int64)
    for _ in range(rounds):
        centroids = move_centroids(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            cluster, distance, _ = nearest(*_arrays(batch), centroids, pivots)
            columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(list(centroids[cluster]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance", "centroid"])

    return table.mapInArrow(assign, result)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the embeddings table, with each cluster's and the whole inertia."""
    found = keep_table(cluster_vectors(read_table(spark, root, "embeddings")), "clusters")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"), F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256"))
    inertia = F.lit(found.agg(F.try_sum("distance")).first()[0]).cast("long")
    return found.drop("centroid").join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
