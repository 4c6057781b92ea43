"""Centroid clustering of integer vectors by scalar lookup tables.

Vectors are rounded to small integers, so few values occur. In every round a task tabulates, for
each dimension and centroid, the squared difference to each value that occurs; the distances of all
vectors are then sums of looked-up numbers. All numbers are whole, so results do not depend on how
the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import saved, ship_package

# Rounded components must lie within this distance of 0, so that squared distances fit a long.
LARGEST = 1 << 26

# Vectors measured at once.
ROWS = 8_192


def rounded_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """`id` and `vector` (floor(scale * x) of each component) of the rows that take part: those with
    an id and exactly `dimensions` components, none null, infinite, not a number, or out of range."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) == dimensions) & usable)
    return kept.select(F.col(id_col).alias("id"), scaled.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids come first by SHA-256 with the seed."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(clusters).collect()], dtype=np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equally near ones) and squared distance of every vector."""
    distance = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        low = column.min()
        occurs = np.zeros(column.max() - low + 1, dtype=bool) if column.max() - low < 16 * len(column) else None
        if occurs is None:
            values, place = np.unique(column, return_inverse=True)
        else:
            # The values span little: mark those that occur instead of sorting.
            occurs[column - low] = True
            values, place = np.flatnonzero(occurs) + low, (np.cumsum(occurs) - 1)[column - low]
        table = (values[:, None] - centres) ** 2
        distance += table[place]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster]


def measured(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of a task's rows, some at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)
            yield part.column(0), vectors, *nearest(vectors, centroids)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays.

    A task sends one row per cluster and dimension, so a cluster with most vectors weighs no
    more than any other.
    """
    shape = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(shape[0], dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for _, rows, cluster, _ in measured(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            count += np.bincount(cluster, minlength=shape[0])
            total[found] += np.add.reduceat(rows[order], first, axis=0)
        place = np.flatnonzero(np.repeat(count, shape[1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(np.repeat(count, shape[1])[place]), pa.array(total.reshape(-1)[place])],
            names=["place", "n", "total"],
        )

    found = vectors.mapInArrow(sums, "place long, n long, total long").groupBy("place")
    mean = found.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
    moved = centroids.reshape(-1).copy()
    moved[mean["place"].to_numpy()] = mean["total"].to_numpy() // mean["n"].to_numpy()
    return moved.reshape(shape)


def cluster_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    dimensions: int = 64, scale: int = 256, clusters: int = 40, rounds: int = 5, seed: int = 2,
) -> DataFrame:
    """Cluster vectors after rounding their components to floor(scale * x).

    Returns per vector that takes part (see `rounded_vectors`) its id, `cluster`, squared `distance`
    to the centroid, `cluster_inertia` and `inertia` (distances summed over the cluster and over
    all; null if a sum exceeds a long), and `centroid`, the centroid's components. Fewer vectors
    than clusters give as many clusters as vectors; repeated rows count each.
    """
    ship_package(rows.sparkSession)
    vectors = rounded_vectors(rows, id_col, vector_col, dimensions, scale)
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in measured(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    assigned = saved(vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    summed = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("part"))
    # One row per cluster, so a window over all of them is small.
    whole = F.sum("part").over(Window.partitionBy(F.lit(1)))
    totals = summed.select("cluster", F.expr("try_cast(part as long)").alias("cluster_inertia"), whole.alias("whole"))
    centres = rows.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    known = totals.join(F.broadcast(centres), "cluster")
    return assigned.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", F.expr("try_cast(whole as long)").alias("inertia"), "centroid"
    )
