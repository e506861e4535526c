"""K-means over quantized integer vectors, using lookup tables to compute distances.

Each dimension of a quantized vector has few distinct values, so every iteration precomputes the squared difference
between those values and each centroid. A vector's distances to all centroids are then the sum of one lookup table
row per dimension, with no per-vector multiplication.

The vectors are materialized once and never shuffled: each task returns only partial sums per centroid. All
arithmetic uses integers, so results are deterministic regardless of partitioning or task retries.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.llm.batches import map_batches
from heedwise.workspace import spill

# Limit the size of the centroids, which are serialized with every task, and the distances a task holds in memory.
MAX_CENTROID_COMPONENTS = 1 << 22
DISTANCES_PER_BATCH = 1 << 20

_LONG = np.iinfo(np.int64)
_EXACT_SUM_TYPE = "decimal(38, 0)"


class ClusteringResult(NamedTuple):
    """``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance`` from its centroid.

    ``clusters`` has one row per ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia`` (the sum of its
    members' squared distances), plus the total ``inertia`` across all clusters.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_vectors(
    df: DataFrame,
    dimensions: int,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize each valid row as ``floor(scale * x)`` and materialize the result as ``vec_id`` and ``vector``.

    A valid row has a non-null id and exactly ``dimensions`` components, all non-null and finite. Values are clamped
    to the 64-bit integer range. Duplicate rows are preserved, and other columns are dropped.
    """
    typed = df.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("x"),
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & (F.size("x") == dimensions)
        & F.forall("x", lambda x: F.abs(x) < math.inf)
    )
    quantized = F.transform("x", lambda x: F.floor(x * scale))
    return spill(typed.where(is_valid).select("vec_id", quantized.alias("vector")))


def k_means(
    vectors: DataFrame, num_clusters: int, max_iterations: int, seed: int = 0
) -> ClusteringResult:
    """Cluster the output of :func:`quantize_vectors`, stopping at convergence or after ``max_iterations``.

    With fewer than ``num_clusters`` vectors, one cluster is created per vector. Empty input yields two empty tables.
    """
    centroids = init_centroids(vectors, num_clusters, seed)
    for _ in range(max_iterations):
        centroids, previous_centroids = update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    return assign_clusters(vectors, centroids)


def init_centroids(vectors: DataFrame, num_clusters: int, seed: int = 0) -> np.ndarray:
    """Return the first ``num_clusters`` vectors ordered by SHA-256 of ``<seed>:<vec_id>``, breaking ties by vector."""
    first_row = vectors.select(F.size("vector")).first()
    dimensions = first_row[0] if first_row else 0
    if num_clusters < 1 or num_clusters * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"There must be a cluster, and at most {MAX_CENTROID_COMPONENTS} components in all centroids"
        )
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled_rows = vectors.orderBy(sort_key, "vector").limit(num_clusters).collect()
    return np.array([row.vector for row in sampled_rows], np.int64).reshape(
        len(sampled_rows), dimensions
    )


def update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, rounded down. Empty clusters keep their centroid."""
    schema = f"cluster int, dimension int, total {_EXACT_SUM_TYPE}, size long"
    partial_sums = map_batches(
        vectors.select("vector"), partial(_sum_by_cluster, centroids), schema
    )
    sums = partial_sums.groupBy("cluster", "dimension").agg(
        F.sum("total").alias("total"), F.sum("size").alias("size")
    )
    means = sums.selectExpr(
        "cluster", "dimension", "(total - pmod(total, size)) DIV size"
    ).toArrow()
    cluster, dimension, mean = (column.to_numpy() for column in means.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = mean
    return new_centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> ClusteringResult:
    """Assign each vector to its nearest centroid, breaking ties by lowest cluster id.

    Assignment is exact for any input, but reported distances and inertia are clamped to the 64-bit maximum.
    """
    members = spill(
        map_batches(
            vectors,
            partial(_assign_partition, centroids),
            "vec_id long, cluster int, distance long",
        )
    )
    centroid_columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    sums = members.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.sum(F.col("distance").cast(_EXACT_SUM_TYPE)).alias("total"),
    )
    cluster_stats = vectors.sparkSession.createDataFrame(
        pa.table(centroid_columns)
    ).join(sums, "cluster", "left")
    clusters = cluster_stats.select(
        "cluster",
        "centroid",
        F.zeroifnull("size").alias("size"),
        _clamp_to_long(F.col("total")).alias("cluster_inertia"),
        _clamp_to_long(F.sum("total").over(Window.partitionBy())).alias("inertia"),
    )
    return ClusteringResult(members, clusters)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared distance from every point to every centroid, using one lookup table per dimension."""
    value_range = int(max(points.max(), centroids.max())) - int(
        min(points.min(), centroids.min())
    )
    dtype = _select_int_dtype(points.shape[1] * value_range**2)
    distances = np.zeros((len(points), len(centroids)), dtype)
    for point_values, centroid_values in zip(points.T, centroids.T.astype(dtype)):
        codes, unique_values = pd.factorize(point_values)
        lookup_table = (unique_values.astype(dtype)[:, None] - centroid_values) ** 2
        distances += lookup_table.take(codes, axis=0)
    return distances


def _select_int_dtype(max_value: int) -> type:
    return (
        np.int32 if max_value < 1 << 31 else np.int64 if max_value < 1 << 63 else object
    )


def _clamp_to_long(total: Column) -> Column:
    return F.least(F.zeroifnull(total), F.lit(_LONG.max)).cast("long")


def _iter_batch_distances(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited chunks of each batch, along with their points and squared distances to the centroids."""
    for batch in batches:
        chunk_size = max(1, DISTANCES_PER_BATCH // len(centroids))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
            yield chunk, points, squared_distances(points, centroids)


def _sum_by_cluster(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    totals = np.zeros(centroids.shape, object)
    sizes = np.zeros(len(centroids), np.int64)
    for _, points, distances in _iter_batch_distances(centroids, batches):
        nearest = distances.argmin(axis=1)
        cluster_ids, counts = np.unique(nearest, return_counts=True)
        dtype = _select_int_dtype(
            len(points) * max(int(points.max()), -int(points.min()))
        )
        totals[cluster_ids] += np.add.reduceat(
            points[nearest.argsort()].astype(dtype), counts.cumsum() - counts
        )
        sizes[cluster_ids] += counts
    cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
    yield [cluster, dimension, totals[cluster, dimension].tolist(), sizes[cluster]]


def _assign_partition(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk, _, distances in _iter_batch_distances(centroids, batches):
        min_distances = [
            min(distance, _LONG.max) for distance in distances.min(axis=1).tolist()
        ]
        yield [chunk["vec_id"], distances.argmin(axis=1), min_distances]
