import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heedwise.llm import clustering, queries
from tests.llm.support import read_sample_rows, with_extra_columns
from tests.support import table, collect_sorted_tuples, write_parquet

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INT64_MAX = 2**63 - 1


def squared_distance(left, right):
    return sum((x - y) ** 2 for x, y in zip(left, right))


def reference_k_means(rows, num_clusters, num_iterations, seed):
    """Return each row's (ID, cluster, squared distance) and the centroids, using arbitrary-precision integers."""
    shuffled_rows = sorted(
        rows,
        key=lambda row: (
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in shuffled_rows[:num_clusters]]

    def find_nearest_centroid(vector):
        return min(
            (squared_distance(vector, centroid), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(num_iterations):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(rows, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows),
        centroids,
    )


def run_k_means(spark, rows, num_clusters, num_partitions=3):
    embeddings_df = with_extra_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "vector", "cluster", "distance", "x"
    )
    return clustering.k_means(
        clustering.quantize_vectors(embeddings_df.repartition(num_partitions), 2, 1),
        num_clusters,
        3,
        seed=7,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.data(),
    st.sampled_from([3, 2**14, 2**29, INT64_MAX]),
    st.sampled_from([0, 2**40]),
)
def test_lookup_table_distances_are_exact(data, radius, center):
    component = st.integers(center - radius, min(center + radius, INT64_MAX))
    vectors = st.lists(
        st.lists(component, min_size=3, max_size=3), min_size=1, max_size=6
    )
    points = data.draw(vectors)
    centroids = data.draw(vectors)
    distances = clustering.squared_distances(np.array(points), np.array(centroids))
    assert distances.tolist() == [
        [squared_distance(point, centroid) for centroid in centroids]
        for point in points
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_handles_ties_duplicates_and_negative_means(spark, partitions):
    rng = random.Random(5)
    rows = [(i % 90, [rng.randint(-3, 1), rng.randint(-1, 1)]) for i in range(100)] + [
        (3, [0, 0])
    ] * 50
    expected, centroids = reference_k_means(rows, 12, 3, 7)
    members_df, clusters_df = run_k_means(spark, rows, 12, partitions)
    assert collect_sorted_tuples(members_df) == expected
    assert collect_sorted_tuples(clusters_df, "cluster", "centroid") == list(
        enumerate(map(tuple, centroids))
    )
    assert (0, 0) in collect_sorted_tuples(clusters_df, "size", "cluster_inertia")


def test_drops_invalid_vectors_and_assigns_extreme_values_exactly(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    extreme_rows = [
        (1, [1e300, -1e300]),
        (2, [1e300, -1e300]),
        (3, [0.5, -0.5]),
        (4, [2.0**62, 0.0]),
    ]
    members_df, clusters_df = run_k_means(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *extreme_rows], 2
    )
    clamped_rows = [
        (vec_id, [max(min(math.floor(x), INT64_MAX), -INT64_MAX - 1) for x in vector])
        for vec_id, vector in extreme_rows
    ]
    expected, centroids = reference_k_means(clamped_rows, 2, 3, 7)
    assert collect_sorted_tuples(members_df) == [
        (vec_id, cluster_id, min(distance, INT64_MAX))
        for vec_id, cluster_id, distance in expected
    ]
    assert collect_sorted_tuples(clusters_df, "cluster", "centroid", "inertia") == [
        (cluster_id, tuple(centroid), INT64_MAX)
        for cluster_id, centroid in enumerate(centroids)
    ]


def test_single_vector_empty_input_and_cluster_limit(spark, tmp_path):
    assert collect_sorted_tuples(run_k_means(spark, [(5, [1.0, 2.0])], 40).members) == [
        (5, 0, 0)
    ]
    write_parquet(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, [])
    assert queries.vector_clusters(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="at most"):
        run_k_means(spark, [(5, [1.0, 2.0])], 10**7)


def test_sample_vector_clusters_match_reference(spark, data_dir):
    sample_rows = read_sample_rows(data_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in sample_rows
    ]
    members, centroids = reference_k_means(rows, 40, 5, 2)
    inertia = [
        sum(
            distance
            for _, assigned_id, distance in members
            if assigned_id == cluster_id
        )
        for cluster_id in range(40)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertia[member[1]], sum(inertia), digests[member[1]])
        for member in members
    ]
    assert (
        collect_sorted_tuples(queries.vector_clusters(spark, str(data_dir))) == expected
    )
