import math

import numpy as np
import pytest

from heedwise.llm import queries
from heedwise.llm import top_k as search
from heedwise.llm.top_k import SortedLists, quantize, search_sorted_lists, top_k
from tests.llm.support import with_extra_columns
from tests.support import assert_matches_sql, table, collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def top_k_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "largest", [1, 300, 10**9], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_blockwise_top_k_matches_brute_force(spark, largest):
    vectors = dict(
        enumerate(
            np.random.default_rng(5).integers(-largest, largest + 1, (300, 6)).tolist(),
            -20,
        )
    )
    vectors_df = quantize(make_embeddings_df(spark, vectors.items()), 1)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        candidates_per_block=70,
        queries_per_block=8,
    )
    assert collect_sorted_tuples(result_df) == list(
        top_k_brute_force(vectors, range(-20, 280, 10), 5)
    )


def test_prunes_blocks_of_low_norm_vectors(spark, monkeypatch):
    rng = np.random.default_rng(7)
    original_select_tiles = search.worthwhile_tiles
    tile_counts = []
    vectors = dict(
        enumerate(
            (rng.normal(size=(600, 4)) * rng.lognormal(4, 1.5, (600, 1)))
            .astype(int)
            .tolist()
        )
    )

    def select_tiles_spy(*args):
        queries_df, candidates_df = original_select_tiles(*args)
        tile_counts.append(candidates_df.select("row", "column").distinct().count())
        return queries_df, candidates_df

    monkeypatch.setattr(search, "worthwhile_tiles", select_tiles_spy)
    monkeypatch.setattr(search, "CANDIDATES_AT_ONCE", 7)
    vectors_df = quantize(make_embeddings_df(spark, vectors.items()), 1)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        candidates_per_block=20,
        queries_per_block=15,
    )
    assert collect_sorted_tuples(result_df) == list(
        top_k_brute_force(vectors, range(0, 600, 10), 5)
    )
    assert 0 < tile_counts[0] < 4 * 30 / 5


def test_search_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(6).integers(-100, 100, (4000, 8)).astype(float)
    vectors[[7, 70, 700], :2] = 1000
    weights = np.array([[5.0, 5, 1, 0, 0, 0, 0, -1], [0, 0, 1, -1, 1, -1, 1, -1]])
    top_indices, steps = search_sorted_lists(SortedLists(vectors), weights, 3)
    assert top_indices[0].tolist() == [7, 70, 700]
    assert steps[0] == 0 < steps[1]
    top_indices, steps = search_sorted_lists(
        SortedLists(vectors), weights, 3, floors=np.array([0, 600])
    )
    assert (top_indices[1].tolist(), steps[1]) == ([-1, -1, -1], 0)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [1.0]),
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, []),
        (3, [0.999]),
        (4, [0.0, 0.0, 7.0]),
    ]
    vectors_df = quantize(
        with_extra_columns(
            make_embeddings_df(spark, invalid_rows + valid_rows), "vector", "x", "score"
        ),
        256,
    )
    assert collect_sorted_tuples(vectors_df) == [
        (0, (128, -1)),
        (1, (256, 256)),
        (2, ()),
        (3, (255,)),
        (4, (0, 0, 1792)),
    ]
    assert collect_sorted_tuples(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    ) == [(0, 1, 3, 32640), (0, 2, 1, 32512), (0, 3, 2, 0), (0, 4, 4, 0)]
    for queries_df, candidates_df in [
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        [vectors_df.filter("vec_id = 0")] * 2,
    ]:
        assert top_k(queries_df, candidates_df, 5).isEmpty()


def test_ranks_large_magnitude_vectors_with_clamped_scores(spark):
    vectors_df = quantize(
        make_embeddings_df(spark, enumerate([[2.0**40], [3.0], [1e200], [-1e200]])), 1
    )
    assert collect_sorted_tuples(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5), "rank", "vec_id", "score"
    ) == [(1, 2, 2**63 - 1), (2, 1, 3 * 2**40), (3, 3, -(2**63))]


def test_sample_nearest_vectors_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, str(data_dir)),
        queries.NEAREST_VECTORS_SQL,
        data_dir,
    )
