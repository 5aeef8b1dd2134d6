"""Tests for pivot search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from matinee.llm import pivot_search
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_rows, work_done

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (-sum(map(int.__mul__, vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        for rank, (negated_score, neighbor_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, neighbor_id, -negated_score


def test_matches_brute_force_across_tiles_with_ties_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.integers(0, 9, (900, 1))
    matrix[::3] = [9, 9, 0, 0, -9, 1]
    vectors = dict(enumerate(matrix.tolist(), -100))
    df = with_clashing_columns(
        create_df(spark, vectors.items(), VECTOR_SCHEMA), "is_query", "space"
    )
    result_df = pivot_search.find_top_inner_products(
        df.filter("vec_id % 4 = 0"), df, 5, block_rows=150
    )
    assert_same_rows(
        collect_rows(result_df), brute_force(vectors, range(-100, 800, 4), 5)
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [3_000_000_000, 1],
        2: [3_000_000_000, 2],
        3: [],
        4: [1, 1, 5],
        5: [2, 0],
    }
    edge_case_rows = [
        (5, [1, 9]),
        (5, [2, 0]),
        (6, None),
        (7, [1, None]),
        (None, [1]),
        (8, [2**62, 0]),
    ]
    df = create_df(spark, [*valid_vectors.items(), *edge_case_rows], VECTOR_SCHEMA)
    result_df = pivot_search.find_top_inner_products(df, df, 10)
    assert_same_rows(
        collect_rows(result_df), brute_force(valid_vectors, valid_vectors, 10)
    )


@pytest.mark.parametrize("scale", [1, 2**27])
def test_handles_small_regions_with_negative_and_large_scores(spark, scale):
    rng = np.random.default_rng(3)
    matrix = (
        np.vstack([rng.integers(1, 9, (150, 3)), -rng.integers(0, 9, (30, 3))]) * scale
    )
    vectors = dict(enumerate((matrix + rng.integers(0, 2, matrix.shape)).tolist()))
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = pivot_search.find_top_inner_products(
        df.filter("vec_id >= 140"), df.filter("vec_id < 150"), 7, block_rows=4
    )
    candidates = {i: vectors[i] for i in range(150)}
    expected = (
        brute_force(candidates | {i: vectors[i]}, [i], 7) for i in range(140, 180)
    )
    assert_same_rows(
        collect_rows(result_df), (row for top_k in expected for row in top_k)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = create_df(spark, [(1, [1, 2]), (2, [3, 4])], VECTOR_SCHEMA)
    assert pivot_search.find_top_inner_products(df, df.limit(0), 5).isEmpty()
    assert pivot_search.find_top_inner_products(df.limit(0), df, 5).isEmpty()


def test_queries_are_not_shuffled_to_distant_clusters(spark, tmp_path):
    rng = np.random.default_rng(4)
    centers = rng.choice([-100, 100], (30, 32))
    matrix = centers[rng.integers(0, 30, 3000)] + rng.integers(-3, 4, (3000, 32))
    df = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    with work_done(spark, tmp_path / "events") as metrics:
        actual = collect_rows(
            pivot_search.find_top_inner_products(df, df, 1, block_rows=60)
        )
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, scores.min() - 1)
    expected = [
        (i, 1, int(row.argmax()), int(row.max())) for i, row in enumerate(scores)
    ]
    assert_same_rows(actual, expected)
    all_pairs_shuffle_rows = 2 * 3000 * (3000 // 60)
    assert metrics["shuffled"] < all_pairs_shuffle_rows / 8


def test_block_size_scales_with_workload_up_to_memory_limit():
    small, medium, large = (
        pivot_search.choose_block_size(10**n, 100, 640) for n in (6, 11, 15)
    )
    assert pivot_search.MIN_BLOCK_ROWS == small < medium < large
    assert 10**11 / medium**2 > 100 and large * 640 <= pivot_search.MAX_BLOCK_BYTES
    assert pivot_search.choose_block_size(0, 100, 2 * pivot_search.MAX_BLOCK_BYTES) == 1


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [None]),
        (5, None),
    ]
    df = create_df(spark, [*rows, (6, [3e38])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    quantized = collect_rows(df, "vec_id", pivot_search.quantize(col("embedding"), 256))
    assert quantized.pop() == (6, [2**63 - 1])
    assert quantized == [(1, [128, -1]), (2, None), (3, None), (4, None), (5, None)]


def test_upper_bounds_hold_and_prune_most_candidates_in_clustered_block():
    rng = np.random.default_rng(2)
    centers = rng.choice([-100, 100], (40, 32))
    vectors = centers[rng.integers(0, 40, 4000)] + rng.integers(-3, 4, (4000, 32))
    distances = pivot_search.pivot_distances(
        vectors, pivot_search.select_pivots(vectors * 1.0, 32)
    )
    table = pivot_search.PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(50):
        exact_scores = vectors @ vectors[query_id]
        assert (
            table.upper_bounds(vectors[query_id], distances[query_id]) >= exact_scores
        ).all()
        _, scores = table.search(query_id, vectors[query_id], distances[query_id], 5)
        assert (
            scores.tolist()
            == sorted(np.delete(exact_scores, query_id), reverse=True)[:5]
        )
    assert table.n_scored < 0.1 * 50 * 4000
