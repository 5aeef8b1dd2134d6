"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.definitions import load_job_sql
from matinee.llm.embedding_dedup import group_similar_embeddings
from matinee.llm.quantizer import ProductQuantizer
from matinee.llm.tables import SCHEMAS
from tests.llm.support import label_components, with_clashing_columns, write_corpus
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows


def make_near_duplicates(width, n_rows):
    """Generate labeled vectors with within-cluster cosine similarities of about 0.98.

    A third of them belong to a single cluster, and some are exact duplicates.
    """
    rng = np.random.default_rng(width)
    centers = rng.normal(size=(n_rows // 6, width))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    cluster_ids = rng.integers(0, len(centers), n_rows) * (np.arange(n_rows) % 3 > 0)
    vectors = centers[cluster_ids] + rng.normal(size=(n_rows, width)) * 0.14 / np.sqrt(
        width
    )
    vectors *= rng.uniform(0.1, 9, (n_rows, 1))
    vectors[-40:] = vectors[:40]
    return vectors.astype(np.float32), rng.integers(0, 2, n_rows)


@pytest.mark.parametrize(("width", "list_rows"), [(5, 15), (64, 40), (64, 5000)])
def test_counts_each_similar_pair_exactly_once(spark, width, list_rows):
    vectors, labels = make_near_duplicates(width, 1500)
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    groups = label_components(1500, np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()), groups[i], groups[i] == i) for i in range(1500)
    ]

    df = create_df(
        spark,
        zip(range(1500), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )
    df = with_clashing_columns(df, "vector", "content", "home")
    assert_same_rows(
        collect_rows(group_similar_embeddings(df, list_rows=list_rows, block_rows=128)),
        expected,
    )


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0], 2),
        (None, [1.0], 1),
    ]
    duplicates = [
        (3, [1e38, 0.0], 1),
        (2, [1e-38], 1),
        (4, [1.0, 0.1, 0.0], 1),
        (4, [1.0, 0.1, 0.0], 1),
    ]
    actual = group_similar_embeddings(
        create_df(spark, singletons + duplicates, SCHEMAS["embeddings"])
    )
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 3, 2, i == 2) for i, *_ in duplicates
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_pq_distances_are_within_quantization_error_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = ProductQuantizer.fit(vectors[:1000], n_lists=4)
    indexed_vectors = vectors[1000:1300]
    query_vectors = vectors[1300:]
    codes, errors = quantizer.encode(indexed_vectors, np.zeros(300, int))
    estimates = quantizer.distances(query_vectors, 0, codes)
    exact = np.linalg.norm(indexed_vectors[:, None] - query_vectors, axis=2)
    assert (np.abs(estimates - exact) <= errors[:, None] + 1e-4).all()
    assert (estimates - errors[:, None] > 0.2).mean() > 0.999


def test_job_matches_reference_sql_on_near_duplicates(spark, tmp_path):
    vectors, labels = make_near_duplicates(64, 300)
    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    folder = write_corpus(tmp_path, embeddings=rows)
    sql = load_job_sql("embedding_components")
    assert_matches_sql(queries.embedding_components(spark, folder), sql, folder)
