"""Test alternating least squares fits against the same updates on dense matrices."""

import numpy as np
import pytest

from matinee.learning import factors, topics
from matinee.learning.matrices import initialize_vectors
from tests.support import create_df, collect_rows, work_done


@pytest.fixture(scope="module")
def held():
    """Return a boolean matrix with sparse columns and one column that is set in every row."""
    mask = np.random.default_rng(1).random((300, 2000)) < 0.01
    mask[:, 0] = True
    return mask[:, mask.any(axis=0)]


def entries(spark, mask, row_key, column_key):
    rows = [(f"{i:04d}", f"{j:04d}", 1.0) for i, j in np.argwhere(mask)]
    return create_df(
        spark, rows, f"{row_key} STRING, {column_key} STRING, weight DOUBLE"
    )


def to_dense_matrix(vectors):
    return np.array([vector for _, vector in sorted(collect_rows(vectors))])


def test_interest_factors_match_dense_reference_with_bounded_shuffle(
    spark, held, tmp_path
):
    def solve_factors(interactions, fixed_factors):
        gram = fixed_factors.T @ fixed_factors + 10 * np.eye(6)
        rated_factors = (fixed_factors[row] for row in interactions)
        return np.array(
            [
                np.linalg.solve(gram + 8 * x.T @ x, 9 * x.sum(axis=0))
                for x in rated_factors
            ]
        )

    ratings = entries(spark, held, "user_id", "item_id")
    with work_done(spark, tmp_path / "events") as metrics:
        model = factors.fit_interest_model(ratings, iterations=2)
    item_factors = to_dense_matrix(initialize_vectors(ratings, "item_id", 6, low=0.0))
    for _ in range(2):
        user_factors = solve_factors(held, item_factors)
        item_factors = solve_factors(held.T, user_factors)
    assert to_dense_matrix(model.users) == pytest.approx(user_factors)
    assert to_dense_matrix(model.items) == pytest.approx(item_factors)
    assert metrics["shuffled"] < 3 * held.sum()


def test_topics_match_dense_reference_with_bounded_shuffle(spark, held, tmp_path):
    film_terms = held.T
    matrix = entries(spark, film_terms, "catalog_id", "term")
    with work_done(spark, tmp_path / "events") as metrics:
        mixtures = topics.fit_topic_mixtures(
            matrix, matrix.select("catalog_id").distinct(), 3, iterations=3
        )
    weights = to_dense_matrix(initialize_vectors(matrix, "term", 3, low=0.0))
    for observed in (film_terms, held, film_terms, held, film_terms):
        weights = topics._solve_nnls(observed @ weights, weights.T @ weights)
    weights[~weights.any(axis=1)] = 1
    actual = np.zeros_like(weights)
    for film, topic, weight in collect_rows(
        mixtures, "catalog_id", "topic_id", "weight"
    ):
        actual[int(film), topic] = weight
    assert actual == pytest.approx(
        weights / weights.sum(axis=1, keepdims=True), abs=1e-9
    )
    assert metrics["shuffled"] < 2 * held.sum()
