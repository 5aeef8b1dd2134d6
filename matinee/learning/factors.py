"""Latent user and item factors, fitted with alternating least squares (ALS).

Each step aggregates the normal equations for one side within user blocks and solves them in
batches. Ids remain strings, and a popular item's equations are pre-aggregated in each partition.
By contrast, MLlib's ``ALS`` requires 32-bit ids and shuffles all of an item's ratings to one task.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, lit, zeroifnull

from matinee.functions.vectors import dot
from matinee.learning.biases import global_mean
from matinee.learning.matrices import FactorSolver, SparseMatrix, initialize_vectors
from matinee.operators.dense_search import DenseSearch
from matinee.operators.joins import skew_join

# Number of highest-norm items scored first to set each user's pruning threshold.
_LEADING_ITEMS = 512


class Factors(NamedTuple):
    """A latent ``vector`` of length ``width`` for each user and item in the training ratings."""

    users: DataFrame
    items: DataFrame
    width: int

    def beside(self, pairs: DataFrame) -> DataFrame:
        """Left join ``user_vector`` and ``item_vector`` onto the pairs. Unknown ids get null."""
        pairs = skew_join(
            pairs, self.users.toDF("user_id", "user_vector"), "user_id", "left"
        )
        return skew_join(
            pairs, self.items.toDF("item_id", "item_vector"), "item_id", "left"
        )


class RatingModel(NamedTuple):
    """Biased matrix factorization model for predicting ratings.

    A prediction is the sum of the global mean, the user and item biases (vector index 0), and the
    dot product of the remaining elements.
    """

    factors: Factors
    mean: float

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating column. Terms for an unknown user or item default to 0."""
        interaction = dot("user_vector", "item_vector", range(1, self.factors.width))
        terms = (col("user_vector")[0], col("item_vector")[0], interaction)
        predicted = sum(map(zeroifnull, terms), lit(self.mean))
        return self.factors.beside(pairs).select(
            *pairs.columns, predicted.alias("predicted")
        )


def fit_rating_model(
    ratings: DataFrame,
    rank: int = 4,
    iterations: int = 4,
    penalty: float = 8.0,
    bias_penalty: float = 2.0,
) -> RatingModel:
    """Fit an explicit-feedback ALS model that predicts rating values."""
    mean = global_mean(ratings)
    matrix = SparseMatrix(ratings.select("user_id", "item_id", "rating"))
    ridge = np.diag([bias_penalty, *[penalty] * rank])
    items = initialize_vectors(ratings, "item_id", rank)
    items = items.withColumn("vector", array_prepend("vector", 0.0))

    def build_examples(
        values: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.vstack([np.ones_like(values), factors[1:]]),
            values - mean - factors[0],
        )

    solver = _build_least_squares_solver(build_examples, lambda gram: ridge, rank + 1)
    users, items = matrix.factorize(items, solver, 2 * iterations)
    return RatingModel(Factors(users, items, rank + 1), mean)


def fit_interest_model(
    ratings: DataFrame,
    rank: int = 6,
    iterations: int = 4,
    penalty: float = 10.0,
    confidence: float = 8.0,
) -> Factors:
    """Fit an implicit-feedback ALS model of which items users rate (Hu, Koren and Volinsky, 2008).

    Rated pairs have target 1 and weight ``1 + confidence``; unrated pairs have target 0 and weight
    1. Unrated pairs are never materialized: the fixed side's Gram matrix accounts for them.
    """
    label = lit((1 + confidence) / confidence)
    matrix = SparseMatrix(ratings.select("user_id", "item_id", label.alias("label")))

    def build_shared_term(gram: np.ndarray) -> np.ndarray:
        return (gram + penalty * np.eye(rank)) / confidence

    solver = _build_least_squares_solver(
        lambda labels, factors: (factors, labels), build_shared_term, rank
    )
    items = initialize_vectors(ratings, "item_id", rank, low=0.0)
    users, items = matrix.factorize(items, solver, 2 * iterations)
    return Factors(users, items, rank)


def recommend_from_factors(
    factors: Factors, ratings: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's exact top ``n`` unrated items by score, using bounds to prune items."""
    rated_pairs = ratings.select("user_id", "item_id")
    top_items = DenseSearch(factors.items, factors.width, _LEADING_ITEMS).best(
        factors.users, rated_pairs, n
    )
    return top_items.toDF("user_id", "rank", "item_id", "score")


def _build_least_squares_solver(
    build_examples: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    build_shared_term: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> FactorSolver:
    """Build a solver that fits a least squares factor vector for each user or item.

    ``build_examples`` derives features and labels from the ratings and the fixed side's factors.
    ``build_shared_term`` maps that side's Gram matrix to a positive definite matrix that is added
    to every linear system.
    """
    rows, columns = np.triu_indices(width)

    def generate_terms(values: np.ndarray, factors: np.ndarray) -> Iterator[np.ndarray]:
        features, labels = build_examples(values, factors)
        yield from (features[i] * features[j] for i, j in zip(rows, columns))
        yield from (feature * labels for feature in features)

    def solve(equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
        upper_triangles, rhs = np.hsplit(equations, [len(rows)])
        lhs = np.zeros((len(rhs), width, width))
        lhs[:, rows, columns] = lhs[:, columns, rows] = upper_triangles
        return np.linalg.solve(lhs + build_shared_term(gram), rhs[..., None])[..., 0]

    return FactorSolver(generate_terms, solve, width)
