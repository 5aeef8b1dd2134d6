"""Topic modeling of film plots with non-negative matrix factorization.

Film and term factors are fitted alternately (Cichocki and Phan, 2009). Both stay distributed, so
there is no limit on vocabulary size. On texts as short as plots this also finds much more coherent
topics than latent Dirichlet allocation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, expr, lit, posexplode, when

from matinee.functions.scores import score_sort_order
from matinee.learning.matrices import (
    FactorSolver,
    SparseMatrix,
    initialize_vectors,
    weighted,
)
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize

N_TOPICS = 20

_TERMS_PER_LABEL = 8
_COORDINATE_DESCENT_ITERATIONS = 20
_ITERATIONS_PER_BATCH = 3


def fit_topic_mixtures(
    matrix: DataFrame,
    catalog: DataFrame,
    n_topics: int = N_TOPICS,
    iterations: int = 10,
) -> DataFrame:
    """Return one row per film and ``topic_id``, with its ``weight`` and the topic's ``top_terms``.

    ``matrix`` comes from ``build_plot_matrix``. A film's weights are positive and sum to 1. A plot
    that matches no topic gets a uniform mixture.
    """
    sparse_matrix = SparseMatrix(matrix.select("catalog_id", "term", "weight"))
    solver = FactorSolver(weighted, _solve_nnls, n_topics)
    initial_vectors = initialize_vectors(matrix, "term", n_topics, low=0.0)
    film_factors, term_factors = sparse_matrix.factorize(
        initial_vectors, solver, 2 * iterations - 1, _ITERATIONS_PER_BATCH
    )

    total = expr("aggregate(vector, 0d, (total, x) -> total + x)")
    raw_weights = when(total > 0, col("vector")).otherwise(
        array_repeat(lit(1.0), n_topics)
    )
    mixtures = (
        catalog.join(film_factors, "catalog_id", "left")
        .select("catalog_id", raw_weights.alias("vector"))
        .select(
            "catalog_id",
            total.alias("total"),
            posexplode("vector").alias("topic_id", "part"),
        )
        .filter("part > 0")
        .join(_build_topic_labels(term_factors), "topic_id", "left")
    )
    return mixtures.selectExpr(
        "catalog_id",
        "topic_id",
        "part / total AS weight",
        "nvl(top_terms, array()) AS top_terms",
    )


def _build_topic_labels(term_factors: DataFrame) -> DataFrame:
    term_weights = term_factors.select(
        "term", posexplode("vector").alias("topic_id", "part")
    ).filter("part > 0")
    top_terms = top_n(
        term_weights, ["topic_id"], score_sort_order("part", "term"), _TERMS_PER_LABEL
    )
    sorted_terms = expr(
        "sort_array(collect_list(struct(rank, term))).term AS top_terms"
    )
    return materialize(top_terms.groupBy("topic_id").agg(sorted_terms))


def _solve_nnls(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent, with topics scaled to unit norm."""
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1.0
    cosines = gram / np.outer(norms, norms)
    targets = products / norms
    weights = np.zeros_like(targets)
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        for topic, similarities in enumerate(cosines):
            weights[:, topic] = np.maximum(
                weights[:, topic] + targets[:, topic] - weights @ similarities, 0
            )
    return weights
