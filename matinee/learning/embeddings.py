"""Word and plot embeddings from latent semantic analysis (LSA), with nearest neighbor search.

Words that occur in similar plots get similar vectors, so two plots can be close without sharing a
word. The vectors span the top singular subspace of the film-term matrix, computed by subspace
iteration using only sparse matrix products (Halko, Martinsson and Tropp, 2011).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matinee.functions.vectors import dot
from matinee.learning.matrices import (
    SparseMatrix,
    gram_matrix,
    map_vectors,
    initialize_vectors,
)
from matinee.operators.dense_search import DenseSearch
from matinee.operators.ranking import top_n
from matinee.sources.scratch import (
    materialize,
    short_lived_shuffles,
    replace_materialized,
)

# Round plot vectors so that identical plots get identical vectors regardless of summation order.
_DECIMALS = 10
_NEGLIGIBLE_VARIANCE = 1e-12


class Embedding(NamedTuple):
    """A ``vector`` per ``term``, and a unit vector per film containing at least one such term."""

    words: DataFrame
    plots: DataFrame
    width: int


def fit_embedding(matrix: DataFrame, width: int = 32, iterations: int = 5) -> Embedding:
    """Fit word and plot embeddings on the output of ``build_plot_matrix``."""
    with short_lived_shuffles(matrix.sparkSession):
        sparse = SparseMatrix(matrix.select("catalog_id", "term", "weight"))
        words = materialized = initialize_vectors(matrix, "term", width)
        for _ in range(iterations):
            materialized = replace_materialized(
                materialized, sparse.times(sparse.times(words, width), width)
            )
            words = _orthonormalize(materialized, width)

        plots = sparse.times(words, width).filter(
            dot("vector", "vector", range(width)) > 0
        )
        return Embedding(
            words, materialize(map_vectors(plots, width, _normalize_rows)), width
        )


def find_nearest_plots(
    embedding: Embedding, n: int = 3, films_per_cell: int = 1024
) -> DataFrame:
    """Return each film's exact ``n`` nearest neighbors, with cosine similarity as ``score``.

    A film that shares no terms with any other has no vector, so it appears as neither a seed nor
    a neighbor.

    If plots are spread evenly across all dimensions, the bounds prune few cells and computation is
    quadratic in the catalog size. Each film is still shuffled only once to each large cell.
    """
    plots = embedding.plots
    # Identical vectors tie on score, so only the first n + 1 by id can appear in the results.
    candidates = materialize(
        top_n(plots, ["vector"], ["catalog_id"], n + 1).drop("rank")
    )
    self_pairs = plots.selectExpr("catalog_id AS seed_id", "catalog_id")
    neighbors = DenseSearch(
        candidates, embedding.width, cell_members=films_per_cell
    ).best(plots, self_pairs, n)
    return neighbors.toDF("seed_id", "rank", "catalog_id", "score")


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return np.round(rows / np.linalg.norm(rows, axis=1, keepdims=True), _DECIMALS)


def _orthonormalize(vectors: DataFrame, width: int) -> DataFrame:
    """Orthonormalize the columns of the stacked vectors, zeroing those with negligible variance."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(vectors, width))
    is_significant = eigenvalues > _NEGLIGIBLE_VARIANCE * eigenvalues.max()
    whitening = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1.0))
    )
    return map_vectors(vectors, width, lambda rows: rows @ whitening)
