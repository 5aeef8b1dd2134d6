"""Tests for packed sparse matrix multiplication against a dense reference."""

import numpy as np
import pytest

from matinee.learning.matrices import SparseMatrix
from tests.support import create_df, collect_rows, settings, work_done


@pytest.mark.parametrize("known", ["catalog_id", "term"])
def test_sparse_product_matches_dense_without_shuffling_every_entry(
    spark, tmp_path, known
):
    rng = np.random.default_rng(1)
    dense = rng.random((200, 200)) * (rng.random((200, 200)) < 0.9)
    input_vectors = rng.random((200, 3))
    entries = [
        (f"{i:03d}", f"{j:03d}", float(x)) for (i, j), x in np.ndenumerate(dense) if x
    ]
    matrix = SparseMatrix(
        create_df(spark, entries, "catalog_id STRING, term STRING, weight DOUBLE")
    )
    rows = [(f"{i:03d}", vector) for i, vector in enumerate(input_vectors.tolist())]
    vectors_df = create_df(spark, rows, f"{known} STRING, vector ARRAY<DOUBLE>")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        work_done(spark, tmp_path / "events") as metrics,
    ):
        actual = sorted(collect_rows(matrix.times(vectors_df, 3)))
    expected = (dense if known == "term" else dense.T) @ input_vectors
    assert np.array([vector for _, vector in actual]) == pytest.approx(expected)
    assert metrics["shuffled"] < len(entries)
