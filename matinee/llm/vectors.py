"""Shared helpers for embedding operators: vector validation, sampling and matrix conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, forall, lit

from matinee.llm.sampling import hash_sample


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite. Never returns null."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return coalesce(all_finite, lit(False))


def squared_norm(vector: Column) -> Column:
    """Return the sum of the squared components, in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def sample_matrix(df: DataFrame, size: int, width: int) -> np.ndarray:
    """Sample up to ``size`` rows of ``id, vector`` into a matrix, independent of partitioning."""
    sample = hash_sample(df, size, "id", "vector").select("vector")
    return to_padded_matrix(sample.toArrow()["vector"], width).astype(np.float64)
