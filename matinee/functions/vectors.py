"""Helpers for small dense vectors stored as fixed-length arrays.

Expressions are unrolled per element. Unlike ``zip_with`` or ``aggregate``, this supports codegen
and allows map-side partial aggregation of sums.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(exprs: Iterable[str]) -> Column:
    """Return an aggregate expression that produces an array with the sum of each SQL expression."""
    return F.expr(f"array({', '.join(f'sum({expr})' for expr in exprs)})")


def dot(left_col: str, right_col: str, indices: Iterable[int]) -> Column:
    """Compute the dot product of two vector columns over the given indices."""
    return F.expr(" + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in indices))


def hashed_vector(key: str, width: int, low: float) -> Column:
    """Hash the key to a pseudorandom vector in ``[low, low + 1]``, stable across task retries."""
    elements = (
        f"xxhash64({key}, {i}) / pow(2, 64) + {low + 0.5}d" for i in range(width)
    )
    return F.expr(f"array({', '.join(elements)})")


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of vectors to a NumPy matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
