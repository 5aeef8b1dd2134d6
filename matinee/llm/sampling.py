"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Margin on the expected row count below the threshold, so that small samples still get enough rows.
_OVERSAMPLE_ROWS = 64


def hash_sample(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Return up to ``size`` rows with the smallest hashes of ``columns``.

    A limit alone would send ``size`` rows from every partition to one task, so a hash threshold
    first filters the whole table to about twice ``size`` rows. The input is read twice.
    """
    row_hash = xxhash64(*columns)
    n_hashes = 2**64 * (2 * size + _OVERSAMPLE_ROWS) // max(df.count(), 1)
    threshold = min(n_hashes - 2**63, 2**63 - 1)
    return df.filter(row_hash <= threshold).orderBy(row_hash, *columns).limit(size)
