"""Tests for the hash-based sampling used to fit models."""

import pytest
from pyspark.sql.functions import xxhash64

from matinee.llm.sampling import hash_sample
from tests.support import collect_rows, work_done


@pytest.mark.parametrize(("n_rows", "size"), [(0, 5), (3, 5), (5000, 1), (5000, 300)])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, n_rows, size):
    df = spark.range(0, n_rows, numPartitions=3)
    expected_df = df.orderBy(xxhash64("id")).limit(size)
    assert collect_rows(hash_sample(df, size, "id")) == collect_rows(expected_df)


def test_shuffled_row_count_does_not_grow_with_partition_count(spark, tmp_path):
    with work_done(spark, tmp_path / "events") as metrics:
        sample = collect_rows(
            hash_sample(spark.range(0, 100_000, numPartitions=50), 1000, "id")
        )
    assert len(sample) == 1000 and metrics["shuffled"] < 3000
