"""Tests for eager cleanup of shuffle files and intermediate tables."""

from contextlib import ExitStack
from pathlib import Path

from matinee.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    short_lived_shuffles,
)
from tests.support import settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_job_ends(spark):
    with settings(
        spark, {SHUFFLE_CLEANUP_KEY: "false"}
    ), ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(short_lived_shuffles(spark))
        second_job.enter_context(short_lived_shuffles(spark))
        first_job.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        second_job.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_materialize_with_cleanup_keeps_only_result_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("matinee-tables-*/*"))
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(5)).filter("id > 1")
    )
    assert result_df.count() == 3
    assert len(set(checkpoint_dir.glob("matinee-tables-*/*")) - existing_paths) == 1
