"""Tests that jobs return the same rows when shuffle outputs are lost during execution."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from matinee.llm.chat import format_conversations
from matinee.llm.queries import JOBS, chat_digests
from matinee.llm.tables import SCHEMAS, read_table
from matinee.session import run_concurrently
from tests.llm.support import read_input_rows, write_corpus
from tests.support import assert_same_rows, collect_rows, settings, work_done

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs.

    Each Spark job is affected at most once, so none exhausts its retries.
    """
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids: set[int] = set()
    stop_event = Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(
                    active_job_ids, status_tracker.getActiveJobsIds()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def formatted_chats(spark, folder):
    return chat_digests(
        format_conversations(read_table(spark, folder, "conversations"))
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write the smallest dataset with synthetic near-duplicate embeddings added."""
    tables = {
        name: read_input_rows(
            "sf0.001", name, *(column.split()[0] for column in schema.split(", "))
        )
        for name, schema in SCHEMAS.items()
    }
    tables["embeddings"] += [
        (-1 - vec_id, [0.0, *vector[1:]], label)
        for vec_id, vector, label in tables["embeddings"]
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


def test_shuffle_recomputation_does_not_change_results(spark, corpus, tmp_path):
    def run_job(job):
        return collect_rows(job(spark, corpus))

    jobs = [
        partial(run_job, job) for job in (*JOBS, formatted_chats, corpus_pipeline.run)
    ]
    baseline_results = run_concurrently(spark, *jobs)
    with settings(spark, NO_BROADCAST_CONFIG), work_done(
        spark, tmp_path / "events"
    ) as metrics:
        with losing_shuffle_outputs(spark):
            recomputed_results = run_concurrently(spark, *jobs)
    assert metrics["lost"] and all(baseline_results)
    for actual, expected in zip(recomputed_results, baseline_results):
        assert_same_rows(actual, expected)
