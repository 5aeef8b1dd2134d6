"""Tests for the jobs against their reference SQL, on empty tables and through the CLI."""

import pytest

from matinee.llm import queries
from matinee.llm.__main__ import main
from matinee.llm.definitions import load_job_sql
from matinee.llm.queries import JOBS
from matinee.session import run_concurrently
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql, data_folder


@pytest.mark.parametrize("job", [queries.nearest_vectors, queries.repeated_passages])
def test_job_matches_reference_sql(spark, job):
    folder = data_folder("sf0.01")
    assert_matches_sql(job(spark, folder), load_job_sql(job.__name__), folder)


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    folder = write_corpus(tmp_path)
    results = run_concurrently(
        spark, *(lambda job=job: job(spark, folder).collect() for job in JOBS)
    )
    assert results == [[]] * len(JOBS)


def test_cli_writes_job_output(spark, tmp_path):
    folder = write_corpus(tmp_path, pages=[(1, None, "<p>Text")])
    output_path = str(tmp_path / "out")
    main(["page_texts", folder, output_path], spark)
    assert spark.read.parquet(output_path).collect() == [(1, None, "Text", 4)]
