"""End-to-end CLI tests, from input files to published tables."""

from pathlib import Path

import pytest

from matinee import TableStore
from matinee.cli import main
from matinee.plans.definitions import load_definition
from matinee.sources.tables import read_table
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    collect_rows,
    write_files,
    write_tables,
)


@pytest.fixture(scope="module")
def input_folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("input"), make_messy_tables())


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["prepare", str(tmp_path), str(tmp_path / "out")], spark) == 2
    assert "missing input" in capsys.readouterr().err


def test_job_command_publishes_table_under_job_name(spark, tmp_path, messy_folder):
    assert main(["job", "parse_catalog_feed", messy_folder, str(tmp_path)], spark) == 0
    published_df = TableStore(spark, str(tmp_path)).read("parse_catalog_feed")
    assert_matches_sql(
        published_df, load_definition("parse_catalog_feed"), messy_folder
    )


def test_stream_command_processes_available_data_and_exits(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = str(tmp_path_factory.mktemp("output"))
    command = ["stream", "user_stats", str(input_dir), output_dir]
    assert main(command, spark) == 0
    write_tables(input_dir, {"ratings": [("u", "a", "3", "5"), ("u", "b", "4", None)]})
    assert main(command, spark) == 0
    assert collect_rows(TableStore(spark, output_dir).read("user_stats")) == [
        ("u", 2, 3.5, 5.0, 5)
    ]
