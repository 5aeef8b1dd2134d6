"""Test reading and writing raw files with synthetic edge-case values."""

import csv

import pytest

from matinee import TableStore
from matinee.operators.cleaning import CLEANERS
from matinee.plans.definitions import load_definition
from matinee.plans.preparation import prepare_inputs
from matinee.sources.files import InputError, RawFiles, read_csv_table, read_lines
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    write_files,
)

ONE_LINE_VALUES = [
    "007",
    ' x "y", z ',
    '"',
    '""',
    "back\\",
    'a\\"b',
    "#1",
    "\tü🎬 ",
    " ",
    "a",
    None,
]
VALUES = [
    *ONE_LINE_VALUES,
    "two\nlines",
    "cr\rlf\r\nend\n",
    "\n\n",
    ',\n","\n,',
    "x\na,b\ny",
]


@pytest.mark.parametrize(
    "values", [ONE_LINE_VALUES, VALUES], ids=["one_line", "line_breaks"]
)
@pytest.mark.parametrize("split_bytes", ["200", "1m"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_preserves_csv_values_across_split_boundaries(
    spark, tmp_path, values, split_bytes, line_end
):
    rows = [(first, second) for first in values for second in values] + [("a", "b")]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([("a", "b"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv_table(spark, str(tmp_path / "in.csv"), ("a", "b"))
        assert_same_rows(collect_rows(df), [(*row, None) for row in rows])


def test_malformed_line_yields_one_corrupt_record_and_file_stays_splittable(
    spark, tmp_path
):
    malformed = [
        '1,"7',
        '1,7",4.0,"17',
        '2,"8',
        '3,7"',
        "too,many,fields",
        "few",
        "",
        '"a"b,c',
    ]
    valid_csv = '1,"x, y"\n' * 100 + '2,"two\r\nlines"\n'
    (tmp_path / "in.csv").write_text(
        "a,b\n" + "".join(f"{line}\n{valid_csv}" for line in malformed)
    )
    small_partition_config = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_config):
        df = read_csv_table(spark, str(tmp_path / "in.csv"), ("a", "b"))
        rows = collect_rows(df.selectExpr("*", "spark_partition_id()"))
    expected = ([("1", "x, y", None)] * 100 + [("2", "two\r\nlines", None)]) * len(
        malformed
    )
    assert_same_rows(
        [row[:3] for row in rows], expected + [(None, None, line) for line in malformed]
    )
    assert len({partition_id for a, *_, partition_id in rows if a == "1"}) > 3


def test_header_mismatch_error_includes_file_name(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text("b,a\na,b\n")
    with pytest.raises(InputError, match="2.csv has another header"):
        read_csv_table(spark, str(tmp_path), ("a", "b"))


def test_preserves_line_order_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 600)]
    (tmp_path / "1.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "2.txt").write_text("\r\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(
            collect_rows(read_lines(spark, str(tmp_path))), enumerate(lines, 1)
        )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    folder = write_files(tmp_path, make_messy_tables())
    with pytest.raises(InputError, match="missing input: .*elsewhere.csv"):
        RawFiles(spark, folder, {"ratings": "elsewhere.csv"})


@pytest.mark.parametrize(
    "text", ["movie_id,name\n1,Up\n", ""], ids=["other_header", "empty_file"]
)
def test_missing_column_fails_job_before_writing_output(spark, tmp_path, text):
    folder = write_files(tmp_path / "in", make_messy_tables())
    (tmp_path / "in" / "movie_titles.csv").write_text(text)
    with pytest.raises(InputError, match="movie_titles.csv lacks the column .*title"):
        prepare_inputs(RawFiles(spark, folder), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_preparation_reconciles_row_counts(spark, tmp_path, messy_folder):
    tables = make_messy_tables()
    files = RawFiles(spark, write_files(tmp_path / "in", tables))
    ratings_path = tmp_path / "in" / "ratings.csv"
    ratings_path.write_bytes(ratings_path.read_bytes().replace(b"\n", b'\n1,"7\n', 1))
    tables["ratings"].append("the cut-off line")
    counts = {
        name: rest
        for name, *rest in collect_rows(prepare_inputs(files, str(tmp_path / "out")))
    }
    store = TableStore(spark, str(tmp_path / "out"))
    for name, cleaner in CLEANERS.items():
        n_read, n_rejected, n_merged, n_written = counts[cleaner.raw_name]
        assert (
            n_read == len(tables[cleaner.raw_name]) == n_rejected + n_merged + n_written
        )
        assert n_rejected == store.read(f"{name}_rejected").count() > 0
        assert n_written == store.read(name).count()
        assert_matches_sql(
            store.read(name), load_definition(f"load_{name}"), messy_folder
        )
    rejected_rows = collect_rows(store.read("ratings_rejected"))
    assert {("2", "30", "4,5", "9999999999", None), (*[None] * 4, '1,"7')} <= set(
        rejected_rows
    )
