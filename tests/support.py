"""Helpers shared by the tests."""

import csv
import io
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import DICTIONARY, FILE_NAMES
from matinee.sources.tables import SCHEMAS, TEXT_COLUMNS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

_OUTPUT_ROWS_METRIC = "number of output rows"

RATINGS = "user_id STRING, item_id STRING, rating DOUBLE"


def parametrize_jobs(jobs: str | Sequence[str], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``result`` and ``folder`` fixtures over every job and dataset pair."""
    job_names = [jobs] if isinstance(jobs, str) else jobs
    return pytest.mark.parametrize(
        ("job", "tables"), list(product(job_names, datasets))
    )


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    fields = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write raw tables as Parquet."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write raw tables as the five CSV files and the dictionary file, without using Spark."""
    folder.mkdir(exist_ok=True)
    for name, header in TEXT_COLUMNS.items():
        with open(folder / FILE_NAMES[name], "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([header, *tables[name]])
    lines = "".join(f"{text}\n" for _, text in sorted(tables[DICTIONARY]))
    (folder / FILE_NAMES[DICTIONARY]).write_text(lines, encoding="utf-8")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a Counter that is populated with Spark task metrics when the block exits.

    'read', 'shuffled' and 'made' count input, shuffle write and operator output rows.
    'lost' counts shuffle fetch failures. 'largest' is the maximum shuffle rows read by one task.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    folder.mkdir()
    log_conf = context.conf().clone()
    log_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as events:
        for event in map(json.loads, events):
            metrics["lost"] += (
                event.get("Task End Reason", {}).get("Reason") == "FetchFailed"
            )
            if "Task Metrics" not in event:
                continue
            task_metrics = event["Task Metrics"]
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["largest"] = max(metrics["largest"], shuffle_records_read)
            counters = event["Task Info"]["Accumulables"]
            metrics["made"] += sum(
                int(c["Update"]) for c in counters if c["Name"] == _OUTPUT_ROWS_METRIC
            )


def data_folder(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in the folder."""
    connection = duckdb.connect(config={"memory_limit": "8GB"})
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
        ]
        expected_rows = result.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected_rows)


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
