"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage and outlives any executor. It also has a known size, so Spark
broadcasts it when it is small and shuffles it when it is not. The files are compressed with Snappy,
whose ratio is bounded, but have no dictionaries, which could make any table look small enough.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matinee.session import run_concurrently
from matinee.sources.filesystem import SharedPath

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_ID = uuid4().hex
_process_folders: dict[str, SharedPath] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)
_cleanup_lock = Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for results with no explicit output path."""
    return _register_in_scope(
        f"{_get_shared_root(spark)}/matinee-{label}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads from it.

    The table exists until it is released, the enclosing ``scratch_scope`` ends or Python exits.
    """
    spark = rows.sparkSession
    path = _register_in_scope(f"{_get_process_folder(spark)}/{uuid4().hex}")
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="snappy"
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize the rows and collect the aggregates as observed metrics during the write."""
    observation = Observation()
    metrics = [aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)]
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, [observation.get[str(i)] for i in range(len(aggregates))]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    tasks = [partial(materialize, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, *tasks) if dfs else []


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize`` that are no longer needed.

    Other DataFrames are ignored, so a loop can release its initial state like any later one.
    """
    for df in dfs:
        if path := _table_paths.pop(df, None):
            SharedPath(df.sparkSession, path).remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of a loop, then release ``previous_df``."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate over a multi-step job. Blocks may
    overlap across threads: the last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        saved_settings = _saved_cleanup_settings.setdefault(spark, [])
        saved_settings.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, saved_settings.pop())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the block.

    DataFrames built in the block may depend on them, so write or collect results before it ends.
    """
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            SharedPath(spark, path).remove()


def _register_in_scope(path: str) -> str:
    if (scoped_paths := _folders_in_scope.get()) is not None:
        scoped_paths.append(path)
    return path


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's private directory for intermediate tables."""
    path = f"{_get_shared_root(spark)}/matinee-tables-{_PROCESS_ID}"
    if path not in _process_folders:
        _process_folders[path] = SharedPath(spark, path)
    return path


@atexit.register
def _remove_process_folders() -> None:
    # The JVM may have shut down already, in which case the directories are left behind.
    with suppress(Py4JError, ConnectionError):
        for folder in _process_folders.values():
            folder.remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()
