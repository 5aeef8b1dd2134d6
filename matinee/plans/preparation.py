"""Ingest raw files into clean tables and reconcile the row counts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from matinee.operators.cleaning import CLEANERS
from matinee.session import run_concurrently
from matinee.sources.files import RawFiles
from matinee.sources.scratch import materialize_with_metrics, release
from matinee.sources.store import TableStore, Transaction


def prepare_inputs(files: RawFiles, output: str) -> DataFrame:
    """Write the six clean tables to ``output``, and their invalid rows to '<name>_rejected'.

    Returns the number of rows read, rejected as invalid, deduplicated by key and written for each
    raw input. All tables are committed atomically.
    """
    files.check_columns()
    with TableStore(files.spark, output).transaction() as txn:
        tasks = (partial(_prepare_input, txn, files, name) for name in CLEANERS)
        row_counts = reduce(
            DataFrame.unionByName, run_concurrently(files.spark, *tasks)
        )
        return txn.replace("row_counts", row_counts)


def _prepare_input(changes: Transaction, files: RawFiles, name: str) -> DataFrame:
    cleaner = CLEANERS[name]
    raw = files.read(cleaner.raw_name)
    flagged, (n_read, n_rejected) = materialize_with_metrics(
        raw.withColumn("_is_valid", cleaner.is_valid()),
        count("*"),
        count_if(~col("_is_valid")),
    )
    cleaned, _ = run_concurrently(
        files.spark,
        lambda: changes.replace(name, cleaner.load(flagged)),
        lambda: changes.replace(
            f"{name}_rejected", flagged.filter("NOT _is_valid")[raw.columns]
        ),
    )
    release(flagged)
    return cleaned.select(
        lit(cleaner.raw_name).alias("input_name"),
        lit(n_read).cast("long").alias("rows_read"),
        lit(n_rejected).cast("long").alias("rows_rejected"),
        (n_read - n_rejected - count("*")).alias("rows_merged"),
        count("*").alias("rows_written"),
    )
