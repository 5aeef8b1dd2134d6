"""Readers for the raw exports: five CSV tables and a tab-separated lemma dictionary.

Each input is a file or a directory of files. Values are read as strings to preserve leading zeros.
"""

import csv
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    split,
    when,
)

from matinee.functions.fields import prevent_inlining, parse_csv_record, opens_quote
from matinee.session import run_concurrently
from matinee.sources.csv_records import (
    number_lines,
    merge_multiline_records,
    split_lines,
    strip_carriage_return,
)
from matinee.sources.filesystem import FileInfo, SharedPath
from matinee.sources.tables import TEXT_COLUMNS

DICTIONARY = "lemma_lines"
FILE_NAMES = {
    **{name: f"{name}.csv" for name in TEXT_COLUMNS},
    DICTIONARY: "lemma_lines.txt",
}
MALFORMED = "malformed_record"

# Alternative column names used by public rating and film exports.
HEADER_ALIASES = {
    "userId": "user_id",
    "movieId": "movie_id",
    "timestamp": "rated_at",
    "imdbId": "imdb_id",
    "year": "release_year",
}


class InputError(ValueError):
    """Raised when invalid input, such as a missing file or column, prevents a job from starting."""


class RawFiles:
    """Reader for the six raw inputs. ``file_names`` overrides entries in ``FILE_NAMES``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        resolved_names = {**FILE_NAMES, **(file_names or {})}
        self.paths = {
            name: f"{folder.rstrip('/')}/{file}"
            for name, file in resolved_names.items()
        }
        missing = [
            path for path in self.paths.values() if not SharedPath(spark, path).exists()
        ]
        if missing:
            raise InputError(f"missing input: {', '.join(missing)}")

    def read(self, name: str) -> DataFrame:
        """Read the raw input ``name`` with the columns of its Parquet counterpart."""
        if name == DICTIONARY:
            return read_lines(self.spark, self.paths[name])
        if name not in self._opened:
            self._opened[name] = read_csv_table(
                self.spark, self.paths[name], TEXT_COLUMNS[name]
            )
        return self._opened[name]

    def check_columns(self) -> None:
        """Open all CSV inputs to fail fast on missing columns."""
        run_concurrently(
            self.spark, *(partial(self.read, name) for name in TEXT_COLUMNS)
        )

    def listing(self) -> dict[str, list[FileInfo]]:
        """Return each input file's name, size and modification time for change detection."""
        return {
            path: SharedPath(self.spark, path).files() for path in self.paths.values()
        }


def read_csv_table(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    """Read ``columns`` from CSV files that share a header and escape quotes by doubling them.

    Each record produces one row. Values are preserved, including quoted line breaks, and empty
    values become null. Records that are malformed or whose field count differs from the header's
    have all-null values, with the raw text in the additional ``MALFORMED`` column.
    """
    lines = split_lines(spark, path, line_end="\n")
    record = strip_carriage_return(col("line"))
    header = "".join(lines.filter("block = 0").select(record).first() or "")
    field_names = next(csv.reader(header.splitlines()), [])
    aliases = {
        alias: name for alias, name in HEADER_ALIASES.items() if name not in field_names
    }
    field_names = [aliases.get(name, name) for name in field_names]
    missing = [name for name in columns if name not in field_names]
    if missing:
        raise InputError(f"{path} lacks the column {', '.join(missing)}")

    stats = _collect_csv_stats(lines.withColumn("is_header", record == header))
    if stats.other_header:
        raise InputError(
            f"{stats.other_header} has another header than the other files"
        )
    n_headers = stats.n_headers
    if stats.has_open_quote:
        lines = merge_multiline_records(lines, len(field_names))
        n_headers = lines.filter(record == header).count()
    records = lines.select(record.alias("record")).filter(col("record") != header)
    if n_headers > stats.n_files:
        # Restore data rows that were filtered out because they are identical to the header.
        records = records.union(
            spark.range(n_headers - stats.n_files).select(lit(header))
        )

    has_quotes = col("record").contains('"')
    fields = when(has_quotes, parse_csv_record("record", len(field_names))).otherwise(
        split("record", ",")
    )
    is_well_formed = array_size("fields").eqNullSafe(len(field_names))
    values = (
        when(is_well_formed, get("fields", field_names.index(name))) for name in columns
    )
    return records.withColumn("fields", prevent_inlining(fields)).select(
        *(nullif(value, lit("")).alias(name) for name, value in zip(columns, values)),
        when(~is_well_formed, col("record")).alias(MALFORMED),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``line_no, line_text``, ordering files by name."""
    return number_lines(split_lines(spark, path)).selectExpr(
        "line_no", "line AS line_text"
    )


def read_word_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the distinct non-empty lines of a text file, such as stop words or target IDs."""
    if not SharedPath(spark, path).exists():
        raise InputError(f"missing input: {path}")
    return spark.read.text(path).filter("value <> ''").toDF(column).distinct()


def create_word_list(
    spark: SparkSession, words: Sequence[str], column: str
) -> DataFrame:
    """Convert a short word list to a DataFrame whose size is known to the optimizer."""
    word_array = lit(list(words)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(word_array).alias(column))


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, used when none are provided."""
    return create_word_list(
        spark, StopWordsRemover.loadDefaultStopWords("english"), "word"
    )


def _collect_csv_stats(lines: DataFrame) -> Row:
    """Count files and header lines, and detect mismatched headers and unclosed quotes."""
    first_block_position = when(col("block") == 0, col("place_in_block"))
    first_header_position = F.min(when(col("is_header"), first_block_position))
    file_stats = lines.groupBy("file").agg(
        first_header_position.eqNullSafe(F.min(first_block_position)).alias(
            "has_header"
        ),
        count_if("is_header").alias("n_headers"),
        bool_or(opens_quote("line")).alias("has_open_quote"),
    )
    return file_stats.agg(
        F.min(when(~col("has_header"), col("file"))).alias("other_header"),
        count("*").alias("n_files"),
        F.sum("n_headers").alias("n_headers"),
        bool_or("has_open_quote").alias("has_open_quote"),
    ).first()
