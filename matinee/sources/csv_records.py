"""Split CSV files into records in parallel, isolating malformed lines.

Each line is a record, unless it opens a quoted value that a later line closes and the whole span
forms a well-formed record. A truncated line or unmatched quote therefore affects only that row,
and record boundaries are independent of file size and Spark's input splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from matinee.functions.fields import closes_quote, parse_csv_record, opens_quote
from matinee.operators.joins import skew_join
from matinee.operators.ranking import rank_all
from matinee.sources.scratch import materialize

_FILE_ORDER = ["file", "block", "place_in_block"]


def split_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file or directory as rows of ``line``, ``file``, ``block`` and ``place_in_block``."""
    return spark.read.text(path, lineSep=line_end).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a global ``line_no`` to the output of ``split_lines``, ordering files by name."""
    return rank_all(lines, [], _FILE_ORDER, "line_no")


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def merge_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the ``line`` column with each multiline record merged into a single row."""
    lines = number_lines(lines).select("file", "line_no", "line")

    # A value can only span from one line with an odd number of quotes to the next such line.
    n_quotes = octet_length("line") - octet_length(replace("line", lit('"')))
    unbalanced = rank_all(lines.filter(n_quotes % 2 == 1), [], ["line_no"], "pair")
    opening = unbalanced.filter(opens_quote("line")).selectExpr(
        "file", "pair", "line_no AS first"
    )
    closing = unbalanced.filter(closes_quote("line")).selectExpr(
        "file", "pair - 1 AS pair", "line_no"
    )
    spans = opening.join(closing, ["file", "pair"]).selectExpr(
        "pair", "first", "line_no AS last"
    )

    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    candidates = (
        _explode_line_spans(spans)
        .join(lines, "line_no")
        .groupBy(spans.columns)
        .agg(array_join(sorted_lines, "\n").alias("line"))
        .withColumn("record", strip_carriage_return(col("line")))
        .filter(parse_csv_record("record", n_fields).isNotNull())
        .drop("record")
    )

    # A line that closes one record cannot open the next, so keep every other consecutive pair.
    runs = rank_all(candidates, [], ["pair"]).withColumn(
        "run", col("pair") - col("rank")
    )
    run_starts = runs.groupBy("run").agg(F.min("pair").alias("first_pair"))
    multiline_records = materialize(
        skew_join(runs, run_starts, "run").filter("(pair - first_pair) % 2 = 0")
    )
    single_line_records = lines.join(
        _explode_line_spans(multiline_records), "line_no", "left_anti"
    )
    return single_line_records.select("line").union(multiline_records.select("line"))


def _explode_line_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumn("line_no", explode(sequence("first", "last")))
