"""Per-group ranking that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize

# Up to this many rows per group, Spark applies the window group limit before the shuffle.
# Larger limits fall back to range-partitioned ranking.
MAX_PUSHDOWN_LIMIT = 1000


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    if n > MAX_PUSHDOWN_LIMIT:
        return rank_all(rows.drop(rank), keys, order, rank).filter(col(rank) <= n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("_place", row_number).filter(f"_place <= {n}")
    return top_rows.withColumn(rank, col("_place").cast("long")).drop("_place")


def rank_all(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Number all rows from 1 within each group, or across the whole table if ``keys`` is empty.

    Rows are sorted into evenly sized range partitions, so a large group spans many tasks. A row's
    rank is its position within its group in that partition, plus the group's row count in all
    preceding partitions.
    """
    partitioned = materialize(
        rows.orderBy(*keys, *order).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # This window sees at most one row per group and range partition, regardless of group size.
    cumulative_window = Window.partitionBy(*(keys or [isnull("_range")])).orderBy(
        "_range"
    )
    offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            "_range",
            *keys,
            (F.sum("size").over(cumulative_window) - col("last_row")).alias("_offset"),
        )
    )
    with_offsets = lookup_join(partitioned, materialize(offsets), ["_range", *keys])
    return with_offsets.select(*rows.columns, expr("_row + _offset").alias(rank))
