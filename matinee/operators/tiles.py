"""Task-local pairwise comparison of rows that share a key, in tiles of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    expr,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matinee.operators.joins import lookup_join, repartition_for_fanout
from matinee.sources.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare(queries, candidates)`` per tile, covering each same-key pair exactly once.

    ``df`` must have an ``id`` and the flags ``is_query`` and ``is_candidate``. Each key's queries
    and candidates are hashed into blocks of about ``block_size`` rows, and each pair of blocks is
    a tile. This spreads a hot key across many tasks, and a task outputs only the pairs that
    ``compare`` returns.
    """

    def count_blocks(flag_col: str) -> Column:
        return ceil(count_if(flag_col) / block_size).cast("int")

    grid_sizes = df.groupBy(*keys).agg(
        count_blocks("is_query").alias("_height"),
        count_blocks("is_candidate").alias("_width"),
    )
    height = col("_height").cast("long")
    width = col("_width").cast("long")
    grid_row = pmod(xxhash64("id"), height)
    grid_col = pmod(xxhash64("id"), width)
    query_tiles = when(
        col("is_query"), sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    candidate_tiles = when(
        col("is_candidate"), sequence(grid_col, height * width - 1, width)
    )
    tile_ids = array_union(
        query_tiles.otherwise(array()), candidate_tiles.otherwise(array())
    )
    with_grid = lookup_join(
        df, materialize(grid_sizes.filter(height * width > 0)), keys
    )
    tiled = with_grid.withColumn("_tile", explode(tile_ids)).withColumns(
        {
            "is_query": col("is_query") & (expr("_tile div _width") == grid_row),
            "is_candidate": col("is_candidate") & (col("_tile") % width == grid_col),
        }
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile.filter(tile["is_query"]), tile.filter(tile["is_candidate"]))

    repartitioned = repartition_for_fanout(
        tiled.drop("_height", "_width"), *keys, "_tile"
    )
    return repartitioned.groupBy(*keys, "_tile").applyInArrow(compare_tile, schema)


def pop_top_scores(
    scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``n`` finite scores.

    Selected scores are overwritten in place with ``-inf``. Ties go to the lowest column index.
    """
    row_indices = np.arange(len(scores))
    col_indices = np.zeros((min(n, scores.shape[1]), len(scores)), np.int64)
    values = np.zeros(col_indices.shape)
    for rank in range(len(col_indices)):
        col_indices[rank] = scores.argmax(axis=1)
        values[rank] = scores[row_indices, col_indices[rank]]
        scores[row_indices, col_indices[rank]] = -np.inf
    is_finite = np.isfinite(values)
    return np.nonzero(is_finite)[1], col_indices[is_finite], values[is_finite]
