"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, 1994).

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the
distance between two vectors is at least the difference of their distances to any pivot. Since
``2 q·x = |q|² + |x|² - |q - x|²``, the largest difference gives an upper bound on their inner
product. Candidates are scored in descending bound order until it falls below the k-th best score.

The same bound prunes entire regions. Candidates with the same two nearest pivots form a cell, and
adjacent cells form a region. Each query searches its home region first, uses the k-th score there
as a threshold, and is then routed only to the other regions whose upper bound meets that threshold.

Pruning effectiveness depends on the data: it skips nearly all candidates for clustered vectors and
almost none for uniformly distributed high-dimensional vectors. The result is exact either way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    size,
    transform,
    when,
)

from matinee.functions.vectors import from_matrix
from matinee.llm.vectors import is_finite, to_padded_matrix, sample_matrix, squared_norm
from matinee.operators.ranking import top_n
from matinee.operators.tiles import compare_in_tiles
from matinee.session import shuffle_partitions
from matinee.sources.scratch import (
    materialize,
    short_lived_shuffles,
    replace_materialized,
)

PIVOTS = 32
PIVOT_SAMPLE = 4096
MIN_BLOCK_ROWS = 4096
MAX_BLOCK_BYTES = 32 << 20

_TILES_PER_TASK = 4
_INITIAL_STEP_SIZE = 64
_NO_SCORE_THRESHOLD = -(2**63)
# Relative tolerances for stored distances and bounds, both well above the possible rounding error.
_DISTANCE_ERROR = 1e-6
_BOUND_ERROR = 1e-12


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), scaled)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = PIVOTS,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches its own
    id, and ties go to the smaller id. Queries and candidates are compared block by block, so
    neither input has to be small. The pivots (selected from ``PIVOT_SAMPLE`` vectors) and
    ``block_rows`` (computed by ``choose_block_size`` by default) affect only performance.

    Rows with a null id, vector or component are dropped, as are rows with a squared norm of 2^63 or
    more, whose scores could overflow 64 bits. Rows are deduplicated by id, keeping the greatest
    vector. Short vectors are zero-padded. Empty input produces empty output.
    """
    spark = queries.sparkSession
    with short_lived_shuffles(spark):
        valid_df = materialize(
            _filter_valid_vectors(queries, True).unionByName(
                _filter_valid_vectors(candidates, False)
            )
        )
        max_length, n_queries, n_candidates = valid_df.agg(
            F.max(size("vector")), count_if("is_query"), count_if("is_candidate")
        ).first()
        width = max_length or 1
        pivots = select_pivots(sample_matrix(valid_df, PIVOT_SAMPLE, width), n_pivots)
        block_rows = block_rows or choose_block_size(
            n_queries * n_candidates,
            shuffle_partitions(spark),
            8 * width + 4 * len(pivots),
        )
        indexed_df = replace_materialized(valid_df, _with_distances(valid_df, pivots))
        regions = Regions.of(indexed_df.filter("is_candidate"), len(pivots), block_rows)

        def search_regions(df: DataFrame) -> DataFrame:
            search_tile = partial(_search_tile, k=k, width=width, n_pivots=len(pivots))
            schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
            return compare_in_tiles(df, ["region"], search_tile, schema, block_rows)

        select_top_k = partial(
            top_n, keys=["query_id"], order=[desc("score"), "vec_id"], n=k
        )
        assigned_df = indexed_df.withColumns(
            {"region": regions.home(col("cell")), "floor": lit(_NO_SCORE_THRESHOLD)}
        ).drop("cell")
        home_matches = materialize(select_top_k(search_regions(assigned_df)))
        routed_queries = _route_queries(
            assigned_df.filter("is_query"),
            home_matches.filter(col("rank") == k),
            regions,
        )
        cross_region_matches = search_regions(
            routed_queries.unionByName(assigned_df.filter("is_candidate"))
        )
        top_matches = select_top_k(
            home_matches.drop("rank").unionByName(cross_region_matches)
        )
    return top_matches.select("query_id", col("rank").cast("int"), "vec_id", "score")


def choose_block_size(n_pairs: int, n_tasks: int, row_bytes: int) -> int:
    """Return the largest block size, in rows, that fits in memory and gives each task several tiles.

    Each row is shuffled once per block on the other side, and the search restarts in every block,
    so larger blocks shuffle fewer rows and prune more candidates.
    """
    target_rows = max(isqrt(n_pairs // (_TILES_PER_TASK * n_tasks)), MIN_BLOCK_ROWS)
    return max(min(target_rows, MAX_BLOCK_BYTES // row_bytes), 1)


def select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    columns = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.stack(columns, axis=1).astype(np.float32)


@dataclass(frozen=True)
class Regions:
    """Sorted non-empty cells, range-partitioned into regions at the ``starts`` offsets.

    Each cell stores its minimum and maximum distance to every pivot. There is at most one cell per
    pair of pivots, regardless of the number of candidates.
    """

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, n_pivots: int, max_rows: int) -> "Regions":
        """Pack ``cell, distances`` rows into regions of up to ``max_rows``, or one larger cell."""
        distances = [col("distances")[pivot] for pivot in range(n_pivots)]
        cell_stats = candidates.groupBy("cell").agg(
            count("*").alias("n_rows"),
            array(*map(F.min, distances)).alias("lows"),
            array(*map(F.max, distances)).alias("highs"),
        )
        cells = cell_stats.toArrow().sort_by("cell")
        starts, region_rows = [], max_rows
        for cell_idx, n_rows in enumerate(cells["n_rows"].to_pylist()):
            if region_rows + n_rows > max_rows:
                starts.append(cell_idx)
                region_rows = 0
            region_rows += n_rows
        lows, highs = (
            to_padded_matrix(cells[name], n_pivots).astype(np.float64)
            for name in ("lows", "highs")
        )
        return cls(cells["cell"].to_numpy(), lows, highs, np.array(starts, np.int64))

    def home(self, cell: Column) -> Column:
        """Return a cell's region. A cell with no candidates maps to the preceding cell's region."""
        boundaries = lit(self.cells[self.starts[1:]].tolist()).cast("array<int>")
        return size(F.filter(boundaries, lambda boundary: boundary <= cell))

    def in_reach(self, distances: np.ndarray, min_score: int) -> np.ndarray:
        """Return the regions where a query with these pivot distances could reach ``min_score``."""
        tolerance = _DISTANCE_ERROR * (self.highs.max(axis=1) + distances.max())
        min_distances = np.maximum(self.lows - distances, distances - self.highs).max(
            axis=1
        )
        min_distances = np.maximum(min_distances - tolerance, 0)
        # The first pivot is the origin, so the distance to it is the norm.
        query_norm = distances[0] + tolerance
        max_norms = self.highs[:, 0] + tolerance
        cell_bounds = np.minimum(
            (query_norm**2 + max_norms**2 - min_distances**2) / 2,
            query_norm * max_norms,
        )
        return np.flatnonzero(
            np.maximum.reduceat(cell_bounds, self.starts) >= min_score
        )


class PivotTable:
    """A block of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.n_scored = 0
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(axis=1).astype(np.float64)
        self._squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's inner product with the query."""
        min_distances = np.abs(self._by_pivot - distances[:, None]).max(axis=0)
        min_distances = np.maximum(
            min_distances - _DISTANCE_ERROR * (self._farthest + distances.max()), 0
        )
        squared_norm_sums = (
            self._squared_norms + np.square(query, dtype=np.float64).sum()
        )
        return (squared_norm_sums * (1 + _BOUND_ERROR) - min_distances**2) / 2

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = _NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of this block's top ``k`` candidates that reach ``min_score``."""
        bounds = self.upper_bounds(query, distances)
        pending = np.flatnonzero((bounds >= min_score) & (self.ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        ids = scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_STEP_SIZE)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_scores = self.vectors[batch] @ query
            meets_threshold = batch_scores >= min_score
            ids = np.concatenate([ids, self.ids[batch[meets_threshold]]])
            scores = np.concatenate([scores, batch_scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            min_score = scores[-1] if len(scores) == k else min_score
            pending = pending[bounds[pending] >= min_score]
            self.n_scored += len(batch)
            batch_size *= 4
        return ids, scores


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    return (
        df.filter(col("vec_id").isNotNull() & (squared_norm(vector) < 2.0**63))
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
        .withColumns({"is_query": lit(is_query), "is_candidate": lit(not is_query)})
    )


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the ``distances`` to all pivots and a ``cell`` id derived from the two nearest."""

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            # Exclude the origin from cell ids: in high dimensions it is almost always the nearest.
            nearest = np.argsort(distances[:, 1:], axis=1, kind="stable")[:, :2]
            cells = nearest @ np.array([len(pivots), 1])[: nearest.shape[1]]
            with_distances = batch.append_column("distances", from_matrix(distances))
            yield with_distances.append_column("cell", pa.array(cells, pa.int32()))

    return df.mapInArrow(
        add_distances, f"{df.schema.toDDL()}, distances ARRAY<FLOAT>, cell INT"
    )


def _route_queries(
    queries: DataFrame, kth_matches: DataFrame, regions: Regions
) -> DataFrame:
    """Replicate each query to every other ``region`` that could meet its threshold (``floor``)."""

    @arrow_udf("array<int>")
    def find_candidate_regions(distances: pa.Array, min_scores: pa.Array) -> pa.Array:
        query_rows = zip(
            to_padded_matrix(distances, regions.lows.shape[1]), min_scores.to_numpy()
        )
        region_ids = [
            regions.in_reach(row, min_score).astype(np.int32)
            for row, min_score in query_rows
        ]
        return pa.array(region_ids, pa.list_(pa.int32()))

    routed = materialize(
        queries.join(kth_matches.selectExpr("query_id AS id", "score"), "id", "left")
        .withColumn("floor", coalesce("score", "floor"))
        .withColumn(
            "others",
            array_except(find_candidate_regions("distances", "floor"), array("region")),
        )
    )
    return routed.withColumn("region", explode("others")).select(queries.columns)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, n_pivots: int
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = to_padded_matrix(table["vector"], width)
        return (
            table["id"].to_numpy(),
            vectors,
            to_padded_matrix(table["distances"], n_pivots),
        )

    pivot_table = PivotTable(*to_arrays(candidates))
    matches = [np.empty((3, 0), np.int64)]
    for query_id, query, distances, min_score in zip(
        *to_arrays(queries), queries["floor"].to_numpy()
    ):
        ids, scores = pivot_table.search(query_id, query, distances, k, min_score)
        matches.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])
