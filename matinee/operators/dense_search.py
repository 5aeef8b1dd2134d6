"""Exact maximum inner product search over low-dimensional dense vectors.

Members are clustered into subcells. A member's score against a unit query is at most the score of
its subcell's center plus the radius. Subcells are grouped into a few large cells, so that a query
that probes many subcells is replicated only a few times. Each query first probes its most promising
cell to get a threshold (``bar``), its n-th best score so far. It then probes every cell containing
a subcell whose upper bound meets that threshold. Only those subcells are scored, and the threshold
tightens as scoring proceeds.

The number of probes is not capped. How many cells are pruned depends on how the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sqrt,
    xxhash64,
)

from matinee.functions import sparse
from matinee.functions.scores import RANK_DECIMALS
from matinee.functions.vectors import dot, to_matrix
from matinee.operators.ranking import top_n
from matinee.operators.tiles import pop_top_scores, compare_in_tiles
from matinee.sources.scratch import materialize, short_lived_shuffles

MEMBERS_PER_CELL = 128
# Centers are fitted on a sample and sent to every task, so their number is capped. A larger
# table gets larger subcells, which only loosens the bounds.
MAX_SUBCELLS = 8192
# The cell count exceeds this only once each cell fills half a block.
SMALL_CELL_COUNT = 16

_LEADER_CELL_ID = -1
_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 6
_BLOCK_ROWS = 131_072
_ROW_BATCH_SIZE = 256
_SUBCELL_BATCH_SIZE = 32
_SCORE_BATCH_SIZE = 1 << 18
_MARGIN = 1e-6


class Cells(NamedTuple):
    """The center, radius and maximum member norm (``longest``) of each cell."""

    centers: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def bounds(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return score upper bounds per unit query (row) and cell, given its radius and max norm."""
        norms = np.linalg.norm(self.centers, axis=1)
        dots = unit_queries @ self.centers.T
        angles = np.arccos(_cosines(dots, norms))
        cap_numerators = self.longest**2 + norms**2 - self.radii**2
        cap_angles = np.arccos(_cosines(cap_numerators, 2 * self.longest * norms))
        # Use the ball's optimum unless it exceeds the max norm; the optimum then lies at that norm.
        exceeds_norm = (
            norms**2 + 2 * self.radii * dots + self.radii**2 > self.longest**2
        )
        cap_bounds = self.longest * np.cos(np.maximum(angles - cap_angles, 0))
        return np.where(exceeds_norm, cap_bounds, dots + self.radii) + _MARGIN * (
            1 + self.longest
        )

    def only(self, indices: np.ndarray) -> Cells:
        return Cells(*(field[indices] for field in self))

    def reached_by(
        self, unit_queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the indices of queries that may meet their threshold in at least one cell."""
        max_norm = self.longest.max()
        rows = np.flatnonzero(thresholds <= max_norm + _MARGIN * (1 + max_norm))
        unit_queries = unit_queries[rows]
        return rows[
            (self.bounds(unit_queries) >= thresholds[rows, None]).any(axis=1)
            | ~unit_queries.any(axis=1)
        ]


class DenseSearch:
    """Search index over ``members``, a table of unique string ids and vectors of size ``width``.

    When norms vary widely, the highest-norm members give every query a high initial threshold. The
    top ``n_leaders`` members by norm then form a separate cell, which all queries probe first.
    """

    def __init__(
        self,
        members: DataFrame,
        width: int,
        n_leaders: int = 0,
        cell_members: int = MEMBERS_PER_CELL,
    ):
        self._width = width
        self._has_leaders = n_leaders > 0
        members = members.toDF("id", "vector")
        norm = sqrt(dot("vector", "vector", range(width)))
        leaders = materialize(members.orderBy(norm.desc(), "id").limit(n_leaders))
        members = members.join(leaders, "id", "left_anti")
        n_members = members.count()
        n_subcells = min(ceil(n_members / cell_members), MAX_SUBCELLS)
        sample = (
            members.orderBy(xxhash64("id"))
            .limit(n_subcells * _SAMPLE_PER_CELL)
            .toArrow()
        )
        centers = _kmeans(
            to_matrix(sample["vector"].combine_chunks(), width), n_subcells
        )

        @arrow_udf("struct<center: int, distance: double>")
        def assign_center(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors, width)
            nearest = _find_nearest_centers(points, centers).astype(np.int32)
            distances = np.linalg.norm(points - centers[nearest], axis=1)
            return pa.StructArray.from_arrays(
                [nearest, distances], ["center", "distance"]
            )

        assigned = members.withColumn("place", assign_center("vector")).select(
            "id", "vector", "place.*"
        )
        assigned = materialize(assigned)
        subcell_stats = assigned.groupBy("center").agg(
            F.max("distance"), F.max(norm), count("*")
        )
        # Sort by descending max norm, so that low-norm members share cells that few queries probe.
        subcell_stats = sorted(
            subcell_stats.collect(), key=lambda row: (-row[2], row[0])
        )
        center_ids, radii, max_norms, sizes = np.array(subcell_stats).reshape(-1, 4).T
        center_ids = center_ids.astype(np.int32)
        n_cells = max(SMALL_CELL_COUNT, ceil(2 * n_members / _BLOCK_ROWS))
        self._subcells = Cells(centers[center_ids], radii, max_norms)
        self._cells = ((sizes.cumsum() - sizes) * n_cells // max(n_members, 1)).astype(
            np.int32
        )
        subcell_ids = np.arange(len(center_ids), dtype=np.int32)
        cell_lookup = pa.table(
            {"center": center_ids, "subcell": subcell_ids, "cell": self._cells}
        )
        assigned = assigned.join(
            broadcast(members.sparkSession.createDataFrame(cell_lookup)), "center"
        )
        self._members = assigned.select("id", "vector", "subcell", "cell").union(
            leaders.select("id", "vector", lit(_LEADER_CELL_ID), lit(_LEADER_CELL_ID))
        )

    def best(self, queries: DataFrame, excluded: DataFrame, n: int) -> DataFrame:
        """Return each query's top ``n`` members as ``query_id, rank, member_id, score``.

        Ties are broken by member id. ``queries`` has the same schema as the members. ``excluded``
        lists (query id, member id) pairs that must not be returned.
        """
        norm = sqrt(dot("vector", "vector", range(self._width)))
        unit_queries = queries.toDF("id", "vector").withColumn("length", norm)
        normalize_exprs = (
            f"nvl(try_divide(vector[{i}], length), 0d)" for i in range(self._width)
        )
        unit_queries = unit_queries.withColumn(
            "vector", expr(f"array({', '.join(normalize_exprs)})")
        )

        exclusions = excluded.toDF("id", "member_id").groupBy("id")
        unit_queries = unit_queries.join(
            exclusions.agg(collect_list("member_id").alias("excluded")), "id", "left"
        )

        def rank_candidates(candidates: DataFrame) -> DataFrame:
            return materialize(
                top_n(candidates, ["query_id"], [desc("merit"), "member_id"], n)
            )

        with short_lived_shuffles(queries.sparkSession):
            unit_queries, no_threshold = materialize(unit_queries), lit(-np.inf)
            first_pass = rank_candidates(
                self._score(
                    self.visits(
                        unit_queries.withColumn("bar", no_threshold), first=True
                    ),
                    n,
                )
            )
            thresholds = first_pass.filter(col("rank") == n).selectExpr(
                "query_id AS id", "merit AS bar"
            )
            unit_queries = unit_queries.join(thresholds, "id", "left").withColumn(
                "bar", coalesce("bar", no_threshold)
            )
            second_pass = self._score(self.visits(unit_queries, first=False), n)
            top_matches = rank_candidates(
                first_pass.drop("rank").unionByName(second_pass)
            )
        return top_matches.selectExpr(
            "query_id", "rank", "member_id", "merit * length AS score"
        )

    def visits(self, unit_queries: DataFrame, first: bool) -> DataFrame:
        """Pair each unit query with the cells to probe.

        With ``first``, this is its initial cell; otherwise, every other cell that may meet its
        threshold (``bar``).
        """
        if first and self._has_leaders:
            return unit_queries.withColumn("cell", lit(_LEADER_CELL_ID))
        subcells = self._subcells
        cells = self._cells
        width = self._width
        probe_best_first = not self._has_leaders
        batch_starts = np.flatnonzero(
            sparse.run_places(cells) % _SUBCELL_BATCH_SIZE == 0
        )
        batches = [] if first else np.split(np.arange(len(cells)), batch_starts[1:])

        @arrow_udf("array<int>")
        def select_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            points = to_matrix(vectors, width)
            probe_mask = np.zeros((len(points), cells[-1] + 1), bool)
            for batch in batches:
                is_selected = probe_mask[:, cells[batch[0]]]
                pending_thresholds = np.where(
                    is_selected, np.inf, thresholds.to_numpy()
                )
                is_selected[
                    subcells.only(batch).reached_by(points, pending_thresholds)
                ] = True
            for rows in (
                _chunk_rows(np.arange(len(points)), _ROW_BATCH_SIZE)
                if probe_best_first
                else ()
            ):
                probe_mask[rows, cells[_find_best_cells(points[rows], subcells)]] = (
                    first
                )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, probe_mask.nonzero()[1].astype(np.int32)
            )

        probe_cells = (
            select_cells("vector", "bar") if len(cells) else array().cast("array<int>")
        )
        return materialize(unit_queries.withColumn("cells", probe_cells)).selectExpr(
            *unit_queries.columns, "explode(cells) AS cell"
        )

    def _score(self, probes: DataFrame, n: int) -> DataFrame:
        combined = probes.withColumn("is_query", lit(True)).unionByName(
            self._members.withColumn("is_query", lit(False)), allowMissingColumns=True
        )
        return compare_in_tiles(
            combined.withColumn("is_candidate", ~col("is_query")),
            ["cell"],
            partial(_score_tile, n=n, width=self._width, subcells=self._subcells),
            "query_id STRING, length DOUBLE, member_id STRING, merit DOUBLE",
            _BLOCK_ROWS,
        )


class _TopNAccumulator:
    """Tracks the running top ``n`` members and score thresholds (``bars``) of a tile's queries."""

    def __init__(self, thresholds: np.ndarray, n: int):
        self.bars, self._n = thresholds.copy(), n
        self._merits = np.full((len(thresholds), n), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def enter(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        for _ in range(self._n):
            row_idx, col_idx, top_scores = pop_top_scores(scores, 1)
            meets_threshold = top_scores >= self.bars[rows[row_idx]]
            query_idx = rows[row_idx[meets_threshold]]
            top_scores = top_scores[meets_threshold]
            self._found.append(
                (query_idx, columns[col_idx[meets_threshold]], top_scores)
            )
            self._merits[query_idx] = np.sort(
                np.column_stack([self._merits[query_idx, 1:], top_scores])
            )
            self.bars[query_idx] = np.maximum(
                self.bars[query_idx], self._merits[query_idx, 0]
            )

    def winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, column and score of each row's top ``n``, breaking ties by lowest column."""
        rows, columns, scores = map(np.concatenate, zip(*self._found))
        top_idx = np.flatnonzero(scores >= self.bars[rows])
        top_idx = top_idx[
            np.lexsort((columns[top_idx], -scores[top_idx], rows[top_idx]))
        ]
        top_idx = top_idx[sparse.run_places(rows[top_idx]) < self._n]
        return rows[top_idx], columns[top_idx], scores[top_idx]


def _score_tile(
    queries: pa.Table, members: pa.Table, n: int, width: int, subcells: Cells
) -> pa.Table:
    members = members.sort_by("id")
    query_vectors, member_vectors = (
        to_matrix(t["vector"].combine_chunks(), width) for t in (queries, members)
    )
    subcell_ids = members["subcell"].to_numpy()
    excluded = queries["excluded"].combine_chunks()
    excluded_members = sparse.places(excluded.flatten(), members["id"])
    query_idx = pc.list_parent_indices(excluded).to_numpy()[excluded_members >= 0]
    excluded_members = excluded_members[excluded_members >= 0]
    accumulator = _TopNAccumulator(queries["bar"].to_numpy(), n)
    for subcell_id in np.unique(subcell_ids):
        columns = np.flatnonzero(subcell_ids == subcell_id)
        active_rows = np.arange(len(query_vectors))
        if subcell_id != _LEADER_CELL_ID:
            active_rows = subcells.only([subcell_id]).reached_by(
                query_vectors, accumulator.bars
            )
            active_rows = _prefilter_rows(
                active_rows, query_vectors, member_vectors[columns], accumulator.bars
            )
        in_subcell = subcell_ids[excluded_members] == subcell_id
        excluded_rows = query_idx[in_subcell]
        excluded_cols = columns.searchsorted(excluded_members[in_subcell])
        for rows in _chunk_rows(active_rows, ceil(_SCORE_BATCH_SIZE / len(columns))):
            scores = np.round(
                query_vectors[rows] @ member_vectors[columns].T, RANK_DECIMALS
            )
            exclusion_idx = np.arange(
                *excluded_rows.searchsorted([rows[0], rows[-1] + 1])
            )
            exclusion_idx = exclusion_idx[np.isin(excluded_rows[exclusion_idx], rows)]
            scores[
                rows.searchsorted(excluded_rows[exclusion_idx]),
                excluded_cols[exclusion_idx],
            ] = -np.inf
            accumulator.enter(rows, columns, scores)
    rows, columns, top_scores = accumulator.winners()
    result_columns = [
        queries["id"].take(rows),
        queries["length"].take(rows),
        members["id"].take(columns),
    ]
    return pa.table(
        [*result_columns, top_scores],
        names=["query_id", "length", "member_id", "merit"],
    )


def _prefilter_rows(
    rows: np.ndarray,
    unit_queries: np.ndarray,
    members: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Keep the rows that meet their threshold in float32, allowing for worst-case rounding error."""
    width = members.shape[1]
    max_norm = np.linalg.norm(members, axis=1).max()
    tolerance = width * np.finfo(np.float32).eps * max_norm + _MARGIN * (1 + max_norm)
    members_f32 = members.astype(np.float32)
    filtered_batches = [
        batch[
            (members_f32 @ unit_queries[batch].astype(np.float32).T).max(axis=0)
            >= thresholds[batch] - tolerance
        ]
        for batch in _chunk_rows(
            rows, ceil(_SCORE_BATCH_SIZE / max(len(members), width))
        )
    ]
    return np.concatenate([rows[:0], *filtered_batches])


def _chunk_rows(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _find_best_cells(points: np.ndarray, cells: Cells) -> np.ndarray:
    # Unlike a matrix product, einsum sums in the same order regardless of batch size.
    return np.einsum("ik,jk->ij", points, cells.centers).argmax(axis=1)


def _cosines(products: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return ``products / norms`` clipped to [-1, 1], or -1 (the widest angle) for a zero norm."""
    ratios = np.divide(products, norms, out=np.full_like(products, -1), where=norms > 0)
    return ratios.clip(-1, 1)


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centers).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centers.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centers = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS if k else 0):
        nearest = _find_nearest_centers(points, centers)
        sums = np.zeros_like(centers)
        sizes = np.bincount(nearest, minlength=len(centers))
        np.add.at(sums, nearest, points)
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers
