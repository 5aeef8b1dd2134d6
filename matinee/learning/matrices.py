"""Distributed linear algebra shared by the models, on DataFrames with a key and a ``vector``."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions import sparse
from matinee.functions.vectors import from_matrix, hashed_vector, sums, to_matrix
from matinee.operators.blocks import block_of, count_blocks, per_block
from matinee.operators.joins import skew_join
from matinee.operators.plot_text import remove_stop_words, term_counts
from matinee.sources.scratch import (
    materialize,
    release,
    short_lived_shuffles,
    replace_materialized,
)

# Added to a term's document frequency so that the rarest terms do not dominate.
_DAMPING = 5

_ENTRIES_PER_BATCH = 1 << 18
_SIDES = ("row", "column")
_PACKED_BLOCK_SCHEMA = (
    "block INT, row_ids ARRAY<STRING>, rows BINARY, column_ids ARRAY<STRING>, columns BINARY, "
    "weights BINARY, homes BINARY"
)
# A message from one block to another, covering all the columns they share.
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "sender": pa.int32(), "ids": pa.list_(pa.string())}
    | dict.fromkeys(["vectors", "gram", "counts", "entries", "sums"], pa.binary())
)

Terms = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


class FactorSolver(NamedTuple):
    """Defines how to compute one side's factor vectors, of length ``width``, from the other's.

    ``solve`` receives the summed ``terms`` (one row per id) and the other side's Gram matrix.
    """

    terms: Terms
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray]
    width: int


class SparseMatrix:
    """A sparse matrix of two string ids and a weight, packed once for repeated multiplication.

    It is partitioned into blocks by row, so the first id should be the one without skew. Each
    vector is sent once to every block that needs it, and products are summed within the block.
    """

    def __init__(self, entries: DataFrame):
        self._sides = dict(zip(entries.columns, _SIDES))
        self._n_blocks = count_blocks(entries.sparkSession, entries.count())
        block = block_of("row", self._n_blocks)
        assigned = entries.toDF(*_SIDES, "weight").withColumn("block", block)
        blocks = assigned.repartitionById(self._n_blocks, "block")
        blocks = blocks.withColumn("home", block_of("column", self._n_blocks)).groupBy(
            "block"
        )
        self._blocks = materialize(
            blocks.applyInArrow(_pack_block, _PACKED_BLOCK_SCHEMA)
        )

    def factorize(
        self,
        initial_vectors: DataFrame,
        solver: FactorSolver,
        steps: int,
        iterations_per_batch: int = 1,
    ) -> tuple[DataFrame, DataFrame]:
        """Alternately fit row and column factors, starting from an initial vector per column.

        Row factors are solved within their block and only emitted at the end. Each column is solved
        in its *home* block. Two blocks exchange one message per step rather than a row per column.
        An iteration is two steps. Iterations in a batch share one shuffle of the matrix and
        materialize nothing in between, but their shuffle files are kept until the batch finishes.
        """
        n_blocks = self._n_blocks
        message_schema = from_arrow_schema(_MESSAGE_SCHEMA).toDDL()
        (row_key, column_key), vector_schema = (
            self._sides,
            "id STRING, vector ARRAY<DOUBLE>",
        )

        def request_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                yield from _build_requests(block, n_blocks).to_batches()

        def build_initial_responses(requests: pa.Table, vectors: pa.Table) -> pa.Table:
            ids = vectors["id"].combine_chunks()
            return _build_responses(
                requests,
                ids,
                to_matrix(vectors["vector"].combine_chunks(), solver.width),
            )

        def aggregate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_partial_aggregates(
                block, _solve_rows(block, responses, solver), solver, n_blocks
            )

        def fit_columns(partials: pa.Table) -> pa.Table:
            return _build_responses(
                partials, *_solve_columns(partials.sort_by("sender"), solver)
            )

        def emit_row_factors(block: pa.Table, responses: pa.Table) -> pa.Table:
            vectors = from_matrix(_solve_rows(block, responses, solver))
            return pa.table({"id": sparse.flat(block["row_ids"]), "vector": vectors})

        def emit_column_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in _iter_rows(batches):
                vectors = from_matrix(
                    _concat_buffers(message["vectors"]).reshape(-1, solver.width)
                )
                yield pa.record_batch(
                    {"id": sparse.flat(message["ids"]), "vector": vectors}
                )

        def cogroup_with_blocks(
            responses: DataFrame, combine: Callable, schema: str
        ) -> DataFrame:
            addressed = responses.where("block IS NOT NULL")
            return per_block(self._blocks, addressed, n_blocks, combine, schema)

        def run_iteration(responses: DataFrame) -> DataFrame:
            partials = cogroup_with_blocks(
                responses, aggregate_block, message_schema
            ).repartitionById(n_blocks, "block")
            return partials.groupBy("block").applyInArrow(fit_columns, message_schema)

        requests = self._blocks.select("block", "column_ids", "homes").mapInArrow(
            request_vectors, message_schema
        )
        home_vectors = initial_vectors.toDF("id", "vector").withColumn(
            "block", block_of("id", n_blocks)
        )
        with short_lived_shuffles(initial_vectors.sparkSession):
            responses = materialize(
                per_block(
                    requests,
                    home_vectors,
                    n_blocks,
                    build_initial_responses,
                    message_schema,
                )
            )
            for remaining in range((steps - 1) // 2, 0, -iterations_per_batch):
                updated = responses
                for _ in range(min(remaining, iterations_per_batch)):
                    updated = run_iteration(updated)
                responses = replace_materialized(responses, updated)
            row_factors = materialize(
                cogroup_with_blocks(responses, emit_row_factors, vector_schema).toDF(
                    row_key, "vector"
                )
            )
            home_messages = (
                responses if steps % 2 else run_iteration(responses)
            ).where("block IS NULL")
            column_factors = materialize(
                home_messages.mapInArrow(emit_column_factors, vector_schema).toDF(
                    column_key, "vector"
                )
            )
        release(responses)
        return row_factors, column_factors

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Multiply the matrix by one side's vectors, returning a vector per id of the other."""
        return self.sums(vectors, weighted, width)

    def sums(self, vectors: DataFrame, terms: Terms, width: int) -> DataFrame:
        """Aggregate one side's vectors into a ``vector`` of summed terms per id of the other.

        ``terms`` receives the weights of a batch of entries and their vectors, transposed to one
        row for each of the ``width`` dimensions.
        """
        source_side = self._sides[vectors.columns[0]]
        ((key, target_side),) = (
            side for side in self._sides.items() if side[1] != source_side
        )
        vectors = vectors.toDF("id", "vector")
        if source_side == "row":
            vectors = vectors.withColumn("block", block_of("id", self._n_blocks))
        else:
            required_ids = self._blocks.selectExpr("block", "explode(column_ids) AS id")
            vectors = skew_join(required_ids, vectors, "id")

        def sum_block(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
            ids = sparse.flat(block[f"{target_side}_ids"])
            order = sparse.places(
                sparse.flat(block[f"{source_side}_ids"]), block_vectors["id"]
            )
            matrix = to_matrix(block_vectors["vector"].combine_chunks(), width)[order]
            totals = _sum_terms(
                terms,
                matrix,
                *_unpack_entries(block, source_side, target_side),
                len(ids),
            )
            return pa.table([ids, from_matrix(totals)], [key, "vector"])

        schema = f"{key} STRING, vector ARRAY<DOUBLE>"
        totals = per_block(self._blocks, vectors, self._n_blocks, sum_block, schema)
        if target_side == "row":
            return totals
        total = sums(f"vector[{dim}]" for dim in range(_count_terms(terms, width)))
        return (
            totals.repartition(self._n_blocks, key)
            .groupBy(key)
            .agg(total.alias("vector"))
        )


def weighted(weights: np.ndarray, slots: np.ndarray) -> Iterator[np.ndarray]:
    """Return the terms of a standard matrix product: each dimension times the entry weights."""
    return (weights * slot for slot in slots)


def build_plot_matrix(
    catalog: DataFrame, lemmas: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Build the film-term matrix ``catalog_id, term, weight``, normalized by row and column counts.

    Normalization keeps long plots and frequent terms from dominating the leading components. Stop
    words and terms that occur in only one film say nothing about similarity and are dropped.
    """
    film_terms = materialize(
        remove_stop_words(term_counts(catalog, lemmas), stop_words, "term")
    )
    shared_terms = skew_join(
        film_terms, film_terms.groupBy("term").count().where("count > 1"), "term"
    )
    weight = f"1 / sqrt(count(*) OVER (PARTITION BY catalog_id) * (count + {_DAMPING})) AS weight"
    return materialize(shared_terms.selectExpr("catalog_id", "term", weight))


def initialize_vectors(
    df: DataFrame, key: str, width: int, low: float = -0.5
) -> DataFrame:
    """Return a pseudorandom vector per distinct key, with values from ``low`` to ``low + 1``."""
    return (
        df.select(key).distinct().withColumn("vector", hashed_vector(key, width, low))
    )


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum the vectors' outer products. The result is ``width`` by ``width`` for any row count."""
    exploded = vectors.select("vector", posexplode("vector").alias("slot", "value"))
    products = sums(f"value * vector[{dim}]" for dim in range(width))
    gram = np.zeros((width, width))
    for dim, row in exploded.groupBy("slot").agg(products).collect():
        gram[dim] = row
    return gram


def map_vectors(
    vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to each batch of vectors, passed as the rows of a matrix."""

    @arrow_udf("array<double>")
    def transform_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(batch, width)))

    return vectors.withColumn("vector", transform_batch("vector"))


def _pack_block(entries: pa.Table) -> pa.Table:
    """Pack a block into one row: the distinct ids of each side and each entry's indices into them.

    Columns are sorted by home block.
    """
    (row_ids, rows), (column_ids, columns) = (
        sparse.numbered(entries[side]) for side in _SIDES
    )
    order = np.argsort(rows * len(column_ids) + columns)
    homes = np.zeros(len(column_ids), np.int32)
    homes[columns] = entries["home"].to_numpy()
    home_order = np.argsort(homes, kind="stable")
    column_ids = column_ids.take(home_order)
    columns = np.argsort(home_order)[columns]
    return pa.table(
        {
            "block": entries["block"][:1],
            "row_ids": pa.ListArray.from_arrays([0, len(row_ids)], row_ids),
            "rows": [rows[order].astype(np.int32).tobytes()],
            "column_ids": pa.ListArray.from_arrays([0, len(column_ids)], column_ids),
            "columns": [columns[order].astype(np.int32).tobytes()],
            "weights": [
                entries["weight"].to_numpy().astype(np.float64)[order].tobytes()
            ],
            "homes": [homes[home_order].tobytes()],
        }
    )


def _unpack_entries(
    block: pa.Table, source_side: str, target_side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights, source indices and target indices of a block's entries."""
    sources, targets = (
        _concat_buffers(block[f"{side}s"], np.int32)
        for side in (source_side, target_side)
    )
    return _concat_buffers(block["weights"]), sources, targets


def _count_terms(terms: Terms, width: int) -> int:
    return len(list(terms(np.zeros(0), np.zeros((width, 0)))))


def _sum_terms(
    terms: Terms,
    vectors: np.ndarray,
    weights: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    n_targets: int,
) -> np.ndarray:
    """Compute each entry's terms from its weight and source vector, and sum them per target."""
    slots = vectors.T.copy()
    totals = np.zeros((_count_terms(terms, len(slots)), n_targets))
    for start in range(0, len(weights), _ENTRIES_PER_BATCH):
        batch = slice(start, start + _ENTRIES_PER_BATCH)
        for total, term in zip(
            totals, terms(weights[batch], slots.take(sources[batch], axis=1))
        ):
            total += np.bincount(targets[batch], term, n_targets)
    return totals.T


def _solve_rows(
    block: pa.Table, responses: pa.Table, solver: FactorSolver
) -> np.ndarray:
    responses = responses.sort_by("sender")
    column_factors = _concat_buffers(responses["vectors"]).reshape(-1, solver.width)
    n_rows = len(block["row_ids"][0])
    totals = _sum_terms(
        solver.terms, column_factors, *_unpack_entries(block, "column", "row"), n_rows
    )
    return solver.solve(totals, _sum_gram_matrices(responses, solver.width))


def _solve_columns(
    partials: pa.Table, solver: FactorSolver
) -> tuple[pa.Array, np.ndarray]:
    ids, indices = sparse.numbered(sparse.flat(partials["ids"]))
    counts = _concat_buffers(partials["counts"], np.int32)
    entries = _concat_buffers(partials["entries"]).reshape(-1, 1 + solver.width)
    sources = np.arange(len(entries))
    targets = np.repeat(indices, counts)
    totals = _sum_terms(
        solver.terms, entries[:, 1:], entries[:, 0], sources, targets, len(ids)
    )
    summed_indices = indices[counts == 0]
    for total, partial_sum in zip(
        totals.T, _concat_buffers(partials["sums"]).reshape(-1, totals.shape[1]).T
    ):
        total += np.bincount(summed_indices, partial_sum, len(ids))
    return ids, solver.solve(totals, _sum_gram_matrices(partials, solver.width))


def _build_requests(block: pa.Table, n_blocks: int, **payload: list[bytes]) -> pa.Table:
    """Build one request per home block, listing the ids of this block's columns assigned to it."""
    offsets = _concat_buffers(block["homes"], np.int32).searchsorted(
        np.arange(n_blocks + 1)
    )
    ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), sparse.flat(block["column_ids"])
    )
    return _build_messages(
        range(n_blocks), block["block"][0].as_py(), ids=ids, **payload
    )


def _build_partial_aggregates(
    block: pa.Table, row_factors: np.ndarray, solver: FactorSolver, n_blocks: int
) -> pa.Table:
    """Build requests with each column's partial ``sums``, or its raw ``entries`` if smaller."""
    weights, sources, targets = _unpack_entries(block, "row", "column")
    homes = _concat_buffers(block["homes"], np.int32)
    counts = np.bincount(targets)
    is_summed = counts * (1 + solver.width) >= _count_terms(solver.terms, solver.width)
    summed = np.flatnonzero(is_summed[targets])
    raw = np.flatnonzero(~is_summed[targets])
    indices = (is_summed.cumsum() - 1)[targets[summed]]
    totals = _sum_terms(
        solver.terms,
        row_factors,
        weights[summed],
        sources[summed],
        indices,
        is_summed.sum(),
    )
    raw = raw[np.argsort(targets[raw], kind="stable")]
    entries = np.column_stack([weights[raw], row_factors[sources[raw]]])

    def split_by_home(values: np.ndarray, home_ids: np.ndarray) -> list[bytes]:
        ends = home_ids.searchsorted(np.arange(1, n_blocks))
        return [chunk.tobytes() for chunk in np.split(values, ends)]

    return _build_requests(
        block,
        n_blocks,
        gram=[(row_factors.T @ row_factors).tobytes()] * n_blocks,
        counts=split_by_home(np.where(is_summed, 0, counts).astype(np.int32), homes),
        entries=split_by_home(entries, homes[targets[raw]]),
        sums=split_by_home(totals, homes[is_summed]),
    )


def _build_responses(
    requests: pa.Table, ids: pa.Array, vectors: np.ndarray
) -> pa.Table:
    """Build a response per request, plus a null-``block`` message with all the home's vectors."""
    if not len(requests):
        return _MESSAGE_SCHEMA.empty_table()
    ends = np.cumsum([len(requested_ids) for requested_ids in requests["ids"]])
    indices_per_request = np.split(
        sparse.places(sparse.flat(requests["ids"]), ids), ends[:-1]
    )
    return _build_messages(
        [*requests["sender"].to_pylist(), None],
        requests["block"][0].as_py(),
        ids=pa.ListArray.from_arrays([0] * (len(requests) + 1) + [len(ids)], ids),
        vectors=[
            *(vectors[indices].tobytes() for indices in indices_per_request),
            vectors.tobytes(),
        ],
        gram=[(vectors.T @ vectors).tobytes()] * (len(requests) + 1),
    )


def _build_messages(
    recipients: Sequence[int | None], sender: int, **payload: Sequence
) -> pa.Table:
    fields = {
        "block": list(recipients),
        "sender": [sender] * len(recipients),
        **payload,
    }
    return pa.table(
        dict.fromkeys(_MESSAGE_SCHEMA.names, [None] * len(recipients)) | fields,
        schema=_MESSAGE_SCHEMA,
    )


def _sum_gram_matrices(messages: pa.Table, width: int) -> np.ndarray:
    return _concat_buffers(messages["gram"]).reshape(-1, width, width).sum(axis=0)


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )
