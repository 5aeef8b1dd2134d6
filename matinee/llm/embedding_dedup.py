"""Near-duplicate embedding detection using product quantization and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to
the inverted list of its nearest centroid, encoded as a PQ code, and probes every list whose
boundary is within half that radius. This is sufficient: if two vectors in different lists are
within the radius, one of them is within half the radius of the boundary between the lists. Each
probe estimates its distance to every code in the list from lookup tables, and the exact cosine is
computed when the estimate minus the code's quantization error is within the radius. Neither step
produces false negatives, so the quantizer's training sample affects only performance.

Identical vectors are deduplicated before comparison. Lists with many near-duplicates are split into
tiles, and each tile returns per-vector link counts and a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from matinee.llm.batches import lengths_to_offsets, split_batches
from matinee.llm.components import find_connected_components, build_spanning_stars
from matinee.llm.quantizer import SUBSPACE_WIDTH, ProductQuantizer
from matinee.llm.vectors import is_finite, to_padded_matrix, sample_matrix
from matinee.operators.joins import lookup_join
from matinee.operators.tiles import compare_in_tiles
from matinee.sources.scratch import (
    materialize,
    short_lived_shuffles,
    replace_materialized,
)

MIN_COSINE = 0.98
BLOCK_ROWS = 1024
# Target rows per inverted list for the largest label, and the min/max training sample size.
LIST_ROWS = 512
SAMPLE_ROWS = (4096, 131_072)

_SAMPLE_ROWS_PER_LIST = 16
# Safety margin, well above the float32 rounding error in a distance.
_TOLERANCE = 1e-3
# Tile output for each linked vector: its link count in the tile and its spanning tree root.
_LINKS_SCHEMA = "id BIGINT, n_links BIGINT, root BIGINT"


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    list_rows: int = LIST_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Two rows are linked if they have the same label and their double-precision cosine similarity is
    at least ``min_cosine``. Each connected component is identified by its smallest id, and that row
    is marked as kept.

    A row has no links if its id or label is null, or its vector is null, zero or non-finite.
    Shorter vectors are zero-padded. Duplicate rows link to each other like any identical vectors
    and get the same result. Empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"min_cosine must lie between 0 and 1, not {min_cosine}")
    vector = col("embedding")
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = has_keys & is_finite(vector) & exists(vector, lambda x: x != 0)
    content_hash = unhex(sha2(to_json(struct("label", vector)), 256))
    radius = sqrt(2 - 2 * min_cosine) + _TOLERANCE

    with short_lived_shuffles(embeddings.sparkSession):
        hashed = materialize(
            embeddings.select(
                "vec_id", "label", vector, when(is_valid, content_hash).alias("content")
            )
        )
        distinct = materialize(
            hashed.filter("content IS NOT NULL")
            .groupBy("content", "label")
            .agg(
                first(vector).alias("vector"),
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
            )
            .withColumn("id", monotonically_increasing_id())
        )
        # Drop the vectors from each intermediate table as soon as the next one is materialized.
        hashed = replace_materialized(hashed, hashed.select("vec_id", "content"))
        quantizer, index = _build_index(
            distinct.drop("content", "first_id"), radius, list_rows
        )
        distinct = replace_materialized(distinct, distinct.drop("label", "vector"))
        link_tile = partial(
            _link_tile, quantizer=quantizer, min_cosine=min_cosine, radius=radius
        )
        tile_links = replace_materialized(
            index,
            compare_in_tiles(
                _explode_probes(index),
                ["label", "list"],
                link_tile,
                _LINKS_SCHEMA,
                block_rows,
            ),
        )
        roots = find_connected_components(
            tile_links.selectExpr("id AS a", "root AS b")
        ).toDF("id", "root")
        link_counts = tile_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        groups = replace_materialized(
            tile_links,
            distinct.join(link_counts, "id", "left")
            .join(roots, "id", "left")
            .selectExpr(
                "content",
                "first_id",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
                "coalesce(root, id) AS root",
            ),
        )
    component_ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    assignments = lookup_join(groups, component_ids, ["root"])
    return lookup_join(hashed, assignments, ["content"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _build_index(
    vectors: DataFrame, radius: float, list_rows: int
) -> tuple[ProductQuantizer, DataFrame]:
    """Return a trained quantizer and the vectors with ``home, probes, code, error`` added."""
    label_stats = vectors.groupBy("label").agg(
        count("*").alias("n_rows"), F.max(size("vector")).alias("width")
    )
    max_rows, max_width = label_stats.agg(F.max("n_rows"), F.max("width")).first()
    width = ceil((max_width or 1) / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    n_lists = min(
        ceil((max_rows or 1) / list_rows), SAMPLE_ROWS[1] // _SAMPLE_ROWS_PER_LIST
    )
    sample = sample_matrix(
        vectors, max(n_lists * _SAMPLE_ROWS_PER_LIST, SAMPLE_ROWS[0]), width
    )
    quantizer = ProductQuantizer.fit(_normalize_rows(sample), n_lists)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "vector"):
            unit_vectors = _normalize_rows(to_padded_matrix(batch["vector"], width))
            home_lists, probe_mask = quantizer.assign(unit_vectors, radius / 2)
            codes, errors = quantizer.encode(unit_vectors, home_lists)
            offsets = lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
            index_columns = {
                "home": home_lists.astype(np.int32),
                "probes": pa.ListArray.from_arrays(
                    offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                ),
                "code": pa.array([code.tobytes() for code in codes]),
                "error": errors,
            }
            yield pa.record_batch(
                {**dict(zip(batch.schema.names, batch.columns)), **index_columns}
            )

    index_ddl = "home INT, probes ARRAY<INT>, code BINARY, error FLOAT"
    return quantizer, materialize(
        vectors.mapInArrow(index_batches, f"{vectors.schema.toDDL()}, {index_ddl}")
    )


def _explode_probes(index: DataFrame) -> DataFrame:
    """Emit one query row per probed ``list``, also marking it as a candidate in its home list."""
    is_home_list = col("list") == col("home")
    return index.withColumn("list", explode("probes")).withColumns(
        {
            "is_query": lit(True),
            "is_candidate": is_home_list,
            **{
                name: when(is_home_list, col(name))
                for name in ("probes", "code", "error")
            },
        }
    )


def _link_tile(
    queries: pa.Table,
    candidates: pa.Table,
    quantizer: ProductQuantizer,
    min_cosine: float,
    radius: float,
) -> pa.Table:
    candidate_idx = query_idx = np.empty(0, np.int64)
    if len(queries) and len(candidates):
        width = quantizer.centroids.shape[1]
        home_list = candidates["home"][0].as_py()
        unit_vectors = _normalize_rows(to_padded_matrix(queries["vector"], width))
        codes = np.frombuffer(b"".join(candidates["code"].to_pylist()), np.uint8)
        approx_distances = quantizer.distances(
            unit_vectors, home_list, codes.reshape(len(candidates), -1)
        )
        pair_mask = approx_distances <= radius + candidates["error"].to_numpy()[:, None]
        pair_mask &= _pair_ownership_mask(queries, candidates)

        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        cosines = (
            _normalize_rows(to_padded_matrix(candidates["vector"].take(rows), width))
            @ unit_vectors[columns].T
        )
        i, j = np.nonzero((cosines >= min_cosine) & pair_mask[np.ix_(rows, columns)])
        candidate_idx, query_idx = rows[i], columns[j]

    a = candidates["id"].to_numpy()[candidate_idx]
    b = queries["id"].to_numpy()[query_idx]
    weights = [
        queries["copies"].to_numpy()[query_idx],
        candidates["copies"].to_numpy()[candidate_idx],
    ]
    ids, endpoint_idx = np.unique(np.concatenate([a, b]), return_inverse=True)
    n_links = np.bincount(endpoint_idx, np.concatenate(weights)).astype(np.int64)
    member_ids, member_roots = build_spanning_stars(a, b)
    roots = ids.copy()
    roots[np.searchsorted(ids, member_ids)] = member_roots
    return pa.table({"id": ids, "n_links": n_links, "root": roots})


def _pair_ownership_mask(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return a mask of the pairs this tile owns, so that each pair is counted once.

    If two vectors probe each other's lists, the home list of the smaller id owns the pair.
    """
    home_lists, query_home_idx = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probes = candidates["probes"].combine_chunks()
    candidate_idx = pc.list_parent_indices(probes).to_numpy()
    probed_lists = probes.flatten().to_numpy()
    is_query_home = np.isin(probed_lists, home_lists)
    is_mutual = np.zeros((len(candidates), len(home_lists)), bool)
    is_mutual[
        candidate_idx[is_query_home],
        np.searchsorted(home_lists, probed_lists[is_query_home]),
    ] = True
    is_smaller = candidates["id"].to_numpy()[:, None] < queries["id"].to_numpy()
    return is_smaller | ~is_mutual[:, query_home_idx]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its max absolute value first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
