"""SimHash near-deduplication using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d differ in at most d of their eight bytes, so they share at
least 8 - d posting lists in an index keyed by (position, byte). Shared lists are counted for each
pair, and pairs that reach this minimum are verified by comparing their bits.

Each posting list holds 1/256 of the corpus, so the index is sharded. A fingerprint is routed to one
shard for each combination of the first few positions it could share with a match, based on its
bytes at those positions. That shard counts matches at the later positions. Every pair that can
reach the minimum is co-located in the shard of its first shared positions, so no match is missed.

Near duplicates cause shard skew. Most of them are already connected through nearby fingerprints in
sort order, and pairs that are already connected need not be compared.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    xxhash64,
)

from matinee.llm.batches import iter_chunk_slices, concat_ranges, encode_utf8
from matinee.llm.components import find_connected_components, build_spanning_stars
from matinee.llm.expressions import to_valid_utf8
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import rank_all, top_n
from matinee.operators.tiles import compare_in_tiles
from matinee.sources.scratch import materialize, short_lived_shuffles

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_ROWS = 1024

_POSITIONS = 8
_SHARD_KEYS = ["route", "shard"]
# A shard with more blocks than this is treated as skewed.
_SKEW_THRESHOLD_BLOCKS = 2
_SHINGLES_PER_BATCH = 60_000


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``doc_id, text``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. Null texts and texts without words have fingerprint 0 and are
    linked like any other. Rows with duplicate or null ids are preserved; a component with only null
    ids has a null ``component_id``. Empty input returns no rows.
    """
    fingerprints, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, block_rows
    )
    component_ids = groups.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id")
    )
    labeled_groups = lookup_join(groups.drop("first"), component_ids, ["root"])
    return lookup_join(fingerprints, labeled_groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``group_by_simhash`` component, that with the smallest id, with all columns."""
    _, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, BLOCK_ROWS
    )
    representatives = groups.groupBy("root").agg(F.min("first").alias("identity"))
    keyed_rows = documents.select(
        _row_sort_key().alias("identity"), struct("*").alias("row")
    )
    deduplicated = top_n(
        keyed_rows, ["identity"], [xxhash64(col("row").cast("string"))], 1
    )
    return deduplicated.join(representatives, "identity", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in over half the shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
    shingle counts as one shingle. Each shingle's hash is XXH64 of its space-joined words.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded_texts = (
            text
            for chunk in iter_chunk_slices(texts)
            for text in encode_utf8(texts[chunk])
        )
        packed = b"".join(_simhash(text, shingle_words) for text in encoded_texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a, b`` spanning each component of matching distinct ``fingerprint`` values.

    A shard oversized by near duplicates is split into tiles of ``block_rows`` squared. Each tile
    returns a spanning forest of its verified matches instead of every pair. In a skewed shard, only
    fingerprints outside the largest component after a first pass are queried against all others.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            f"max_distance must be from 0 to {_POSITIONS - 1}, not {max_distance}"
        )
    n_shards = 2 * fingerprints.count() // block_rows + 1
    # Use enough routing bytes to distinguish the shards, but leave at least one match to count.
    n_routing_bytes = min(
        max(2, (n_shards.bit_length() + 10) // 8), _POSITIONS - max_distance - 1
    )
    route_masks = [
        lit(sum(0xFF << 8 * position for position in positions)).cast("long")
        for positions in combinations(
            range(max_distance + n_routing_bytes), n_routing_bytes
        )
    ]
    postings = fingerprints.select(
        col("fingerprint").alias("id"), explode(array(*route_masks)).alias("route")
    ).selectExpr(
        "*",
        f"pmod(xxhash64(id & route), {n_shards}) AS shard",
        "true AS is_query",
        "true AS is_candidate",
    )

    def find_edges(df: DataFrame, *extra_keys: str) -> DataFrame:
        compare_tile = partial(_link_tile, max_distance=max_distance)
        return compare_in_tiles(
            df,
            [*_SHARD_KEYS, *extra_keys],
            compare_tile,
            "a BIGINT, b BIGINT",
            block_rows,
        )

    shard_sizes = postings.groupBy(_SHARD_KEYS).count()
    skewed_shards = materialize(
        shard_sizes.filter(col("count") > _SKEW_THRESHOLD_BLOCKS * block_rows).drop(
            "count"
        )
    )
    if skewed_shards.isEmpty():
        return find_edges(postings)
    block_edges, skewed_postings = _reduce_skewed_shards(
        lookup_join(postings, skewed_shards, _SHARD_KEYS), find_edges, block_rows
    )
    unskewed_postings = lookup_join(postings, skewed_shards, _SHARD_KEYS, "left_anti")
    return find_edges(unskewed_postings.unionByName(skewed_postings)).union(block_edges)


def _reduce_skewed_shards(
    postings: DataFrame, find_edges: Callable[..., DataFrame], block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found within each shard's sorted blocks, and the postings for the next pass.

    Postings in a shard's largest component so far remain candidates but are no longer queries.
    """
    block = floor((col("rank") - 1) / block_rows)
    block_edges = find_connected_components(
        find_edges(
            rank_all(postings, _SHARD_KEYS, ["id"]).withColumn("block", block), "block"
        )
    )
    with_roots = postings.join(block_edges.toDF("id", "root"), "id", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "id")))
    component_sizes = with_roots.groupBy(*_SHARD_KEYS, "root").count()
    largest_components = component_sizes.groupBy(_SHARD_KEYS).agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    with_largest = lookup_join(with_roots, materialize(largest_components), _SHARD_KEYS)
    return block_edges, with_largest.withColumn(
        "is_query", expr("root <> largest")
    ).select(postings.columns)


def _fingerprint_and_group(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's ``first`` row and component ``root``."""
    simhash = fingerprint(to_valid_utf8(), shingle_words).alias("fingerprint")
    with short_lived_shuffles(documents.sparkSession):
        fingerprints = materialize(
            documents.select(_row_sort_key().alias("identity"), simhash)
        )
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
        )
        roots = find_connected_components(
            link_fingerprints(distinct, max_distance, block_rows)
        )
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        groups = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
    return fingerprints.select("identity.doc_id", "fingerprint"), groups


def _row_sort_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    hashes = map(
        xxhash.xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    return map(b" ".join, zip(*shifted))


def _link_tile(queries: pa.Table, candidates: pa.Table, max_distance: int) -> pa.Table:
    left = queries["id"].to_numpy()
    right = candidates["id"].to_numpy()
    route_mask = (queries if len(left) else candidates)["route"][0].as_py()
    match_counts = np.full(
        len(left) * len(right), route_mask.bit_count() // 8, np.uint8
    )
    for position in range(route_mask.bit_length() // 8, _POSITIONS):
        mask = np.uint64(route_mask | 0xFF << 8 * position).view(np.int64)
        match_counts[_find_matching_cells(left & mask, right & mask)] += 1
    i, j = np.divmod(
        np.flatnonzero(match_counts >= _POSITIONS - max_distance), max(len(right), 1)
    )
    a, b = left[i], right[j]
    is_match = (a != b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
    return pa.table(
        list(build_spanning_stars(a[is_match], b[is_match])), names=["a", "b"]
    )


def _find_matching_cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the flat tile indices of all pairs of equal keys in ``left`` and ``right``."""
    postings = np.argsort(right)
    starts = np.searchsorted(right[postings], left, "left")
    lengths = np.searchsorted(right[postings], left, "right") - starts
    return (
        np.repeat(np.arange(len(left)) * len(right), lengths)
        + postings[concat_ranges(starts, lengths)]
    )
