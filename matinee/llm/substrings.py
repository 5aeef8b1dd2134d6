"""Cross-document passage deduplication using de Bruijn graph compaction.

Every window of k words, a k-mer, is an edge from its first k - 1 words to its last k - 1, and a
document is a walk. The steps are:

1. *Regions.* Equal windows have the same minimizer, the smallest hash among their short seeds. Only
   spans whose minimizers occur in multiple documents can repeat, so only those are deduplicated and
   added to the graph. This filter is lossless and shuffles about one row per twenty words.
2. *Compaction.* A self-join of the repeated edges finds the nodes where no walk branches or merges.
   The edges between two branch points form one path, identified by its earliest coordinates.
3. *Verification.* Paths that are consecutive both in a walk and at their source form a span, whose
   words are compared with those at the source coordinates. Hash collisions in the graph therefore
   cannot remove a word.

A passage in any number of documents is pre-aggregated like any key, with no pairwise comparisons.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    floor,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    sha2,
    shiftleft,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matinee.llm import word_windows
from matinee.llm.batches import split_batches, encode_utf8
from matinee.llm.expressions import to_valid_utf8
from matinee.operators.joins import lookup_join, repartition_for_fanout
from matinee.sources.scratch import (
    materialize,
    release,
    short_lived_shuffles,
    replace_materialized,
)

WINDOW_WORDS = 50

# Ids may not be unique, so the row key also includes a hash of the text.
_ROW_KEYS = ["doc_id", "version"]
# A coordinate packs a range partition id followed by this many bits of word offset.
_OFFSET_BITS = 40
# A region's excerpts are extracted in batches of at most this many per word.
_EXCERPTS_PER_WORD = 8
# Grouping the edges is the largest shuffle. Multiple passes keep only part of it on disk at a time.
_COUNTING_PASSES = 3


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed, removed`` for each row of ``doc_id, text``.

    A word is removed if it is in a window that also occurs in the original text of a document with
    a smaller id. Words are split on ASCII whitespace and compared exactly. ``removed`` lists the
    word index ranges ``start, end``; ``text`` is the remaining text with its original spacing.

    Null text is treated as empty. Repeats within a document or among rows with the same id are
    kept. Rows with a null id are not compared with any other. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2, not {window}")
    texts = documents.select(
        "doc_id", F.hash("text").alias("version"), to_valid_utf8().alias("text")
    )
    with short_lived_shuffles(documents.sparkSession):
        regions = _find_candidate_regions(texts.where("doc_id IS NOT NULL"), window)
        walks = _deduplicate_regions(regions)
        spans = _verify_spans(_find_repeated_spans(walks, window), walks)
        removals = materialize(_find_spans_to_remove(regions, walks, spans))
        release(regions, walks, spans)
    with_removals = lookup_join(texts, removals, _ROW_KEYS, "left")
    schema = "text STRING, n_words BIGINT, n_removed BIGINT, starts ARRAY<INT>, ends ARRAY<INT>"
    cleaned = _flat_map_rows(
        with_removals,
        ["doc_id"],
        ["text", "starts", "ends"],
        word_windows.cut_out,
        schema,
    )
    removed = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    return cleaned.select(
        "doc_id", "text", "n_words", "n_removed", removed.alias("removed")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Compact repeated edges into nonbranching paths, given one row per edge occurrence.

    A path has its first edge ``tail, head``, its length ``n_edges``, and the ``source_doc``,
    ``source_walk`` and coordinate ``source`` of its first occurrence. It continues through a node
    if exactly the walks that enter by one edge leave by the next.
    """
    bucket = pmod("tail", lit(_COUNTING_PASSES))
    pass_results = [
        materialize(_find_repeated_edges(edges.where(bucket == n)))
        for n in range(_COUNTING_PASSES)
    ]
    repeated_edges = reduce(DataFrame.union, pass_results)
    incoming_edges = repeated_edges.selectExpr(
        "head AS tail",
        "arrivals AS departures",
        "source_walk AS last_walk",
        "source AS last",
    )
    # An edge with no match at its node is the first or last edge of a path.
    endpoints = (
        repeated_edges.drop("arrivals")
        .join(incoming_edges, ["tail", "departures"], "full")
        .where("source IS NULL OR last IS NULL")
    )
    source_window = Window.partitionBy(coalesce("source_walk", "last_walk")).orderBy(
        coalesce("source", "last"), isnull("source")
    )
    n_edges = lead("last").over(source_window) - col("source") + 1
    paths = endpoints.withColumn("n_edges", n_edges).where("source IS NOT NULL")
    paths = materialize(paths.drop("departures", "last_walk", "last"))
    release(*pass_results)
    return paths


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Find edges in multiple documents, with digests of all their entry and exit coordinates."""
    edge_stats = edges.groupBy("tail", "head").agg(
        F.min("doc_id").alias("source_doc"),
        F.max("doc_id").alias("last_doc"),
        F.min("walk").alias("source_walk"),
        F.min("at").alias("source"),
        bit_xor(xxhash64("at")).alias("departures"),
        bit_xor(xxhash64(col("at") + 1)).alias("arrivals"),
    )
    return edge_stats.where("source_doc < last_doc").drop("last_doc")


def _find_candidate_regions(texts: DataFrame, window: int) -> DataFrame:
    """Find each row's possibly repeated spans ``start, end``, with ``words`` and ``digest``."""
    find_minimizers = partial(word_windows.minimizers, window=window)
    minimizers = materialize(
        _flat_map_rows(
            texts,
            _ROW_KEYS,
            ["text"],
            find_minimizers,
            "seed BIGINT, start INT, end INT",
        )
    )
    shared_seeds = (
        minimizers.groupBy("seed")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .where("is_shared")
    )
    spans = replace_materialized(
        minimizers,
        _collect_spans(lookup_join(minimizers, shared_seeds, ["seed"], "left_semi")),
    )
    regions = _flat_map_rows(
        lookup_join(texts, spans, _ROW_KEYS),
        _ROW_KEYS,
        ["text", "starts", "ends"],
        word_windows.regions,
        "start INT, end INT, words STRING",
    )
    return replace_materialized(
        spans, regions.withColumn("digest", unhex(sha2("words", 256)))
    )


def _deduplicate_regions(regions: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each region. ``walk`` is the coordinate of its first word.

    Coordinates increase with document id, so an edge's smallest coordinate is in its first document.
    """
    distinct_regions = regions.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.max(col("end") - col("start")).alias("n_words"),
        first("words").alias("words"),
    )
    # Range partition boundaries are sampled, so materialize them before anything depends on them.
    partitioned = materialize(
        distinct_regions.orderBy("doc_id").withColumn("range", spark_partition_id())
    )
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy("range").orderBy("doc_id", "digest")
    )
    walk = (
        shiftleft(col("range").cast("long"), _OFFSET_BITS)
        + cumulative_words
        - col("n_words")
    )
    return replace_materialized(
        partitioned, partitioned.select("doc_id", "digest", "words", walk.alias("walk"))
    )


def _find_repeated_spans(walks: DataFrame, window: int) -> DataFrame:
    """Find each walk's spans ``start, end`` that occur in ``source_walk`` at ``source_start``."""
    edges = _flat_map_rows(
        repartition_for_fanout(walks.drop("digest"), "walk"),
        ["doc_id", "walk"],
        ["words", "walk"],
        partial(word_windows.edges, window=window),
        "tail BIGINT, head BIGINT, at BIGINT",
    )
    paths = compact_paths(edges)
    path_matches = lookup_join(edges, paths, ["tail", "head"]).where(
        "source_doc < doc_id"
    )

    # Gaps and islands: in a contiguous run, coordinate minus preceding edge count is constant.
    alignment_keys = ["walk", "source_walk", "shift"]
    n_preceding_edges = F.sum("n_edges").over(
        Window.partitionBy(alignment_keys).orderBy("at")
    ) - col("n_edges")
    spans = (
        path_matches.withColumn("shift", col("source") - col("at"))
        .withColumn("run", col("at") - n_preceding_edges)
        .groupBy(*alignment_keys, "run")
        .agg(F.min("at").alias("at"), (F.sum("n_edges") + window - 1).alias("n_words"))
        .selectExpr(
            "walk",
            "int(at - walk) AS start",
            "int(at - walk + n_words) AS end",
            "source_walk",
            "int(at + shift - source_walk) AS source_start",
            "int(at + shift - source_walk + n_words) AS source_end",
        )
    )
    return replace_materialized(paths, spans)


def _verify_spans(spans: DataFrame, walks: DataFrame) -> DataFrame:
    """Keep the spans whose words have the same SHA-256 as the words at their source coordinates."""
    span_keys = ["walk", "start", "end"]
    source_keys = ["source_walk", "source_start", "source_end"]
    row_number = F.row_number().over(Window.partitionBy("walk", "start").orderBy("end"))
    spans_to_hash = (
        spans.select(*span_keys).union(spans.select(*source_keys)).distinct()
    )
    batches = _collect_spans(
        spans_to_hash.withColumn("lot", floor(row_number / _EXCERPTS_PER_WORD)),
        "walk",
        "lot",
    )
    digests = materialize(
        _flat_map_rows(
            lookup_join(batches, walks.select("walk", "words"), ["walk"]),
            ["walk"],
            ["words", "starts", "ends"],
            word_windows.digests,
            "start INT, end INT, digest BINARY",
        )
    )
    matching_spans = lookup_join(
        spans.join(digests, span_keys),
        digests.toDF(*source_keys, "digest"),
        [*source_keys, "digest"],
        "left_semi",
    )
    verified = materialize(matching_spans.select(*span_keys))
    release(spans, digests)
    return verified


def _find_spans_to_remove(
    regions: DataFrame, walks: DataFrame, spans: DataFrame
) -> DataFrame:
    """Find each row's spans to remove: whole duplicate regions, and repeats in first occurrences."""
    first_occurrences = walks.select("digest", "walk", col("doc_id").alias("first_doc"))
    with_spans = first_occurrences.join(_collect_spans(spans, "walk"), "walk", "left")
    relative_spans = when(
        col("first_doc") < col("doc_id"),
        expr("array(named_struct('starts', 0, 'ends', end - start))"),
    ).otherwise(arrays_zip("starts", "ends"))
    exploded = lookup_join(regions.drop("words"), with_spans, ["digest"]).select(
        *_ROW_KEYS, col("start").alias("offset"), inline(relative_spans)
    )
    return _collect_spans(
        exploded.selectExpr(
            *_ROW_KEYS, "offset + starts AS start", "offset + ends AS end"
        )
    )


def _collect_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Collect each text's spans into ``starts`` and ``ends`` arrays, at most a few per word."""
    span_set = collect_set(struct("start", "end")).alias("both")
    grouped = spans.groupBy(*(keys or _ROW_KEYS)).agg(span_set)
    return grouped.selectExpr(
        *(keys or _ROW_KEYS), "both.start AS starts", "both.end AS ends"
    )


def _flat_map_rows(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Sequence[Sequence]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over each row's text and other inputs, preserving the key columns."""
    text_col, *other_cols = input_cols
    output_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def concat_chunks(chunks: Sequence[Sequence], dtype: pa.DataType) -> pa.Array:
        if pa.types.is_integer(dtype):
            return pa.array(np.concatenate(chunks), dtype)
        return pa.array([value for chunk in chunks for value in chunk], dtype)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_col):
            results = list(
                map(
                    func,
                    encode_utf8(batch[text_col]),
                    *(batch[c].to_pylist() for c in other_cols),
                )
            )
            row_indices = np.repeat(
                np.arange(len(batch)), [len(result[0]) for result in results]
            )
            columns = [
                *batch.select(keys).take(row_indices).columns,
                *map(concat_chunks, zip(*results), arrow_types),
            ]
            yield pa.record_batch(columns, names=[*keys, *output_schema.names])

    inputs = df.select(*dict.fromkeys([*keys, *input_cols]))
    return inputs.mapInArrow(
        flat_map_batches, f"{df.select(*keys).schema.toDDL()}, {schema}"
    )
