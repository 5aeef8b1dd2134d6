"""Main-text extraction from web pages using a wrapper (page template) inferred for each host.

Each host's pages are bucketed by content hash, each bucket is aligned into a partial wrapper, and
the partial wrappers are then merged. Inference shuffles only page outlines, without their text.
Every host goes through the same steps in an order determined by its own pages, so the extracted
text does not depend on site size or input partitioning. See ``wrappers`` for how wrappers are
inferred and ``articles`` for how they are applied.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    concat,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.articles import extract_article_blocks
from matinee.llm.batches import split_batches
from matinee.llm.expressions import to_valid_utf8
from matinee.llm.markup import tokenize
from matinee.llm.wrappers import (
    Part,
    forget,
    generalize,
    build_page_wrapper,
    paths,
    scale_counts,
)
from matinee.operators.joins import lookup_join, repartition_for_fanout
from matinee.sources.scratch import (
    materialize,
    short_lived_shuffles,
    replace_materialized,
)

# Broadcast the wrappers up to this total size; above it, fall back to a sort-merge join.
BROADCAST_BYTES = 32 << 20

_HOST = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_N_GROUPS = 64
_HOSTS_IN_MEMORY = 256
_BATCH_CHARS = 1 << 20

_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "wrapper": pa.string(), "paths": pa.list_(pa.int64())}
)
_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "n_pages": pa.int64(),
        "wrapper": pa.string(),
    }
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``page_id, url, html``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms or reader
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. HTML that is null or has no text yields an empty string. A page with
    no host is processed without a host wrapper. Every input row, including duplicates, produces one
    output row; empty input returns no rows.
    """
    return apply_wrappers(pages, infer_wrappers(pages))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host, n_pages, wrapper`` for each host with multiple pages. The wrapper is JSON."""
    host_pages = pages.select(
        _extract_host().alias("host"), to_valid_utf8("html").alias("html")
    )
    with short_lived_shuffles(pages.sparkSession):
        outlines = materialize(
            host_pages.where("host <> ''")
            .mapInArrow(_build_outlines, from_arrow_schema(_OUTLINE_SCHEMA))
            .groupBy(_OUTLINE_SCHEMA.names)
            .agg(count("*").alias("n_copies"))
            .withColumn("page", xxhash64("wrapper"))
        )
        wrappers = outlines.drop("paths").join(
            _find_unshared_paths(outlines), ["host", "page"], "left"
        )
        for n_groups in (_N_GROUPS, 1):
            bucketed = wrappers.withColumn("group", pmod("page", lit(n_groups)))
            ordered = repartition_for_fanout(
                bucketed, "host", "group"
            ).sortWithinPartitions("host", "group", "page")
            wrappers = ordered.mapInArrow(
                _align_wrappers, from_arrow_schema(_WRAPPER_SCHEMA)
            )
        return replace_materialized(
            outlines, wrappers.where("n_pages > 1").drop("page")
        )


def apply_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text like ``extract_text``, using stored wrappers (e.g. from an earlier crawl)."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(_HOSTS_IN_MEMORY)(_deserialize_wrapper)
        for batch in split_batches(batches, "html"):
            texts = [
                "\n".join(
                    extract_article_blocks(
                        build_page_wrapper(tokenize(html)),
                        wrapper and load_wrapper(wrapper),
                    )
                )
                for html, wrapper in zip(
                    batch["html"].to_pylist(), batch["wrapper"].to_pylist()
                )
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    lookup = wrappers.select("host", "wrapper")
    lookup_bytes = (
        lookup.agg(F.sum(octet_length(concat("host", "wrapper")))).first()[0] or 0
    )
    lookup = (
        broadcast(lookup) if lookup_bytes <= BROADCAST_BYTES else lookup.hint("merge")
    )
    host_pages = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        to_valid_utf8("html").alias("html"),
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text STRING"
    return lookup_join(host_pages, lookup, ["host"], "left").mapInArrow(
        extract_batches, schema
    )


def _extract_host() -> Column:
    return lower(regexp_extract(to_valid_utf8("url"), _HOST, 1))


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's single-page wrapper and the distinct paths of its parts."""
    for batch in split_batches(batches, "html"):
        wrappers, page_paths = [], []
        for html in batch["html"].to_pylist():
            page_wrapper = build_page_wrapper(tokenize(html))
            wrappers.append(_serialize_wrapper(page_wrapper))
            page_paths.append(sorted(paths(page_wrapper)))
        yield pa.record_batch(
            [batch["host"].to_pylist(), wrappers, page_paths], _OUTLINE_SCHEMA
        )


def _find_unshared_paths(outlines: DataFrame) -> DataFrame:
    """Return ``host, page, lone``, where ``lone`` lists the paths unique to that page on its host.

    Parts at these paths have nothing to align with and add no information beyond the page itself,
    so they can be pruned from the wrapper. The exception is a page whose duplicates make up at
    least half of the site, since they could mark its text as fixed template content.
    """
    unshared = (
        outlines.select("host", "page", "n_copies", explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(
            F.min("page").alias("page"),
            F.max("page").alias("last"),
            F.sum("n_copies").alias("n"),
        )
        .where("page = last")
    )
    page_counts = outlines.groupBy("host").agg(F.sum("n_copies").alias("n_site_pages"))
    prunable = lookup_join(unshared, page_counts, ["host"]).where(
        "2 * n < n_site_pages"
    )
    return materialize(
        prunable.groupBy("host", "page").agg(collect_list("path").alias("lone"))
    )


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align and merge consecutive wrappers with the same host and group, in input order."""
    rows = (
        row for batch in split_batches(batches, "wrapper") for row in batch.to_pylist()
    )
    buffer, n_chars = [], 0
    for (host, _), group_rows in groupby(rows, itemgetter("host", "group")):
        merged = _load_weighted_wrapper(first_row := next(group_rows))
        for row in group_rows:
            generalize(merged, _load_weighted_wrapper(row))
        buffer.append(
            (host, first_row["page"], merged.n_pages, _serialize_wrapper(merged))
        )
        n_chars += len(buffer[-1][-1])
        if n_chars >= _BATCH_CHARS:
            yield _to_record_batch(buffer)
            buffer, n_chars = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _load_weighted_wrapper(row: dict) -> Part:
    """Load a row's wrapper. For a single page, prune unshared parts and weight by copy count."""
    wrapper = _deserialize_wrapper(row["wrapper"])
    if row.get("lone"):
        forget(wrapper, set(row["lone"]))
    if row.get("n_copies", 1) > 1:
        scale_counts(wrapper, row["n_copies"])
    return wrapper


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), _WRAPPER_SCHEMA)


def _serialize_wrapper(wrapper: Part) -> str:
    return json.dumps(wrapper.to_plain(), separators=(",", ":"), check_circular=False)


def _deserialize_wrapper(wrapper: str) -> Part:
    return Part.from_plain(json.loads(wrapper))
