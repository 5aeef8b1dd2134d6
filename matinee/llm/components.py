"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize, replace_materialized

# Stop contracting once the graph has at most this many edges (8 MB).
MAX_LOCAL_EDGES = 500_000


def find_connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node, root`` for the edge list ``a, b``, where connected nodes share a root.

    The root is a node of the component and has no row of its own. Each iteration merges every node
    into the neighbor with the smallest hash, which shrinks any graph by a constant fraction
    (randomized contraction; Bögeholz, Brand and Todor, 2020). High-degree nodes cause no skew,
    because the minimum is pre-aggregated. The remaining graph is solved in a single task.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while edges.count() > max_local_edges:
        neighbors = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)"
        )
        representative = min_by("neighbor", xxhash64(lit(len(mappings)), "neighbor"))
        mapping = materialize(
            neighbors.groupBy("node").agg(representative.alias("root"))
        )
        mappings.append(mapping)
        relabeled = lookup_join(edges, mapping.toDF("a", "x"), ["a"])
        relabeled = lookup_join(relabeled, mapping.toDF("b", "y"), ["b"])
        edges = replace_materialized(
            edges, _normalize_edges(relabeled.selectExpr("x AS a", "y AS b"))
        )

    roots = edges.coalesce(1).mapInArrow(
        _find_local_components, "node BIGINT, root BIGINT"
    )
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, roots.toDF("root", "later_root"), ["root"], "left"
        )
        roots = resolved.selectExpr("node", "coalesce(later_root, root) AS root")
    return replace_materialized(edges, roots.filter("node <> root"))


def build_spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges ``a, b`` to a spanning forest linking each node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        stars = build_spanning_stars(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(stars), names=["node", "root"])
