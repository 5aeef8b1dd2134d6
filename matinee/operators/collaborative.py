"""User-based collaborative filtering: predict a target's rating from an item's nearest raters.

Neighbors are selected per item, not once per target. They are ranked by signed similarity without a
threshold, and a rater with no items in common with the target is included with similarity 0.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from matinee.functions.scores import EPSILON, RANK_DECIMALS, score_sort_order
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.panels import PANEL_SIZE, Panels
from matinee.operators.profiles import filter_target_ratings
from matinee.operators.ranking import top_n
from matinee.operators.similarity import (
    Similarity,
    rating_vectors,
    unit_vectors,
    user_norms,
    user_stats,
)
from matinee.options import check_choice
from matinee.sources.scratch import materialize

N_NEIGHBORS = 3

# SQL aggregates that score an item from its neighbors. Division by zero gives null, never NaN.
METHODS = {
    "mean_rating": "avg(rating)",
    "mean_similarity": "avg(sim)",
    "weighted": "try_divide(sum(sim * rating), sum(abs(sim)))",
    "centered": "max(target_mean) + try_divide(sum(sim * (rating - peer_mean)), sum(abs(sim)))",
}

_RATER_COLUMNS = ["panel", "item_id", "peer_id", "rating", "peer_mean"]
_RATER_SCHEMA = (
    "panel INT, item_id STRING, peer_id STRING, rating DOUBLE, peer_mean DOUBLE"
)
_CANDIDATE_SCHEMA = f"{_RATER_SCHEMA}, norm DOUBLE, vector ARRAY<DOUBLE>"
_NEIGHBOR_SCHEMA = f"{_RATER_SCHEMA}, slot INT, sim DOUBLE, neighbor_rank BIGINT"


def filter_unrated(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep the ``(target_id, item_id)`` pairs for which the target has no rating."""
    rated = ratings.selectExpr("user_id AS target_id", "item_id")
    return candidates.join(rated, ["target_id", "item_id"], "left_anti")


def with_mean(df: DataFrame, stats: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_mean``, the mean rating from ``user_stats``, joined on ``<role>_id``."""
    means = stats.selectExpr(f"user_id AS {role}_id", f"mean_rating AS {role}_mean")
    return skew_join(df, means, f"{role}_id")


def attach_similarity(
    candidates: DataFrame,
    ratings: DataFrame,
    target_ratings: DataFrame,
    panels: Panels,
    similarity: Similarity,
) -> DataFrame:
    """Replicate candidate ratings per panel and add each rater's similarity to the panel's targets.

    The similarities are ``vector / norm``. Raters with no overlap are kept with similarity 0.
    """
    target_vectors = unit_vectors(target_ratings, similarity).withColumnRenamed(
        "user_id", "target_id"
    )
    item_vectors = materialize(panels.pack(target_vectors, "item_id", "weight"))
    dots = panels.multiply(
        rating_vectors(ratings, similarity), item_vectors, "item_id", "user_id"
    )
    peers = panels.fill(user_norms(ratings, similarity), dots, "user_id")
    peer_ratings = skew_join(candidates, peers, "user_id")
    return peer_ratings.withColumnsRenamed(
        {"user_id": "peer_id", "mean_rating": "peer_mean"}
    )


def find_item_neighbors(
    ratings: DataFrame,
    targets: DataFrame,
    similarity: Similarity = "cosine",
    k: int = N_NEIGHBORS,
    items: DataFrame | None = None,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest raters per target and unrated item, skipping targets with no ratings.

    All items are considered unless ``items`` restricts them. Each task emits only the raters in
    its local top ``k`` for at least one target, so even a very popular item contributes few rows
    per task to the shuffle by item.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    target_ratings = materialize(filter_target_ratings(ratings, targets))
    panels = Panels(
        target_ratings.selectExpr("user_id AS target_id").distinct(), panel_size
    )
    candidates = (
        ratings if items is None else skew_join(ratings, items, "item_id", "left_semi")
    )
    local_top_k = (
        attach_similarity(candidates, ratings, target_ratings, panels, similarity)
        .select(*_RATER_COLUMNS, "norm", "vector")
        .sortWithinPartitions("item_id", "panel", "peer_id")
        .mapInArrow(
            partial(_prune_candidate_raters, k=k, similarity=similarity),
            _CANDIDATE_SCHEMA,
        )
    )
    neighbors = (
        repartition_for_fanout(local_top_k, "item_id", "panel")
        .sortWithinPartitions("item_id", "panel", "peer_id")
        .mapInArrow(
            partial(_rank_nearest_raters, k=k, similarity=similarity), _NEIGHBOR_SCHEMA
        )
    )
    return with_mean(
        filter_unrated(panels.name_targets(neighbors), target_ratings),
        user_stats(target_ratings),
        "target",
    )


def with_neighbor_weight(neighbors: DataFrame) -> DataFrame:
    """Add ``weight``: the sum of absolute similarities over the item's neighbors."""
    window = Window.partitionBy("item_id", "target_id")
    return neighbors.withColumn("weight", F.sum(F.abs("sim")).over(window))


def predict(neighbors: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by target, item and ``keys`` into ``n_neighbors`` and a score column per method."""
    scores = [expr(formula).alias(method) for method, formula in METHODS.items()]
    groups = neighbors.groupBy("target_id", "item_id", *keys)
    return groups.agg(count("*").alias("n_neighbors"), *scores)


def unpivot_predictions(predictions: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Unpivot the method columns into ``method`` and ``score`` rows, dropping null scores."""
    for method in methods:
        check_choice("method", method, METHODS)
    id_cols = [name for name in predictions.columns if name not in METHODS]
    return predictions.unpivot(id_cols, list(methods), "method", "score").filter(
        "score IS NOT NULL"
    )


def build_collaborative_lists(
    neighbors: DataFrame, methods: Sequence[str], n: int = 3
) -> DataFrame:
    """Return the top ``n`` items by score per target and method."""
    scored = unpivot_predictions(predict(neighbors), methods)
    top_items = top_n(
        scored, ["target_id", "method"], score_sort_order("score", "item_id"), n
    )
    return top_items.select("target_id", "method", "rank", "item_id", "score")


def attach_titles(recommendations: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each item's ``title``, or null if it has none."""
    return skew_join(
        recommendations, titles.select("item_id", "title"), "item_id", "left"
    )


def _prune_candidate_raters(
    batches: Iterator[pa.RecordBatch], k: int, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in the partition's top ``k`` for at least one target slot."""
    for batch in _rebatch_by_item(batches, k, similarity):
        yield _filter_top_k_rows(batch, k, similarity)


def _rank_nearest_raters(
    batches: Iterator[pa.RecordBatch], k: int, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` raters per item and target slot, with their similarity and rank."""
    for batch in _rebatch_by_item(batches, k, similarity):
        for rank, (rows, slots, sims) in enumerate(
            _select_top_k_raters(batch, k, similarity), 1
        ):
            yield (
                batch.select(_RATER_COLUMNS)
                .take(rows)
                .append_column("slot", pa.array(slots, pa.int32()))
                .append_column("sim", pa.array(sims))
                .append_column("neighbor_rank", pa.repeat(rank, len(rows)))
            )


def _rebatch_by_item(
    batches: Iterator[pa.RecordBatch], k: int, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to item-panel groups, buffering only a partial group's top-k rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        if last_offset := _find_item_offsets(combined)[-1]:
            yield combined.slice(0, last_offset)
        buffer = [_filter_top_k_rows(combined.slice(last_offset), k, similarity)]
    yield from buffer


def _filter_top_k_rows(
    batch: pa.RecordBatch, k: int, similarity: Similarity
) -> pa.RecordBatch:
    top_indices = [rows for rows, *_ in _select_top_k_raters(batch, k, similarity)]
    return batch.take(np.unique(np.concatenate(top_indices)))


def _find_item_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each item-panel group."""
    items = batch["item_id"].dictionary_encode().indices.to_numpy()
    panels = batch["panel"].to_numpy()
    return np.flatnonzero(np.r_[True, (np.diff(items) != 0) | (np.diff(panels) != 0)])


def _select_top_k_raters(
    batch: pa.RecordBatch, k: int, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, slots and similarities of each item's top ``k`` raters, rank by rank.

    The batch must be sorted by item, panel and peer.
    """
    sentinel = np.iinfo(np.int64).min
    n_rows = batch.num_rows
    dots = batch["vector"].flatten().to_numpy().reshape(n_rows, -1)
    norms = batch["norm"].to_numpy()[:, None]
    sims = np.divide(dots, norms, out=np.zeros_like(dots), where=norms > 0)
    if similarity == "pearson":
        sims[np.abs(sims) < EPSILON] = 0.0

    # Pack rounded similarity and row index into one key; the index breaks ties and is recoverable.
    sort_keys = np.rint(sims * 10.0**RANK_DECIMALS).astype(np.int64) * n_rows
    sort_keys -= np.arange(n_rows)[:, None]
    offsets = _find_item_offsets(batch)
    for _ in range(k):
        max_keys = np.maximum.reduceat(sort_keys, offsets)
        groups, slots = np.nonzero(max_keys != sentinel)
        rows = -max_keys[groups, slots] % n_rows
        sort_keys[rows, slots] = sentinel
        yield rows, slots, sims[rows, slots]
