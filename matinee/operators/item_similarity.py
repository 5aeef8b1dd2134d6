"""Item-based collaborative filtering: exact cosine similarity between the items' rating vectors.

A user with ``m`` ratings contributes to ``m * m`` item pairs. To avoid shuffling those pairs, items
are partitioned into blocks, each user's basket of rated items is sent once to every block that
contains one of them, and the block's task aggregates and ranks the pairs. A hot item, with too many
raters for one block, uses a regular aggregation instead. Either way, each item gets a threshold
(``bar``), its n-th best similarity so far.

This is only affordable up to a maximum basket size. Heavy users above it still contribute in full,
but their pairs are not enumerated. An item's heavy-user norm (``reach``) is the norm of its unit
vector restricted to heavy users; by the Cauchy-Schwarz inequality, they add at most the product of
two such norms to a similarity. Where that could affect the ranking, their items are multiplied in
tiles, each of which emits only its top ``n`` per item. If the bounds prune nothing, the cost is
quadratic in the heavy users' items, but it is spread over all tasks and the pairs are never shuffled.
"""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions import sparse
from matinee.functions.scores import EPSILON, RANK_DECIMALS, score_sort_order
from matinee.operators.blocks import block_of, count_blocks, per_block, routed
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.ranking import rank_all, top_n
from matinee.operators.tiles import pop_top_scores, compare_in_tiles
from matinee.sources.scratch import (
    materialize,
    materialize_all,
    release,
    short_lived_shuffles,
)

MAX_BASKET_SIZE = 1000
TILE_ITEMS = 1024
BLOCK_PAIRS = 8_000_000
# Number of blocks whose baskets are on disk at the same time.
BLOCKS_PER_BATCH = 64

_PAIR_KEY = ["item_id", "other_item_id"]
_SCORED_PAIR_SCHEMA = "item_id BIGINT, other_item_id BIGINT, overlap BIGINT, sim DOUBLE"
_LIST_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "rank": pa.int64(),
        "item_id": pa.string(),
        "n_sources": pa.int64(),
        "score": pa.float64(),
    }
)
_LEVELS_PER_HALVING = 4
_MAX_LEVEL = 64
# Baskets quantize heavy-user norms to this many steps, rounding up, so that each fits in one byte.
_NORM_QUANTIZATION_STEPS = 126


def find_similar_items(
    ratings: DataFrame, n: int = 10, max_basket_size: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return each item's ``n`` most similar items with a positive ``sim``, and their ``overlap``."""
    with short_lived_shuffles(ratings.sparkSession):
        norms = ratings.groupBy("item_id").agg(
            expr("sqrt(sum(rating * rating)) AS norm")
        )
        heavy_users = (
            ratings.groupBy("user_id").count().where(col("count") > max_basket_size)
        )
        norms, heavy_users = materialize_all(norms.where("norm > 0"), heavy_users)
        # Assign integer surrogate keys in id order: they are smaller and break ties the same way.
        item_index = materialize(rank_all(norms, [], ["item_id"], "number"))
        entries = skew_join(ratings, item_index, "item_id").selectExpr(
            "user_id", "number AS item_id", "rating / norm AS weight"
        )
        entries = materialize(entries)
        top_pairs = materialize(
            _select_top_pairs(_contenders(entries, heavy_users, n).where("sim > 0"), n)
        )
        release(entries, norms, heavy_users)
    for key_col in _PAIR_KEY:
        id_lookup = item_index.selectExpr("number", f"item_id AS {key_col}")
        top_pairs = skew_join(
            top_pairs.withColumnRenamed(key_col, "number"), id_lookup, "number"
        ).drop("number")
    return top_pairs.select("item_id", "rank", "other_item_id", "overlap", "sim")


def build_item_based_lists(
    ratings: DataFrame, similar_items: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's top ``n`` unrated items by the sum of ``sim * rating`` over rated items.

    An item's neighbor list is sent once to each user block that needs it, so candidates are never
    shuffled.
    """
    n_blocks = count_blocks(ratings.sparkSession, ratings.count())
    block = block_of("user_id", n_blocks).alias("block")
    block_ratings = ratings.select("user_id", "item_id", "rating", block)
    neighbor_lists = (
        similar_items.groupBy("item_id")
        .agg(expr("collect_list(struct(other_item_id, sim)) AS list"))
        .selectExpr("item_id", "list.other_item_id AS others", "list.sim AS sims")
    )
    block_neighbors = routed(block_ratings, neighbor_lists, "item_id")
    build_lists = partial(_build_block_lists, n=n)
    return per_block(
        block_ratings,
        block_neighbors,
        n_blocks,
        build_lists,
        from_arrow_schema(_LIST_SCHEMA).toDDL(),
    )


def _build_block_lists(ratings: pa.Table, lists: pa.Table, n: int) -> pa.Table:
    users, rows = sparse.numbered(ratings["user_id"])
    items, columns = sparse.numbered(sparse.flat(lists["others"]))
    rating_values, sims = (
        ratings["rating"].to_numpy(),
        sparse.flat(lists["sims"]).to_numpy(),
    )
    list_idx, rated_idx = (
        sparse.places(ratings["item_id"], ids) for ids in (lists["item_id"], items)
    )
    rated_keys = np.sort(
        np.append(
            (rows * len(items) + rated_idx)[rated_idx >= 0], len(users) * len(items)
        )
    )
    rows, rating_values, list_idx = (
        values[list_idx >= 0] for values in (rows, rating_values, list_idx)
    )
    results = [_LIST_SCHEMA.empty_table()]
    for rating_idx, neighbor_idx in sparse.unpacked(rows, list_idx, lists["others"]):
        keys = rows[rating_idx] * len(items) + columns[neighbor_idx]
        key_idx, n_sources, scores = sparse.summed(
            keys, sims[neighbor_idx] * rating_values[rating_idx]
        )
        unrated = np.flatnonzero(
            rated_keys[rated_keys.searchsorted(keys[key_idx])] != keys[key_idx]
        )
        user_idx, item_idx = np.divmod(keys[key_idx[unrated]], len(items))
        top_idx, ranks = sparse.leading(user_idx, scores[unrated], n)
        result_columns = [
            users.take(user_idx[top_idx]),
            ranks,
            items.take(item_idx[top_idx]),
        ]
        results.append(
            pa.table(
                [
                    *result_columns,
                    n_sources[unrated[top_idx]],
                    scores[unrated[top_idx]],
                ],
                schema=_LIST_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _contenders(entries: DataFrame, heavy_users: DataFrame, n: int) -> DataFrame:
    """Return fully scored candidate pairs that include every item's top ``n``."""
    if heavy_users.isEmpty():
        return _score_basket_pairs(entries.withColumn("reach", lit(0.0)), n)
    heavy_entries = materialize(skew_join(entries, heavy_users, "user_id", "left_semi"))
    heavy_stats = materialize(_summarize_heavy_users(heavy_entries))
    regular_entries = skew_join(entries, heavy_users, "user_id", "left_anti")
    basket_pairs = _score_basket_pairs(
        skew_join(regular_entries, heavy_stats, "item_id", "left").fillna(0.0), n
    )
    item_stats = materialize(
        heavy_stats.join(
            _compute_thresholds(basket_pairs, n), "item_id", "left"
        ).fillna(0.0)
    )
    candidates = materialize(
        _sum_partial_scores(
            basket_pairs, _find_heavy_user_candidates(heavy_entries, item_stats, n)
        )
    )
    return _sum_partial_scores(
        candidates, _join_shared_raters(candidates, heavy_entries, item_stats)
    )


def _select_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
    return top_n(pairs, ["item_id"], score_sort_order("sim", "other_item_id"), n)


def _compute_thresholds(pairs: DataFrame, n: int) -> DataFrame:
    """Return a pruning threshold just below each item's n-th best similarity."""
    nth_pairs = _select_top_pairs(pairs, n).where(col("rank") == n)
    return nth_pairs.select("item_id", (col("sim") - 2 * EPSILON).alias("bar"))


def _score_basket_pairs(entries: DataFrame, n: int) -> DataFrame:
    """Compute ``overlap`` and ``sim`` over regular users, for pairs that may meet the threshold."""
    entry_expr = f"struct(item_id, weight, tinyint(ceil(reach * {_NORM_QUANTIZATION_STEPS})) AS steps)"
    baskets = materialize(
        repartition_for_fanout(entries, "user_id")
        .groupBy("user_id")
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS basket"))
        .where("size(basket) > 1")
        .selectExpr(
            "basket.item_id AS items",
            "basket.weight AS weights",
            "basket.steps AS steps",
        )
    )
    pair_counts = baskets.selectExpr(
        "explode(items) AS item_id", "size(items) AS pairs"
    )
    pair_counts = pair_counts.groupBy("item_id").agg(F.sum("pairs").alias("pairs"))
    is_hot = col("pairs") > BLOCK_PAIRS
    n_pairs, hot_items = pair_counts.agg(
        F.sum(when(~is_hot, col("pairs"))), collect_list(when(is_hot, col("item_id")))
    ).first()

    n_blocks = count_blocks(entries.sparkSession, n_pairs or 0, BLOCK_PAIRS)
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_batches = ceil(n_blocks / max(BLOCKS_PER_BATCH, n_cores))
    regular_items = F.filter("items", lambda item: ~item.isin(hot_items))
    blocks = array_distinct(
        transform(regular_items, lambda item: (item % n_blocks).cast("int"))
    )

    def rank_block(block_baskets: pa.Table) -> pa.Table:
        return _find_block_candidates(block_baskets, n, n_blocks, hot_items)

    results = [_score_hot_pairs(baskets, hot_items, n)] if hot_items else []
    for batch_id in range(n_batches):
        batch = baskets.withColumn("block", explode(blocks)).where(
            f"block % {n_batches} = {batch_id}"
        )
        batch = batch.repartitionById(n_blocks, "block")
        results.append(
            materialize(
                batch.groupBy("block").applyInArrow(rank_block, _SCORED_PAIR_SCHEMA)
            )
        )
    release(baskets)
    return reduce(DataFrame.unionByName, results)


def _find_block_candidates(
    baskets: pa.Table, n: int, n_blocks: int, hot_items: list[int]
) -> pa.Table:
    """Return a block's top ``n`` pairs per item, plus any that heavy users could boost as high."""
    items, weights, quantized_norms = (
        sparse.flat(baskets[name]).to_numpy() for name in ("items", "weights", "steps")
    )
    block_entries = np.flatnonzero(items % n_blocks == baskets["block"][0].as_py())
    block_entries = block_entries[~np.isin(items[block_entries], hot_items)]
    basket_ends = pc.list_value_length(baskets["items"]).to_numpy().cumsum()
    block_items, rows = np.unique(items[block_entries], return_inverse=True)
    width = items.max() + 1
    thresholds = np.zeros(len(block_items))
    results = []
    for left_idx, right_idx in sparse.unpacked(
        rows, basket_ends.searchsorted(block_entries, "right"), baskets["items"]
    ):
        is_distinct = block_entries[left_idx] != right_idx
        left_idx = left_idx[is_distinct]
        right_idx = right_idx[is_distinct]
        products = weights[block_entries[left_idx]] * weights[right_idx]
        pair_idx, overlaps, sims = sparse.summed(
            rows[left_idx] * width + items[right_idx], products
        )
        left_idx = left_idx[pair_idx]
        right_idx = right_idx[pair_idx]
        top_idx, ranks = sparse.leading(rows[left_idx], np.where(sims > 0, sims, -1), n)
        nth_idx = top_idx[ranks == n]
        thresholds[rows[left_idx[nth_idx]]] = sims[nth_idx] - 2 * EPSILON
        max_boost = (
            quantized_norms[block_entries[left_idx]]
            / _NORM_QUANTIZATION_STEPS**2
            * quantized_norms[right_idx]
        )
        keep_mask = (max_boost > 0) & (sims + max_boost >= thresholds[rows[left_idx]])
        keep_mask[top_idx] = True
        pairs = [
            block_items[rows[left_idx[keep_mask]]],
            items[right_idx[keep_mask]],
            overlaps[keep_mask],
            sims[keep_mask],
        ]
        results.append(pa.table(pairs, [*_PAIR_KEY, "overlap", "sim"]))
    return pa.concat_tables(results)


def _score_hot_pairs(baskets: DataFrame, hot_items: list[int], n: int) -> DataFrame:
    """Return scored candidate pairs for ``hot_items``, using map-side partial aggregation."""
    entries = arrays_zip("items", "weights", "steps")
    hot_entries = F.filter(entries, lambda entry: entry["items"].isin(hot_items))
    pairs = materialize(
        baskets.select(entries.alias("basket"), explode(hot_entries).alias("one"))
        .selectExpr("one", "explode(basket) AS other")
        .where("one.items <> other.items")
        .groupBy(expr("one.items AS item_id"), expr("other.items AS other_item_id"))
        .agg(
            count("*").alias("overlap"),
            expr("sum(one.weights * other.weights) AS sim"),
            expr(
                f"max(one.steps / {_NORM_QUANTIZATION_STEPS**2} * other.steps) AS lift"
            ),
        )
    )
    with_thresholds = skew_join(
        pairs, materialize(_compute_thresholds(pairs, n)), "item_id", "left"
    )
    candidates = materialize(
        with_thresholds.where("sim + lift >= nvl(bar, 0)").drop("lift", "bar")
    )
    release(pairs)
    return candidates


def _summarize_heavy_users(entries: DataFrame) -> DataFrame:
    """Return each item's heavy-user count, and the norm and 128-bit digest of their weights."""
    hash_exprs = [f"bit_xor(xxhash64({seed}, user_id, weight))" for seed in (1, 2)]
    return entries.groupBy("item_id").agg(
        count("*").alias("n_busy"),
        expr("sqrt(sum(weight * weight)) AS reach"),
        expr(f"struct({', '.join(hash_exprs)}) AS digest"),
    )


def _find_heavy_user_candidates(
    entries: DataFrame, item_stats: DataFrame, n: int
) -> DataFrame:
    """Return each item's top ``n`` pairs by heavy-user contribution alone, with scores set to 0.

    No other pair can rank in the top ``n`` without regular users. Heavy-user norms are bucketed into
    levels, and an item is compared only with the levels that could meet its threshold. Items with
    identical heavy-user weights tie, so only the first ``n + 1`` by id are needed.
    """
    raters = expr("collect_list(struct(user_id, weight)) AS raters")
    vectors = (
        entries.where("weight > 0")
        .groupBy("item_id")
        .agg(raters)
        .join(item_stats, "item_id")
    )
    vectors = materialize(vectors.withColumnRenamed("item_id", "id"))
    levels = explode(sequence(lit(0), _norm_level(expr("try_divide(bar, reach)"))))
    queries = vectors.where("reach >= bar").select(
        "id", "raters", levels.alias("level"), lit(True).alias("is_query")
    )
    candidates = top_n(vectors, ["digest"], ["id"], n + 1).select(
        "id", "raters", _norm_level(col("reach")), lit(False)
    )
    scored_pairs = compare_in_tiles(
        queries.union(candidates).withColumn("is_candidate", ~col("is_query")),
        ["level"],
        partial(_find_tile_candidates, n=n),
        "item_id BIGINT, other_item_id BIGINT, sim DOUBLE",
        TILE_ITEMS,
    )
    return _select_top_pairs(scored_pairs, n).selectExpr(
        *_PAIR_KEY, "0L AS overlap", "0d AS sim"
    )


def _find_tile_candidates(asking: pa.Table, offered: pa.Table, n: int) -> pa.Table:
    """Multiply two blocks of sparse vectors in batches of shared raters, and return the top pairs."""
    offered = offered.sort_by("id")
    sides = [table["raters"].combine_chunks() for table in (asking, offered)]
    query_users, candidate_users = (side.flatten().field("user_id") for side in sides)
    shared_users = pc.unique(query_users.filter(pc.is_in(query_users, candidate_users)))

    def build_weight_matrix(side: pa.Array, users: pa.Array) -> np.ndarray:
        user_idx = pc.index_in(side.flatten().field("user_id"), users)
        rows = pc.list_parent_indices(side).filter(user_idx.is_valid()).to_numpy()
        values = side.flatten().field("weight").filter(user_idx.is_valid()).to_numpy()
        matrix = np.zeros((len(side), len(users)))
        matrix[rows, user_idx.drop_null().to_numpy()] = values
        return matrix

    sims = np.zeros((len(asking), len(offered)))
    for start in range(0, len(shared_users), TILE_ITEMS):
        left, right = (
            build_weight_matrix(side, shared_users.slice(start, TILE_ITEMS))
            for side in sides
        )
        sims += left @ right.T
    sims = np.where(sims > 0, np.round(sims, RANK_DECIMALS), -np.inf)
    # Take one extra result, since an item may match itself.
    rows, columns, top_scores = pop_top_scores(sims, n + 1)
    pairs = pa.table(
        [asking["id"].take(rows), offered["id"].take(columns), top_scores],
        [*_PAIR_KEY, "sim"],
    )
    return pairs.filter(pc.not_equal(pairs["item_id"], pairs["other_item_id"]))


def _join_shared_raters(
    pairs: DataFrame, entries: DataFrame, item_stats: DataFrame
) -> DataFrame:
    """Return one row per pair and heavy user who rated both, joining on the rarer item first."""
    counts = item_stats.where("n_busy > 0").select("item_id", "n_busy")
    with_counts = skew_join(pairs.select(_PAIR_KEY), counts, "item_id")
    with_counts = skew_join(
        with_counts, counts.toDF("other_item_id", "other_n_busy"), "other_item_id"
    )
    ordered_pairs = with_counts.selectExpr(
        *_PAIR_KEY,
        "IF(n_busy <= other_n_busy, item_id, other_item_id) AS rarer",
        "IF(n_busy <= other_n_busy, other_item_id, item_id) AS commoner",
    )
    return (
        skew_join(ordered_pairs, entries.toDF("user_id", "rarer", "weight"), "rarer")
        .join(
            entries.toDF("user_id", "commoner", "other_weight"), ["user_id", "commoner"]
        )
        .selectExpr(*_PAIR_KEY, "1L AS overlap", "weight * other_weight AS sim")
    )


def _norm_level(norm: Column) -> Column:
    """Bucket a norm on a log scale: level 0 for a norm of 1, increasing as the norm decreases."""
    level = least(floor(-_LEVELS_PER_HALVING * log2(norm)), lit(_MAX_LEVEL))
    return greatest(level, lit(0))


def _sum_partial_scores(left: DataFrame, right: DataFrame) -> DataFrame:
    partials = left.select(*_PAIR_KEY, "overlap", "sim").union(
        right.select(*_PAIR_KEY, "overlap", "sim")
    )
    return partials.groupBy(_PAIR_KEY).agg(
        F.sum("overlap").alias("overlap"), F.sum("sim").alias("sim")
    )
