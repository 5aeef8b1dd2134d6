"""Blocking keys: the sets of common traits that films can share, found without a cross join.

A film's ``common`` traits are sorted by descending frequency. The first few are its *head*, whose
subsets are enumerated directly. The rest, its *tail*, would have too many subsets, so these are
derived from the actual candidates: films are indexed by each tail trait and joined to the
candidates with the same key.

Hot keys are not joined directly but refined iteratively, one trait at a time, until each key has
few films. Refinement stops early only if it would not halve the pair count, which requires many
distinct films that share most of their tails.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
)

from matinee.operators.joins import lookup_join, repartition_for_fanout
from matinee.sources.scratch import materialize


def head_subsets(films: DataFrame, head_traits: int) -> DataFrame:
    """Return one row per film and subset of its head traits, as ``block``."""
    max_mask = expr(f"shiftleft(1, least(size(common), {head_traits})) - 1")
    subset = f"filter(slice(common, 1, {head_traits}), (t, i) -> getbit(mask, i) = 1)"
    with_masks = films.withColumn("mask", explode(sequence(lit(0), max_mask)))
    return with_masks.withColumn("block", expr(subset)).drop("mask")


def tail_subsets(
    films: DataFrame, candidates: DataFrame, head_traits: int, crowd: int
) -> DataFrame:
    """Return ``common, block`` rows covering every film-candidate intersection with a tail trait.

    A key is hot if it has more than ``crowd`` distinct trait sets on each side of the join.
    """
    tail = f"slice(common, {head_traits + 1}, size(common))"
    query_sets = films.selectExpr("common", "true AS is_ours", f"{tail} AS open")
    candidate_sets = candidates.selectExpr("common", "false", "common")
    trait_sets = repartition_for_fanout(
        query_sets.union(candidate_sets).distinct(), "common"
    )
    keyed_sets = _refine_keys(trait_sets.withColumn("key", array()))
    blocks = []
    while True:
        keyed_sets = materialize(keyed_sets)
        keys_to_refine = materialize(_find_keys_to_refine(keyed_sets, crowd))
        blocks.append(
            _intersect_trait_sets(
                lookup_join(keyed_sets, keys_to_refine, ["key"], "left_anti")
            )
        )
        if keys_to_refine.isEmpty():
            return reduce(DataFrame.union, blocks).distinct()
        hot_key_rows = lookup_join(keyed_sets, keys_to_refine, ["key"], "left_semi")
        # A candidate that matches a film on no refined key shares only this key and a head subset.
        head_blocks = head_subsets(hot_key_rows.filter("is_ours"), head_traits)
        blocks.append(head_blocks.select("common", concat("block", "key")))
        keyed_sets = _refine_keys(hot_key_rows)


def _refine_keys(keyed_sets: DataFrame) -> DataFrame:
    """Emit one row per ``open`` trait, prepending it to ``key``; more frequent traits stay open."""
    return keyed_sets.select(
        "*", posexplode("open").alias("place", "trait")
    ).selectExpr(
        "common",
        "is_ours",
        "slice(open, 1, place) AS open",
        "concat(array(trait), key) AS key",
    )


def _find_keys_to_refine(keyed_sets: DataFrame, crowd: int) -> DataFrame:
    def count_pairs(df: DataFrame) -> DataFrame:
        n_queries = count_if("is_ours")
        n_candidates = count_if(~col("is_ours"))
        return df.groupBy("key").agg(
            (n_queries * n_candidates).alias("pairs"),
            least(n_queries, n_candidates).alias("fewer"),
        )

    hot_keys = count_pairs(keyed_sets).filter(col("fewer") > crowd)
    refined_counts = (
        count_pairs(
            _refine_keys(lookup_join(keyed_sets, hot_keys, ["key"], "left_semi"))
        )
        .groupBy(expr("slice(key, 2, size(key)) AS key"))
        .agg(F.sum("pairs").alias("finer_pairs"))
    )
    return (
        hot_keys.join(refined_counts, "key", "left")
        .filter("2 * nvl(finer_pairs, 0) < pairs")
        .select("key")
    )


def _intersect_trait_sets(keyed_sets: DataFrame) -> DataFrame:
    candidate_sets = keyed_sets.filter("NOT is_ours").selectExpr(
        "key", "common AS theirs"
    )
    pairs = lookup_join(keyed_sets.filter("is_ours"), candidate_sets, ["key"])
    return pairs.selectExpr("common", "array_intersect(common, theirs) AS block")
