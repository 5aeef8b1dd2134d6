"""User-user rating similarity.

Both measures are the cosine of two sparse vectors: the raw ratings ('cosine') or the mean-centered
ratings ('pearson'). Means and norms cover *all* of a user's ratings, not only the co-rated items,
so the result differs from ``corr``.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, try_divide

from matinee.functions.scores import zero_if_negligible
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.profiles import filter_target_ratings
from matinee.options import check_choice
from matinee.sources.scratch import materialize

Similarity = Literal["cosine", "pearson"]
SIMILARITIES = ("cosine", "pearson")


def user_stats(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_ratings``, ``mean_rating`` and the Euclidean ``norm`` of each user's ratings."""
    # If all ratings are equal, use that value as the mean so that the deviations are exactly 0.
    mean = "IF(min(rating) = max(rating), min(rating), avg(rating))"
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        expr(mean).alias("mean_rating"),
        expr("sqrt(sum(rating * rating)) AS norm"),
        *extra_aggs,
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``deviation``: the rating minus the user's mean rating."""
    means = user_stats(ratings).select("user_id", "mean_rating")
    centered = skew_join(ratings, means, "user_id").withColumn(
        "deviation", _deviation()
    )
    return centered.drop("mean_rating")


def rating_vectors(ratings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sparse vectors for the similarity measure, as ``user_id, item_id, weight``."""
    check_choice("similarity", similarity, SIMILARITIES)
    if similarity == "pearson":
        return center_ratings(ratings).selectExpr(
            "user_id", "item_id", "deviation AS weight"
        )
    return ratings.selectExpr("user_id", "item_id", "rating AS weight")


def user_norms(ratings: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each user's ``mean_rating`` and vector ``norm`` in a single pass."""
    check_choice("similarity", similarity, SIMILARITIES)
    centered_norm = "IF(min(rating) = max(rating), 0, sqrt(var_pop(rating) * count(*))) AS centered_norm"
    norm = "centered_norm AS norm" if similarity == "pearson" else "norm"
    return user_stats(ratings, expr(centered_norm)).selectExpr(
        "user_id", "mean_rating", norm
    )


def unit_vectors(ratings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``rating_vectors`` normalized to unit length, with zero entries dropped."""
    value = _deviation() if similarity == "pearson" else col("rating")
    weight = try_divide(value, col("norm")).alias("weight")
    with_norms = skew_join(ratings, user_norms(ratings, similarity), "user_id")
    return with_norms.select("user_id", "item_id", weight).filter("weight <> 0")


def user_dot_products(target_vectors: DataFrame, peer_vectors: DataFrame) -> DataFrame:
    """Compute ``overlap`` and ``dot`` for each target and every other user with a co-rated item."""
    targets = target_vectors.selectExpr(
        "user_id AS target_id", "item_id", "weight AS target_weight"
    )
    return (
        skew_join(
            peer_vectors.withColumnRenamed("user_id", "peer_id"), targets, "item_id"
        )
        .filter("peer_id <> target_id")
        .groupBy("target_id", "peer_id")
        .agg(count("*").alias("overlap"), expr("sum(weight * target_weight) AS dot"))
    )


def compute_user_similarities(
    target_ratings: DataFrame, ratings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``sim`` between the users in ``target_ratings`` and the users in ``ratings``.

    Each table must contain all ratings of its users. Only pairs with a co-rated item are returned.
    ``sim`` is null if either vector is zero.
    """
    # A popular item fans a peer out to many targets. As long as the targets are small enough to
    # broadcast, pairs are generated and aggregated within the peer's partition.
    ratings = repartition_for_fanout(ratings, "user_id")
    target_norms = user_norms(target_ratings, similarity).selectExpr(
        "user_id AS target_id", "norm AS target_norm"
    )
    peer_norms = user_norms(ratings, similarity).selectExpr(
        "user_id AS peer_id", "norm AS peer_norm"
    )
    pairs = user_dot_products(
        rating_vectors(target_ratings, similarity), rating_vectors(ratings, similarity)
    )
    pairs = skew_join(
        pairs.join(peer_norms, "peer_id"), materialize(target_norms), "target_id"
    )
    sim = expr("try_divide(dot, target_norm * peer_norm)")
    sim = zero_if_negligible(sim) if similarity == "pearson" else sim
    return pairs.select("target_id", "peer_id", "overlap", "dot", sim.alias("sim"))


def target_similarities(
    ratings: DataFrame, targets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``sim`` for each target and any user with a co-rated item, including other targets."""
    return compute_user_similarities(
        materialize(filter_target_ratings(ratings, targets)), ratings, similarity
    )


def _deviation() -> Column:
    return zero_if_negligible(expr("rating - mean_rating"))
