"""User profiles and seed selection.

A user's *profile* is the set of catalog films they rated. Their *seeds* are the highest-rated of
these, and are the input to the content, plot and top-rated recommendations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, desc, explode

from matinee.operators.joins import salted_join, skew_join
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize

N_SEEDS = 2
MAX_TARGETS_IN_FILTER = 200


class UserPreferences(NamedTuple):
    """Profiles and seeds for a set of users."""

    profile: DataFrame
    seeds: DataFrame

    @classmethod
    def from_ratings(
        cls,
        ratings: DataFrame,
        links: DataFrame,
        catalog: DataFrame,
        n_seeds: int = N_SEEDS,
    ) -> UserPreferences:
        """Materialize both tables once so that all strategies can reuse them."""
        profile = materialize(build_user_profiles(ratings, links, catalog))
        return cls(
            profile, materialize(select_top_seeds(profile, n_seeds).drop("rating"))
        )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``, a table of distinct users."""
    return skew_join(df, users.select("user_id"), "user_id", "left_semi")


def filter_target_ratings(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter raw or cleaned ratings to ``targets``, a table of distinct target users.

    A short target list is pushed down to the scan as a filter; a longer one uses a semi join.
    """
    target_ids = [
        target.target_id for target in targets.take(MAX_TARGETS_IN_FILTER + 1)
    ]
    if len(target_ids) <= MAX_TARGETS_IN_FILTER:
        return ratings.filter(col("user_id").isin(target_ids))
    return filter_by_users(ratings, targets.selectExpr("target_id AS user_id"))


def split_ratings(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``side``: 'own' for a rating by one of the distinct targets, else 'others'."""
    target_labels = targets.selectExpr("target_id AS user_id", "'own' AS side")
    return skew_join(ratings, target_labels, "user_id", "left").fillna(
        {"side": "others"}
    )


def filter_catalog_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep links that reference a film in the catalog."""
    return skew_join(links, catalog.select("catalog_id"), "catalog_id", "left_semi")


def get_seen_films(
    ratings: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the catalog rows linked to at least one rating."""
    rated_links = links.join(
        ratings.select("item_id").distinct(), "item_id", "left_semi"
    )
    return catalog.join(
        rated_links.select("catalog_id").distinct(), "catalog_id", "left_semi"
    )


def build_user_profiles(
    ratings: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per user and seen film, with the highest ``rating`` among its linked items."""
    film_ratings = salted_join(
        ratings, filter_catalog_links(links, catalog), "item_id", "user_id"
    )
    return keep_highest_ratings(film_ratings)


def keep_highest_ratings(film_ratings: DataFrame) -> DataFrame:
    """Deduplicate on ``user_id, catalog_id``, keeping the highest ``rating``.

    Duplicates are rare, so an aggregation would hold nearly every pair in memory on both sides of
    its shuffle. A single sort is used instead. The result is partitioned by user, so downstream
    per-user steps need no further shuffle.
    """
    by_user = film_ratings.select("user_id", "catalog_id", "rating").repartition(
        "user_id"
    )
    return top_n(by_user, ["user_id", "catalog_id"], [desc("rating")], 1).drop("rank")


def select_top_seeds(profile: DataFrame, n_seeds: int = N_SEEDS) -> DataFrame:
    """Select each user's highest-rated films, with no minimum rating; break ties by lowest id."""
    top_films = top_n(
        profile, ["user_id"], [desc("rating"), "catalog_id"], n_seeds, "seed_rank"
    )
    return top_films.selectExpr(
        "user_id", "seed_rank", "catalog_id AS seed_id", "rating"
    )


def get_seed_films(seeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog row of each distinct seed film."""
    seed_ids = seeds.selectExpr("seed_id AS catalog_id").distinct()
    return materialize(catalog.join(seed_ids, "catalog_id", "left_semi"))


def exclude_seen(candidates: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop candidate user-film pairs that are already in the profile."""
    return candidates.join(profile, ["user_id", "catalog_id"], "left_anti")


def with_catalog_columns(
    df: DataFrame,
    catalog: DataFrame,
    *columns: str,
    on: str = "catalog_id",
    by: str | None = None,
) -> DataFrame:
    """Add catalog columns, using the film id in column ``on`` as the join key.

    When ``df`` covers the whole user base, pass a salt column as ``by`` to spread the rows of
    popular films across tasks. This eagerly materializes ``df``.
    """
    films = catalog.select(col("catalog_id").alias(on), *columns)
    return (
        salted_join(materialize(df), films, on, by) if by else skew_join(df, films, on)
    )


def explode_genres(films: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per distinct ``genre``."""
    return films.withColumn("genre", explode(array_distinct("genres"))).drop("genres")


def preferred_genres(seeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each user's seeds per genre, as ``n_seeds``."""
    films = catalog.selectExpr("catalog_id AS seed_id", "genres")
    genres = explode_genres(
        salted_join(materialize(seeds), films, "seed_id", "user_id")
    )
    return genres.groupBy("user_id", "genre").agg(count("*").alias("n_seeds"))
