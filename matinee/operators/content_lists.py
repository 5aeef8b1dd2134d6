"""Content-based recommendations: films for users, similar films, and audiences for new films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from matinee.functions.scores import score_sort_order
from matinee.operators.content_index import ContentIndex
from matinee.operators.graph import connected_components
from matinee.operators.joins import skew_join
from matinee.operators.profiles import N_SEEDS, UserPreferences, get_seed_films
from matinee.operators.ranking import top_n
from matinee.operators.serving import get_top_unseen


def content_lists(
    preferences: UserPreferences,
    catalog: DataFrame,
    n: int = 3,
    index: ContentIndex | None = None,
) -> DataFrame:
    """Return the top ``n`` unseen films by content score for each user and seed.

    A catalog ``index`` can be reused across calls if its queries include all of their seeds.
    """
    index = index or ContentIndex(get_seed_films(preferences.seeds, catalog), catalog)

    def rank_films(seed_ids: DataFrame, depth: int) -> DataFrame:
        return index.best(depth, seed_ids).toDF(
            "seed_id", "place", "catalog_id", "score"
        )

    top_unseen = get_top_unseen(
        preferences.seeds, "seed_id", rank_films, preferences.profile, n
    )
    return top_unseen.select(
        "user_id", "seed_rank", "seed_id", "rank", "catalog_id", "score"
    )


def find_similar_films(catalog: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` other films by content score, using each film as a seed."""
    return (
        ContentIndex(catalog, catalog)
        .best(n)
        .toDF("seed_id", "rank", "catalog_id", "score")
    )


def cluster_films(catalog: DataFrame, n: int = 3) -> DataFrame:
    """Cluster films into connected components of mutual neighbors from ``find_similar_films``."""
    endpoints = least("seed_id", "catalog_id"), greatest("seed_id", "catalog_id")
    edge_counts = find_similar_films(catalog, n).groupBy(*endpoints).count()
    components = connected_components(edge_counts.filter("count = 2").drop("count"))
    films = catalog.join(
        components.toDF("catalog_id", "family_id"), "catalog_id", "left"
    ).select("catalog_id", coalesce("family_id", "catalog_id").alias("family_id"))
    cluster_sizes = films.groupBy("family_id").agg(count("*").alias("n_films"))
    return skew_join(films, cluster_sizes, "family_id")


def find_audiences(
    films: DataFrame,
    raters: DataFrame,
    seeds: DataFrame,
    catalog: DataFrame,
    n: int = 10,
    n_seeds: int = N_SEEDS,
) -> DataFrame:
    """Return the top ``n`` users per film, ranked by its highest score against their seeds.

    ``raters`` holds the ``(user_id, catalog_id)`` pairs to exclude. Ties between seeds are broken
    by each seed's minimum ``user_id``. A user can be the minimum for at most ``n_seeds`` seeds, so
    the top ``depth * n_seeds`` seeds cover every user who can rank in the top ``depth``.
    """
    seed_users = seeds.select("seed_id", "user_id")
    tie_breakers = (
        seed_users.groupBy("seed_id")
        .agg(F.min("user_id"))
        .toDF("catalog_id", "tie_break")
    )
    index = ContentIndex(
        films, catalog.join(tie_breakers, "catalog_id"), members_are_seeds=True
    )

    def rank_users(film_ids: DataFrame, depth: int) -> DataFrame:
        top_seeds = index.best(depth * n_seeds, film_ids).selectExpr(
            "query_id AS catalog_id", "member_id AS seed_id", "score"
        )
        candidates = skew_join(
            top_seeds, top_n(seed_users, ["seed_id"], ["user_id"], depth), "seed_id"
        )
        scores = candidates.groupBy("catalog_id", "user_id").agg(
            F.max("score").alias("score")
        )
        return top_n(
            scores, ["catalog_id"], score_sort_order("score", "user_id"), depth, "place"
        )

    audiences = get_top_unseen(
        films.select("catalog_id"),
        "catalog_id",
        rank_users,
        raters,
        n,
        "catalog_id",
        "user_id",
    )
    return audiences.select("catalog_id", "rank", "user_id", "score")
