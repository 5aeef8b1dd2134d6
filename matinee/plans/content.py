"""Content-based recommendation jobs using film year, genres, director and cast."""

from pyspark.sql import DataFrame, SparkSession

from matinee.data import FilmData
from matinee.operators import content, content_lists, profiles
from matinee.operators.feed import parse_feed, get_latest_updates
from matinee.plans.inputs import create_targets_only_recommender
from matinee.sources.scratch import materialize_all
from matinee.sources.sinks import open_output
from matinee.sources.tables import read_table


def content_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each target user's seeds against every unseen film, with a per-feature breakdown."""
    recommender = create_targets_only_recommender(spark, folder, "catalog")
    pairs = content.build_seed_pairs(recommender.tastes, recommender.data.catalog)
    return content.with_content_scores(content.with_content_features(pairs)).selectExpr(
        "user_id AS target_id",
        "seed_id",
        "catalog_id",
        "year_score",
        "genre_overlap",
        "cast_overlap",
        "same_director",
        "all_genres",
        "all_cast",
        "score",
    )


def recommend_content(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the three most similar unseen films for each of a target user's two seeds."""
    return create_targets_only_recommender(spark, folder, "catalog").content()


def recommend_content_all_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish content-based recommendations for all users to ``output`` as 'content_lists'."""
    data = FilmData.from_tables(spark, folder).stored("catalog")
    lists = content_lists.content_lists(data.tastes(), data.catalog)
    return open_output(spark, output).publish("content_lists", lists)


def similar_films_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 'more like this' table: the three most similar films for every film."""
    data = FilmData.from_tables(spark, folder).stored("catalog")
    return content_lists.find_similar_films(data.catalog)


def film_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster films that appear in each other's recommendations, such as a film and its sequels."""
    data = FilmData.from_tables(spark, folder).stored("catalog")
    return content_lists.cluster_films(data.catalog)


def audience_for_new_films(spark: SparkSession, folder: str) -> DataFrame:
    """For each new film in the feed, find the ten users whose seeds are most similar to it."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "ratings")
    updates = get_latest_updates(parse_feed(read_table(spark, folder, "catalog_feed")))
    new_films, seeds = materialize_all(
        updates.join(data.catalog, "catalog_id", "left_anti"),
        profiles.select_top_seeds(data.profile()),
    )
    new_film_ratings = profiles.build_user_profiles(data.ratings, data.links, new_films)
    return content_lists.find_audiences(
        new_films, new_film_ratings, seeds, data.catalog
    )
