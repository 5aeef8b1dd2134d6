"""Jobs that compute user profiles, seed films, preferred genres and rating statistics."""

from pyspark.sql import DataFrame, SparkSession

from matinee.data import FilmData
from matinee.operators import audits, profiles, similarity
from matinee.operators.graph import rating_components
from matinee.plans.inputs import create_targets_only_recommender, read_targets


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's seen catalog films with their rating, title, year and director."""
    data = FilmData.from_tables(spark, folder)
    catalog_columns = ("title", "release_year", "director")
    seen_films = profiles.with_catalog_columns(
        data.profile(), data.catalog, *catalog_columns, by="user_id"
    )
    return seen_films.select("user_id", "catalog_id", "rating", *catalog_columns)


def user_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's seeds: their two highest-rated catalog films."""
    data = FilmData.from_tables(spark, folder)
    seeds = profiles.select_top_seeds(data.profile())
    return profiles.with_catalog_columns(
        seeds, data.catalog, "title", on="seed_id", by="user_id"
    )


def preferred_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genres of each user's two seed films."""
    data = FilmData.from_tables(spark, folder)
    return profiles.preferred_genres(
        profiles.select_top_seeds(data.profile()), data.catalog
    )


def split_target_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rating 'own' if it belongs to a target user and 'others' otherwise."""
    ratings = FilmData.from_tables(spark, folder).ratings
    return profiles.split_ratings(ratings.drop("ts"), read_targets(spark, folder))


def target_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target's seen and unseen film counts and cold-start status."""
    recommender = create_targets_only_recommender(spark, folder)
    target_data = recommender.data
    return audits.summarize_targets(
        recommender.targets,
        target_data.ratings,
        target_data.profile(),
        target_data.catalog.count(),
    )


def films_seen_by_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog films seen by any target, from which their seeds are selected."""
    target_data = create_targets_only_recommender(spark, folder).data
    return profiles.get_seen_films(
        target_data.ratings, target_data.links, target_data.catalog
    )


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean and Euclidean norm of each user's ratings."""
    return similarity.user_stats(FilmData.from_tables(spark, folder).ratings)


def centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating with its deviation from the user's mean."""
    return similarity.center_ratings(FilmData.from_tables(spark, folder).ratings).drop(
        "ts"
    )


def approx_genre_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct viewers per genre and decade. Decade -1 holds the overall count."""
    data = FilmData.from_tables(spark, folder)
    return audits.estimate_genre_audience(data.profile(), data.catalog)


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the user-item graph.

    Collaborative filtering cannot recommend across components.
    """
    return rating_components(
        FilmData.from_tables(spark, folder).stored("ratings").ratings
    )
