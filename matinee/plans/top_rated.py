"""Jobs that score, rank and recommend films by public votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matinee.data import FilmData
from matinee.operators import top_rated
from matinee.operators.audits import vote_agreement
from matinee.plans.inputs import create_targets_only_recommender
from matinee.sources.sinks import open_output


def film_vote_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog film's mean vote, reported vote total and sum of histogram buckets."""
    data = FilmData.from_tables(spark, folder)
    bucket_votes = expr("aggregate(votes, 0L, (total, n) -> total + n) AS bucket_votes")
    films = top_rated.votes_with_catalog(data.votes, data.catalog)
    return films.select("catalog_id", "title", "total_votes", bucket_votes, "score")


def genre_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank films that meet the minimum vote count within each of their genres."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "votes")
    return top_rated.genre_charts(
        top_rated.filter_by_min_votes(data.votes, data.catalog)
    )


def top_rated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target's top-rated candidates with the number of matching preferred genres."""
    recommender = create_targets_only_recommender(spark, folder, "catalog", "votes")
    catalog = recommender.data.catalog
    films = top_rated.filter_by_min_votes(recommender.data.votes, catalog)
    candidates = top_rated.get_eligible_films(recommender.tastes, catalog, films)
    return candidates.withColumnRenamed("user_id", "target_id")


def recommend_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the three top-rated unseen films in the genres of each target's two seeds."""
    return create_targets_only_recommender(
        spark, folder, "catalog", "votes"
    ).top_rated()


def recommend_top_rated_all_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish top-rated recommendations for all users to ``output`` as 'top_rated_lists'."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "votes")
    films = top_rated.filter_by_min_votes(data.votes, data.catalog)
    recommendations = top_rated.top_rated_lists(data.tastes(), data.catalog, films)
    return open_output(spark, output).publish("top_rated_lists", recommendations)


def compare_votes_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-genre agreement between user ratings and the top-rated strategy's votes."""
    data = FilmData.from_tables(spark, folder)
    return vote_agreement(
        top_rated.filter_by_min_votes(data.votes, data.catalog), data.profile()
    )
