"""Jobs that evaluate the recommenders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.data import FilmData
from matinee.operators import evaluation
from matinee.operators.content_lists import content_lists
from matinee.operators.profiles import filter_by_users
from matinee.operators.top_rated import top_rated_lists, filter_by_min_votes
from matinee.plans.inputs import read_targets
from matinee.session import run_concurrently


def evaluate_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error on the targets' latest ratings per similarity, method and neighbor count."""
    ratings = FilmData.from_tables(spark, folder).stored("ratings").ratings
    return evaluation.prediction_errors(ratings, read_targets(spark, folder))


def evaluate_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the content and top-rated hit rates on each user's held-out latest rating."""
    data = FilmData.from_tables(spark, folder).stored(
        "ratings", "catalog", "links", "votes"
    )
    training_ratings, held_out = evaluation.hold_out_latest(data.ratings)
    training_data = data.replacing(ratings=filter_by_users(training_ratings, held_out))
    return _evaluate_per_strategy(
        spark,
        training_data,
        lambda lists: evaluation.hit_rate(lists, held_out, data.links),
    )


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the catalog coverage and concentration of content and top-rated recommendations."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "votes")
    n_films = data.catalog.count()
    return _evaluate_per_strategy(
        spark, data, lambda lists: evaluation.coverage(lists, n_films)
    )


def _evaluate_per_strategy(
    spark: SparkSession,
    data: FilmData,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    preferences = data.tastes()
    films = filter_by_min_votes(data.votes, data.catalog)

    def evaluate_strategy(strategy: str, lists: DataFrame) -> DataFrame:
        return compute_metrics(lists).select(lit(strategy).alias("strategy"), "*")

    content_metrics, top_rated_metrics = run_concurrently(
        spark,
        lambda: evaluate_strategy("content", content_lists(preferences, data.catalog)),
        lambda: evaluate_strategy(
            "top_rated", top_rated_lists(preferences, data.catalog, films)
        ),
    )
    return content_metrics.unionByName(top_rated_metrics)
