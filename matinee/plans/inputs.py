"""Helpers that load target users and create recommenders from a folder of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.data import FilmData
from matinee.operators.cleaning import load_ratings, load_targets
from matinee.operators.profiles import filter_target_ratings
from matinee.recommend import Recommender, Settings
from matinee.sources.tables import read_table


def read_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct users to generate recommendations for."""
    return load_targets(read_table(spark, folder, "target_users"))


def create_recommender(
    spark: SparkSession,
    folder: str,
    *tables_to_materialize: str,
    settings: Settings | None = None
) -> Recommender:
    """Create a recommender over all users' ratings, materializing the given tables up front."""
    data = FilmData.from_tables(spark, folder).stored(*tables_to_materialize)
    return Recommender(data, read_targets(spark, folder), settings)


def create_targets_only_recommender(
    spark: SparkSession,
    folder: str,
    *tables_to_materialize: str,
    settings: Settings | None = None
) -> Recommender:
    """Create a recommender over only the target users' ratings.

    This is sufficient for every strategy except collaborative filtering. Other users' rows are
    filtered out at scan time, before any cleaning or shuffle.
    """
    targets = read_targets(spark, folder)
    target_ratings = load_ratings(
        filter_target_ratings(read_table(spark, folder, "ratings"), targets)
    )
    data = (
        FilmData.from_tables(spark, folder)
        .replacing(ratings=target_ratings)
        .stored("ratings", *tables_to_materialize)
    )
    return Recommender(data, targets, settings)
