"""Jobs that clean each raw table and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from matinee.data import FilmData
from matinee.operators.audits import audit_links, estimate_size_quantiles
from matinee.sources.tables import read_table


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per film that has all fields and meets the minimum plot length."""
    return FilmData.from_tables(spark, folder).catalog


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid rating for each user and item."""
    return FilmData.from_tables(spark, folder).ratings


def load_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID mapping from rated items to catalog films."""
    return FilmData.from_tables(spark, folder).links


def load_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one title per item, along with a display title without the year."""
    return FilmData.from_tables(spark, folder).titles


def load_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ten-bucket histogram of public votes for each film."""
    return FilmData.from_tables(spark, folder).votes


def load_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Return one lemma per word form in the dictionary."""
    return FilmData.from_tables(spark, folder).lemmas


def audit_id_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report rated items with no catalog match, with the reason and affected rating count."""
    data = FilmData.from_tables(spark, folder)
    raw_catalog = read_table(spark, folder, "film_catalog")
    return audit_links(data.ratings, data.links, data.catalog, raw_catalog, data.titles)


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of ratings per user and item, votes per film and plot length."""
    data = FilmData.from_tables(spark, folder)
    return estimate_size_quantiles(data.ratings, data.votes, data.catalog)
