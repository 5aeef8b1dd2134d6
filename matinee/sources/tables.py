"""Schemas and a Parquet reader for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.scores import STARS

VOTE_COUNTS = tuple(f"votes_{stars}" for stars in reversed(STARS))

# The exported input tables and the columns the jobs require. All columns are strings.
TEXT_COLUMNS = {
    "ratings": ("user_id", "movie_id", "rating", "rated_at"),
    "movie_links": ("movie_id", "imdb_id"),
    "film_catalog": (
        "imdb_title_id",
        "title",
        "release_year",
        "genre",
        "director",
        "actors",
        "description",
    ),
    "film_votes": ("imdb_title_id", "total_votes", *VOTE_COUNTS),
    "movie_titles": ("movie_id", "title"),
}

SCHEMAS = {
    **{
        name: ", ".join(f"{c} STRING" for c in columns)
        for name, columns in TEXT_COLUMNS.items()
    },
    "catalog_feed": "update_id BIGINT, changed_at TIMESTAMP, csv_line STRING",
    "lemma_lines": "line_no BIGINT, line_text STRING",
    "stop_words": "word STRING",
    "target_users": "target_id STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw input table ``name`` from ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
