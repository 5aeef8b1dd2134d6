"""Validate, parse and deduplicate raw text exports into typed tables with one row per key.

There are two id spaces: ``item_id`` identifies a rated item and ``catalog_id`` a catalog film. Only
the links table maps between them. Ids are strings and are never trimmed, padded or cast to numbers.
Deduplication is deterministic: it depends only on row values, never on input order.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    get,
    isnotnull,
    length,
    lit,
    max_by,
    reverse,
    split,
    struct,
)

from matinee.functions import fields
from matinee.functions.text import strip_year
from matinee.operators.ranking import top_n
from matinee.sources.tables import TEXT_COLUMNS, VOTE_COUNTS

# A plot must be longer than this many characters to be informative.
MIN_PLOT_CHARS = 30

_FILM_FIELDS = TEXT_COLUMNS["film_catalog"]
_VOTE_NUMBERS = ("total_votes", *VOTE_COUNTS)


def cast_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Cast a column to ``dtype``. Invalid values become null instead of failing the job."""
    return df.withColumn(name, col(name).try_cast(dtype))


def is_valid_film(min_chars: int = MIN_PLOT_CHARS) -> Column:
    return fields.are_non_empty(*_FILM_FIELDS) & (length("description") > min_chars)


def filter_catalog(raw: DataFrame, min_chars: int = MIN_PLOT_CHARS) -> DataFrame:
    """Keep raw films that have all seven fields and a plot longer than ``min_chars``."""
    return raw.filter(is_valid_film(min_chars)).select(*_FILM_FIELDS)


def parse_catalog(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw films. An invalid year becomes 0, and co-directors remain a single string."""
    year = coalesce(fields.parse_whole_number("release_year", 9), lit(0))
    return raw.select(
        col("imdb_title_id").alias("catalog_id"),
        "title",
        year.cast("int").alias("release_year"),
        fields.parse_comma_list("genre").alias("genres"),
        "director",
        fields.parse_comma_list("actors").alias("actors"),
        "description",
        *extra_cols,
    )


def load_catalog(raw: DataFrame, min_chars: int = MIN_PLOT_CHARS) -> DataFrame:
    """Deduplicate and parse valid films, keeping the row whose raw fields sort first per id."""
    id_col, *value_cols = _FILM_FIELDS
    films = filter_catalog(raw, min_chars).groupBy(id_col)
    return parse_catalog(
        films.agg(F.min(struct(value_cols)).alias("kept")).select(id_col, "kept.*")
    )


def is_valid_rating() -> Column:
    return fields.are_non_empty("user_id", "movie_id") & fields.is_plain_decimal(
        "rating"
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Parse all valid ratings. ``ts`` is in seconds, or null if the timestamp cannot be parsed."""
    parsed = raw.filter(is_valid_rating()).select(
        "user_id",
        col("movie_id").alias("item_id"),
        "rating",
        fields.parse_whole_number("rated_at", 10).alias("ts"),
    )
    return cast_column(parsed, "rating", "double")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and item (null ``ts`` is oldest), or the highest on ties."""
    newest_first = [desc_nulls_last("ts"), desc("rating")]
    return top_n(ratings, ["user_id", "item_id"], newest_first, 1).drop("rank")


def load_ratings(raw: DataFrame) -> DataFrame:
    """Return one row per user and item, with the latest ``rating`` and its ``ts``."""
    return get_latest_ratings(clean_ratings(raw))


def is_valid_link() -> Column:
    return fields.are_non_empty("movie_id", "imdb_id")


def load_links(raw: DataFrame) -> DataFrame:
    """Return the distinct item-film pairs. The mapping is many-to-many."""
    links = raw.filter(is_valid_link())
    return links.selectExpr(
        "movie_id AS item_id", "concat('tt', imdb_id) AS catalog_id"
    ).distinct()


def is_valid_vote() -> Column:
    numeric_checks = (fields.is_whole_number(name, 9) for name in _VOTE_NUMBERS)
    return reduce(and_, numeric_checks, fields.are_non_empty("imdb_title_id"))


def load_votes(raw: DataFrame) -> DataFrame:
    """Return one histogram (1 to 10 stars) per film, keeping the row with the most votes."""
    vote_counts = struct(
        expr("try_cast(total_votes AS BIGINT) AS total_votes"),
        array(*VOTE_COUNTS).try_cast("array<bigint>").alias("ten_stars_first"),
    )
    return (
        raw.filter(is_valid_vote())
        .groupBy(col("imdb_title_id").alias("catalog_id"))
        .agg(F.max(vote_counts).alias("kept"))
        .select(
            "catalog_id",
            "kept.total_votes",
            reverse("kept.ten_stars_first").alias("votes"),
        )
    )


def is_valid_title() -> Column:
    return fields.are_non_empty("movie_id", "title")


def load_titles(raw: DataFrame) -> DataFrame:
    """Keep the title that sorts first per item and add a ``display_title`` without the year."""
    return (
        raw.filter(is_valid_title())
        .groupBy(col("movie_id").alias("item_id"))
        .agg(F.min("title").alias("title"))
        .withColumn("display_title", strip_year("title"))
    )


def is_valid_lemma_line() -> Column:
    return isnotnull("line_text") & col("line_text").rlike(r"\A[^\t]+\t[^\t]")


def load_lemmas(lines: DataFrame) -> DataFrame:
    """Parse 'lemma TAB form' lines, keeping the lemma from the last line for each word form."""
    parts = split("line_text", "\t")
    return (
        lines.filter(is_valid_lemma_line())
        .groupBy(get(parts, 1).alias("form"))
        .agg(max_by(get(parts, 0), "line_no").alias("lemma"))
    )


def load_targets(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids from the manually maintained target list."""
    return raw.select("target_id").filter(isnotnull("target_id")).distinct()


class Cleaner(NamedTuple):
    """The raw source name, validation predicate and loader for one cleaned table."""

    raw_name: str
    is_valid: Callable[[], Column]
    load: Callable[[DataFrame], DataFrame]


CLEANERS = {
    "ratings": Cleaner("ratings", is_valid_rating, load_ratings),
    "links": Cleaner("movie_links", is_valid_link, load_links),
    "catalog": Cleaner("film_catalog", is_valid_film, load_catalog),
    "votes": Cleaner("film_votes", is_valid_vote, load_votes),
    "titles": Cleaner("movie_titles", is_valid_title, load_titles),
    "lemmas": Cleaner("lemma_lines", is_valid_lemma_line, load_lemmas),
}
