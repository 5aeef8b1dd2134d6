"""Content-based scoring of a film's similarity to a seed by year, genres, director and cast.

``score = year_score + genre_overlap + same_director + cast_overlap + bonus``. The bonus rewards
coverage of the *seed's* lists, so the score is not symmetric. Strings must match exactly. Overlap
is a multiset intersection: a repeated entry contributes the smaller of its two counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
)

from matinee.functions.scores import content_bonus, encode_multiset, year_score
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.profiles import UserPreferences, exclude_seen
from matinee.session import shuffle_partitions

_TILES_PER_TASK = 4


def select_film_attributes(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the catalog columns used for scoring, encoding genres and actors as multisets."""
    return catalog.select(
        "catalog_id",
        "release_year",
        encode_multiset("genres", "g").alias("genres"),
        "director",
        encode_multiset("actors", "a").alias("actors"),
        *extra_cols,
    )


def with_seed_attributes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the seed film's attributes, joined on ``seed_id``."""
    seed_cols = ("seed_id", "seed_year", "seed_genres", "seed_director", "seed_actors")
    return skew_join(df, select_film_attributes(catalog).toDF(*seed_cols), "seed_id")


def with_pair_attributes(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the attributes of both films to each ``(seed_id, catalog_id)`` pair."""
    return skew_join(
        with_seed_attributes(pairs, catalog),
        select_film_attributes(catalog),
        "catalog_id",
    )


def build_seed_pairs(preferences: UserPreferences, catalog: DataFrame) -> DataFrame:
    """Pair each user's seeds with every film they have not seen, with both films' attributes.

    The output grows as seeds times films, so use this only to inspect a few users;
    ``ContentIndex`` finds the top pairs without a cross join. The catalog is hash-bucketed by
    ``tile`` and only the seeds are replicated, once per bucket.
    """
    n_tiles = _TILES_PER_TASK * shuffle_partitions(catalog.sparkSession)
    tile = pmod(F.hash("catalog_id"), lit(n_tiles))
    all_tiles = explode(sequence(lit(0), lit(n_tiles - 1)))
    films = repartition_for_fanout(
        select_film_attributes(catalog), "catalog_id"
    ).withColumn("tile", tile)
    seeds = with_seed_attributes(preferences.seeds, catalog).withColumn(
        "tile", all_tiles
    )
    return exclude_seen(
        films.join(repartition_for_fanout(seeds, "tile"), "tile").drop("tile"),
        preferences.profile,
    )


def list_overlap(seed_col: str, film_col: str) -> Column:
    """Count the entries shared by two array columns from ``select_film_attributes``."""
    return size(array_intersect(seed_col, film_col)).cast("long")


def with_content_features(pairs: DataFrame) -> DataFrame:
    """Add the features for ``with_content_scores`` to pairs that have both films' attributes."""
    return pairs.withColumns(
        {
            "year_gap": expr("release_year - seed_year"),
            "genre_overlap": list_overlap("seed_genres", "genres"),
            "cast_overlap": list_overlap("seed_actors", "actors"),
            "same_director": expr("director = seed_director"),
            "n_genres": size("seed_genres"),
            "n_actors": size("seed_actors"),
        }
    )


def with_bonus(features: DataFrame) -> DataFrame:
    """Add the coverage flags and bonus; ``n_genres`` and ``n_actors`` are the seed's list sizes."""
    all_genres = expr("genre_overlap = n_genres")
    all_cast = expr("cast_overlap = n_actors")
    bonus = content_bonus(all_genres, all_cast, col("same_director"))
    return features.withColumns(
        {"all_genres": all_genres, "all_cast": all_cast, "bonus": bonus}
    )


def with_content_scores(features: DataFrame) -> DataFrame:
    """Add ``year_score``, the coverage flags, ``bonus`` and the total ``score``."""
    year_term = year_score(col("year_gap"))
    match_term = expr("genre_overlap + int(same_director) + cast_overlap + bonus")
    return with_bonus(features).withColumns(
        {"year_score": year_term, "score": year_term + match_term}
    )
