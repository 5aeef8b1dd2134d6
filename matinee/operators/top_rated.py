"""Top-rated recommendations: the highest-rated unseen films in the genres of a user's seeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    from_json,
    sort_array,
    to_json,
)

from matinee.functions.scores import score_sort_order, vote_mean
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.profiles import (
    UserPreferences,
    explode_genres,
    preferred_genres,
    exclude_seen,
    with_catalog_columns,
)
from matinee.operators.ranking import rank_all, top_n
from matinee.operators.serving import get_top_unseen
from matinee.sources.scratch import materialize

# A film needs more votes than this for its mean to be reliable.
MIN_VOTES = 50


def votes_with_catalog(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join vote histograms to catalog titles and genres, and add the mean vote as ``score``."""
    films = catalog.select("catalog_id", "title", "genres")
    return votes.join(films, "catalog_id").withColumn("score", vote_mean())


def filter_by_min_votes(
    votes: DataFrame, catalog: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the scored films with more than ``min_votes`` votes."""
    return votes_with_catalog(votes.filter(col("total_votes") > min_votes), catalog)


def genre_charts(films: DataFrame) -> DataFrame:
    """Rank all scored films within each of their genres."""
    film_genres = explode_genres(films).select("genre", "catalog_id", "title", "score")
    ranked = rank_all(film_genres, ["genre"], score_sort_order("score", "catalog_id"))
    return ranked.select("genre", "rank", "catalog_id", "title", "score")


def get_eligible_films(
    preferences: UserPreferences, catalog: DataFrame, films: DataFrame
) -> DataFrame:
    """Return all unseen ``films`` that share a genre with a user's seeds.

    Only suitable for a small number of users.
    """
    genres = materialize(preferred_genres(preferences.seeds, catalog))
    matches = skew_join(explode_genres(films), genres, "genre").groupBy(
        "user_id", "catalog_id", "score"
    )
    return exclude_seen(matches.agg(count("*").alias("n_genres")), preferences.profile)


def top_rated_lists(
    preferences: UserPreferences, catalog: DataFrame, films: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's top ``n`` unseen ``films`` that share a genre with one of their seeds.

    Users with the same set of genres share one ranking, merged from the top films of each genre.
    """
    genres = array_distinct(flatten(collect_list("genres")))
    requests = materialize(
        with_catalog_columns(preferences.seeds, catalog, "genres", on="seed_id")
        .groupBy("user_id")
        .agg(to_json(sort_array(genres)).alias("mix"))
    )
    film_genres = explode_genres(films).select("genre", "catalog_id", "score")
    order = score_sort_order("score", "catalog_id")

    def build_charts(genre_sets: DataFrame, depth: int) -> DataFrame:
        top_per_genre = top_n(film_genres, ["genre"], order, depth)
        genre = explode(from_json("mix", "array<string>")).alias("genre")
        merged = skew_join(
            repartition_for_fanout(genre_sets, "mix").select("mix", genre),
            top_per_genre,
            "genre",
        )
        deduplicated = merged.select("mix", "catalog_id", "score").distinct()
        return top_n(deduplicated, ["mix"], order, depth, "place")

    lists = get_top_unseen(requests, "mix", build_charts, preferences.profile, n)
    return lists.select("user_id", "rank", "catalog_id", "score")
