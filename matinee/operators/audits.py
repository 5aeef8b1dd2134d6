"""Data quality reports: link coverage, target eligibility and input distributions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from matinee.functions.scores import rounded_sort_key
from matinee.operators.joins import skew_join
from matinee.operators.profiles import explode_genres, with_catalog_columns

PERCENTILES = (10, 25, 50, 75, 90, 99)
ALL_DECADES = -1

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Each HyperLogLog sketch has 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_links(
    ratings: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    raw_catalog: DataFrame,
    titles: DataFrame,
) -> DataFrame:
    """Report whether each rated item matches a catalog film and, if not, why."""
    raw_ids = raw_catalog.selectExpr("imdb_title_id AS catalog_id", "true AS delivered")
    valid_ids = catalog.selectExpr("catalog_id", "true AS usable")
    films = raw_ids.distinct().join(valid_ids, "catalog_id", "left")
    link_counts = (
        skew_join(links, films, "catalog_id", "left")
        .groupBy("item_id")
        .agg(
            count("*").alias("n_links"),
            count("usable").alias("n_films"),
            count("delivered").alias("n_delivered"),
        )
    )
    status = (
        when(col("n_films") > 0, "matched")
        .when(col("n_links") == 0, "no_link")
        .when(col("n_delivered") > 0, "film_rejected")
        .otherwise("film_unknown")
    )
    return (
        ratings.groupBy("item_id")
        .agg(count("*").alias("n_ratings"))
        .join(link_counts, "item_id", "left")
        .fillna(0)
        .join(titles, "item_id", "left")
        .withColumns({"status": status, "has_title": isnotnull("title")})
        .select("item_id", "n_ratings", "n_links", "n_films", "status", "has_title")
    )


def summarize_targets(
    targets: DataFrame, target_ratings: DataFrame, profile: DataFrame, n_films: int
) -> DataFrame:
    """Report activity counts and recommendation eligibility per target, including unknown users."""
    rated = target_ratings.groupBy("user_id").count().toDF("target_id", "n_rated")
    seen = profile.groupBy("user_id").count().toDF("target_id", "n_seen")
    status = (
        when(col("n_rated") == 0, "no_ratings")
        .when(col("n_seen") == 0, "no_seeds")
        .otherwise("ready")
    )
    counts = (
        targets.join(rated, "target_id", "left")
        .join(seen, "target_id", "left")
        .fillna(0)
    )
    return counts.withColumns({"n_unseen": n_films - col("n_seen"), "status": status})


def vote_agreement(films: DataFrame, profile: DataFrame) -> DataFrame:
    """Compare films' mean public votes with their mean user ratings (scaled by 2), per genre."""
    user_values = profile.groupBy("catalog_id").agg(
        expr("2 * avg(rating) AS user_value")
    )
    vote_key = rounded_sort_key("score")
    user_key = rounded_sort_key("user_value")
    both_vary = (F.min(vote_key) < F.max(vote_key)) & (
        F.min(user_key) < F.max(user_key)
    )
    return (
        explode_genres(films.join(user_values, "catalog_id"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_films"),
            avg("score").alias("mean_vote"),
            avg("user_value").alias("mean_user"),
            expr("avg(abs(score - user_value)) AS mean_gap"),
            try_divide(
                when(both_vary, covar_pop("score", "user_value")),
                stddev_pop("score") * stddev_pop("user_value"),
            ).alias("correlation"),
        )
    )


def estimate_genre_audience(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct viewers per genre and decade, with genre totals under ``ALL_DECADES``.

    The profile is scanned once into an HLL sketch per genre and decade; totals merge the sketches.
    """
    pairs = profile.select("user_id", "catalog_id")
    seen = explode_genres(
        with_catalog_columns(pairs, catalog, "genres", "release_year", by="user_id")
    )
    decade = expr("release_year - release_year % 10 AS decade")
    sketches = seen.groupBy("genre", decade).agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("viewers")
    )
    return (
        sketches.withColumn("decade", explode(array("decade", lit(ALL_DECADES))))
        .groupBy("genre", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("viewers")).alias("n_users"))
    )


def estimate_size_quantiles(
    ratings: DataFrame,
    votes: DataFrame,
    catalog: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the counts and lengths that the recommenders' thresholds apply to."""
    measures = {
        "ratings_per_user": ratings.groupBy("user_id").count().select("count"),
        "ratings_per_item": ratings.groupBy("item_id").count().select("count"),
        "votes_per_film": votes.select("total_votes"),
        "plot_length": catalog.selectExpr("bigint(length(description))"),
    }
    measure_dfs = (
        sizes.toDF("size").withColumn("measure", lit(name))
        for name, sizes in measures.items()
    )
    estimates = percentile_approx(
        "size", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("measure")
        .agg(count("*").alias("n_values"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("measure", "n_values", inline(arrays_zip("pct", "estimate")))
        .select("measure", "pct", "n_values", "estimate")
    )
