"""User segmentation by the genre distribution of watched films."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    when,
)

from matinee.functions.fields import prevent_inlining
from matinee.operators.joins import salted_join, skew_join, repartition_for_fanout
from matinee.operators.profiles import explode_genres, with_catalog_columns
from matinee.operators.ranking import rank_all, top_n
from matinee.sources.scratch import materialize

N_CLUSTERS = 8

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def cluster_users_by_genre(
    profile: DataFrame, catalog: DataFrame, k: int = N_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on their genre shares, returning ``user_id, n_seen, cluster_id``.

    Users with identical shares are collapsed into one weighted point, which reduces the row count
    and keeps them in the same cluster. No cluster is empty, and there are fewer than ``k`` clusters
    only if there are fewer than ``k`` distinct points.
    """
    genres = materialize(
        rank_all(
            explode_genres(catalog).select("genre").distinct(), [], ["genre"], "slot"
        )
    )
    user_shares = materialize(_compute_genre_shares(profile, catalog, genres))
    points = user_shares.groupBy("taste", "shares").agg(count("*").alias("n_users"))
    points = materialize(
        repartition_for_fanout(points, "taste").sortWithinPartitions("taste")
    )
    if points.count() > k:
        points = materialize(_run_kmeans(points, genres.count(), k, seed))
    else:
        points = points.withColumn("cluster_id", lit(0))
    clustered = salted_join(
        user_shares, _fill_empty_clusters(points, k), "taste", "user_id"
    )
    return clustered.select("user_id", "n_seen", "cluster_id")


def _compute_genre_shares(
    profile: DataFrame, catalog: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute each user's genre ``shares`` and serialize them as the grouping key ``taste``.

    Genres are indexed by ``slot``. Index 0 counts every film, giving the user's total film count.
    """
    indices = skew_join(explode_genres(catalog), genres, "genre").select(
        "catalog_id", "slot"
    )
    indices = indices.union(catalog.selectExpr("catalog_id", "0L"))
    films = materialize(
        indices.groupBy("catalog_id").agg(collect_list("slot").alias("slots"))
    )
    seen = with_catalog_columns(
        profile.select("user_id", "catalog_id"), films, "slots", by="user_id"
    )
    shares = "transform(counts, entry -> (entry.slot, entry.count / counts[0].count)) AS shares"
    return (
        repartition_for_fanout(seen, "user_id")
        .select("user_id", explode("slots").alias("slot"))
        .groupBy("user_id", "slot")
        .count()
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(slot, count))) AS counts"))
        .selectExpr("user_id", "counts[0].count AS n_seen", shares)
        .withColumn("taste", col("shares").cast("string"))
    )


def _run_kmeans(points: DataFrame, n_genres: int, k: int, seed: int) -> DataFrame:
    dense_expr = (
        f"transform(sequence(1L, {n_genres}), slot -> coalesce(shares[slot], 0))"
    )
    points = points.withColumn("shares", prevent_inlining(map_from_entries("shares")))
    vectors = materialize(
        points.select("taste", "n_users", expr(dense_expr).alias("features"))
    )
    vectors = vectors.withColumn("features", array_to_vector("features"))
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="n_users",
        predictionCol="cluster_id",
    )
    return kmeans.fit(vectors).transform(vectors).select("taste", "cluster_id")


def _fill_empty_clusters(points: DataFrame, k: int) -> DataFrame:
    """Reassign one point to each empty cluster, as long as another cluster has more than one."""
    candidates = top_n(points, ["cluster_id"], ["taste"], k).collect()
    empty_cluster_ids = sorted(
        set(range(k)) - {point.cluster_id for point in candidates}
    )
    reassignable_keys = sorted(point.taste for point in candidates if point.rank > 1)
    cluster_id = col("cluster_id")
    for target_cluster, point_key in zip(empty_cluster_ids, reassignable_keys):
        cluster_id = when(col("taste") == point_key, target_cluster).otherwise(
            cluster_id
        )
    return points.select("taste", cluster_id.alias("cluster_id"))
