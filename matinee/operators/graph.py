"""Connected components and random walks on the bipartite user-item rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, log2

from matinee.functions.scores import score_sort_order
from matinee.operators.collaborative import filter_unrated
from matinee.operators.joins import skew_join
from matinee.operators.panels import PANEL_SIZE, Panels
from matinee.operators.profiles import filter_target_ratings
from matinee.operators.ranking import top_n
from matinee.sources.scratch import (
    materialize,
    materialize_all,
    release,
    replace_materialized,
)

WALK_STEPS = 6
WALK_DAMPING = 0.85
_WALK_DECIMALS = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges between string ids, labeled by the smallest node id.

    Each iteration merges every node into its highest-degree neighbor, which collapses a hub in one
    step. Ties between similar degrees are broken by a hash that is reseeded each iteration, so even
    a long chain shrinks by a constant fraction each time (randomized contraction; Bögeholz, Brand
    and Todor, 2020).
    """
    edges = materialize(edges.toDF("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)"
        )
        degrees = adjacency.groupBy("neighbor").agg(
            floor(log2(count("*"))).alias("size")
        )
        root_expr = f"max(struct(size, xxhash64({len(mappings)}, neighbor), neighbor)).neighbor AS root"
        mapping = materialize(
            skew_join(adjacency, degrees, "neighbor")
            .groupBy("node")
            .agg(expr(root_expr))
        )
        mappings.append(mapping)
        relabeled = skew_join(
            skew_join(edges, mapping.toDF("a", "x"), "a"), mapping.toDF("b", "y"), "b"
        )
        remaining = relabeled.filter("x <> y").selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        )
        edges = replace_materialized(edges, remaining.distinct())

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = skew_join(mapping, roots.toDF("root", "later_root"), "root", "left")
        roots = joined.selectExpr("node", "coalesce(later_root, root) AS root")
    roots = materialize(roots)
    release(edges, *mappings)
    labels = roots.groupBy("root").agg(F.min("node").alias("component"))
    return skew_join(roots, labels, "root").select("node", "component")


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user's connected component and its size (``n_users``, ``n_items``).

    ``component_id`` is the component's smallest user id. Each user is first contracted into an
    anchor, the most popular item they rated, and each item is linked to its raters' anchors. Only
    this much smaller item graph has to be searched.
    """
    popularity = materialize(
        ratings.groupBy("item_id").agg(count("*").alias("n_raters"))
    )
    anchors = materialize(
        skew_join(ratings, popularity, "item_id")
        .groupBy("user_id")
        .agg(expr("max(struct(n_raters, item_id)).item_id AS node"))
    )
    item_components = connected_components(
        skew_join(ratings, anchors, "user_id").select("item_id", "node").distinct()
    )
    user_components = skew_join(anchors, item_components, "node")
    sizes = (
        user_components.groupBy("component")
        .agg(F.min("user_id").alias("component_id"), count("*").alias("n_users"))
        .join(
            item_components.groupBy("component").agg(count("*").alias("n_items")),
            "component",
        )
    )
    return skew_join(user_components, sizes, "component").select(
        "user_id", "component_id", "n_users", "n_items"
    )


def build_random_walk_lists(
    ratings: DataFrame,
    targets: DataFrame,
    n: int = 3,
    steps: int = WALK_STEPS,
    damping: float = WALK_DAMPING,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Return each target's top ``n`` unrated items, scored by a random walk with restart.

    At each step, every node distributes a ``damping`` fraction of its probability mass evenly over
    its edges, and the rest returns to the target. The graph is bipartite, so the final item scores
    depend on just one side per step, and only that side is computed.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    user_degrees = ratings.groupBy("user_id").agg(count("*").alias("n_items"))
    item_degrees = ratings.groupBy("item_id").agg(count("*").alias("n_users"))
    edges = skew_join(
        skew_join(ratings, user_degrees, "user_id"), item_degrees, "item_id"
    )
    edges, target_ratings = materialize_all(
        edges.drop("rating", "ts"), filter_target_ratings(ratings, targets)
    )
    to_items = edges.withColumn("weight", damping / col("n_items"))
    to_users = edges.withColumn("weight", damping / col("n_users"))

    panels = Panels(
        target_ratings.selectExpr("user_id AS target_id").distinct(), panel_size
    )

    def build_seed_vectors(mass: float) -> DataFrame:
        seeds = panels.seats.select("target_id", col("target_id").alias("user_id"))
        return panels.pack(seeds.withColumn("mass", lit(mass)), "user_id", "mass")

    restart_mass = build_seed_vectors(1 - damping)
    user_mass = build_seed_vectors(1.0) if steps % 2 else restart_mass
    item_mass = panels.multiply(to_items, user_mass, "user_id", "item_id")
    for _ in range((steps - 1) // 2):
        propagated_mass = panels.multiply(
            to_users, materialize(item_mass), "item_id", "user_id"
        )
        user_mass = panels.add(propagated_mass, restart_mass, "user_id")
        item_mass = panels.multiply(to_items, user_mass, "user_id", "item_id")

    candidates = filter_unrated(
        panels.unpack(item_mass, "item_id", "score").filter("score > 0"), target_ratings
    )
    top_items = top_n(
        candidates,
        ["target_id"],
        score_sort_order("score", "item_id", decimals=_WALK_DECIMALS),
        n,
    )
    return top_items.select("target_id", "rank", "item_id", "score")
