"""Test collaborative filtering code paths that are normally reached only by large inputs."""

from random import Random

import numpy as np
import pytest

from matinee import FilmData
from matinee.operators.collaborative import find_item_neighbors
from matinee.operators.graph import (
    connected_components,
    build_random_walk_lists,
    rating_components,
)
from matinee.operators.item_similarity import find_similar_items
from matinee.operators.profiles import filter_target_ratings
from tests.support import (
    RATINGS,
    assert_same_rows,
    create_df,
    physical_plan,
    collect_rows,
    settings,
    work_done,
    write_tables,
)


@pytest.fixture(scope="module")
def ratings(spark, messy_folder):
    return FilmData.from_tables(spark, messy_folder).stored("ratings").ratings


def test_finds_neighbors_when_item_spans_multiple_batches_and_tasks(spark):
    popular_ratings = spark.range(20_000).selectExpr(
        "string(id) AS user_id", "'hit' AS item_id", "1d + id % 4 AS rating"
    )
    rare_rows = [("target", "rare", 5.0), ("77", "rare", 5.0)]
    rare_ratings = create_df(
        spark, rare_rows, "user_id STRING, item_id STRING, rating DOUBLE"
    )
    targets = create_df(spark, [("target",)], "target_id STRING")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        neighbors = find_item_neighbors(popular_ratings.union(rare_ratings), targets)
        actual = collect_rows(neighbors, "neighbor_rank", "peer_id")
    assert sorted(actual) == [(1, "77"), (2, "0"), (3, "1")]


def test_target_filter_uses_pushdown_for_short_lists_and_join_for_long_lists(
    spark, ratings
):
    def filter_ratings(user_ids):
        return filter_target_ratings(
            ratings, create_df(spark, zip(user_ids), "target_id STRING")
        )

    pushdown_df = filter_ratings(["2", "3"])
    joined_df = filter_ratings(["2", "3", *map("x{}".format, range(500))])
    assert "PushedFilters: [In(user_id" in physical_plan(
        pushdown_df
    ) and "Join" in physical_plan(joined_df)
    assert collect_rows(pushdown_df) == collect_rows(joined_df) != []


def test_item_similarity_avoids_pair_explosion_for_overlapping_heavy_users(
    spark, tmp_path
):
    rating_matrix = np.random.default_rng(1).integers(1, 11, (3000, 5)) / 2
    rows = [
        (str(user), f"{item:04d}", float(x))
        for (item, user), x in np.ndenumerate(rating_matrix)
    ]
    with work_done(spark, tmp_path / "events") as metrics:
        actual = collect_rows(find_similar_items(create_df(spark, rows, RATINGS)))
    unit_vectors = rating_matrix / np.linalg.norm(rating_matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(3000)
    expected = [
        (f"{item:04d}", rank, f"{neighbor:04d}", 5, float(row[neighbor]))
        for item, row in enumerate(similarities)
        for rank, neighbor in enumerate(
            np.argsort(-row.round(9), kind="stable")[:10], 1
        )
    ]
    assert_same_rows(actual, expected)
    assert metrics["shuffled"] < 1_000_000


def write_large_baskets(folder):
    """Write a raw ratings table in which 100 users each rate 150 of 2,000 items."""
    rng = Random(7)
    pairs = [
        (user, item) for user in range(100) for item in rng.sample(range(2000), 150)
    ]
    rows = [(str(user), str(item), rng.choice("012345"), "1") for user, item in pairs]
    return write_tables(folder, {"ratings": rows})


def test_connected_components_converge_on_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(400)]
    star = [("hub", f"leaf{i}") for i in range(50)]
    edges = create_df(
        spark, [*chain, *star, star[0], ("loop", "loop")], "a STRING, b STRING"
    )
    sizes = connected_components(edges).groupBy("component").count()
    assert collect_rows(sizes) == [("hub", 51), ("loop", 1), ("n000", 401)]


def test_rating_components_distinguish_users_and_items_with_same_id(spark):
    rng = Random(5)
    pairs = {(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(170)}
    components = []
    for user, item in pairs:
        connected = [c for c in components if user in c[0] or item in c[1]]
        merged = {user}.union(*(c[0] for c in connected)), {item}.union(
            *(c[1] for c in connected)
        )
        components = [c for c in components if c not in connected] + [merged]
    expected = [
        (u, min(users), len(users), len(items))
        for users, items in components
        for u in users
    ]
    actual = rating_components(
        create_df(spark, [(*pair, 0.0) for pair in pairs], RATINGS)
    )
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("steps", [3, 4])
def test_random_walk_matches_dense_computation(spark, ratings, steps):
    edges = [
        (("user", user), ("item", item))
        for user, item in collect_rows(ratings, "user_id", "item_id")
    ]
    index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for user, item in edges:
        adjacency[index[user], index[item]] = adjacency[index[item], index[user]] = 1

    targets = ["2", "3", "9", "10", "alone"]
    expected = []
    for target in targets:
        mass = restart_vector = np.eye(len(index))[index["user", target]]
        for _ in range(steps):
            mass = (
                0.85 * adjacency @ (mass / adjacency.sum(axis=0))
                + 0.15 * restart_vector
            )
        unrated_mass = mass * (1 - adjacency @ restart_vector)
        items = [
            (name, float(unrated_mass[i]))
            for (kind, name), i in index.items()
            if kind == "item"
        ]
        expected += [(target, item, score) for item, score in items if score > 0]

    targets_df = create_df(spark, zip(targets), "target_id STRING")
    actual = build_random_walk_lists(
        ratings, targets_df, n=1000, steps=steps, panel_size=2
    )
    assert_same_rows(collect_rows(actual.drop("rank")), expected)
