"""Tests for ranking, joins and serving on skewed data with a single hot key."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count_if, expr, spark_partition_id

from matinee.functions.scores import score_sort_order
from matinee.operators import joins, serving
from matinee.operators.joins import lookup_join, skew_join
from matinee.operators.ranking import rank_all, top_n
from matinee.operators.tiles import compare_in_tiles
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    collect_rows,
    settings,
)

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def scored():
    rng = Random(1)
    groups = rng.choices(["hot", "a", None], [20, 2, 1], k=3000)
    return [(group, str(i), float(rng.randrange(50))) for i, group in enumerate(groups)]


def reference_ranking(rows):
    rank_by_group = Counter()
    for group, row_id, score in sorted(rows, key=lambda row: (-row[2], row[1])):
        rank_by_group[group] += 1
        yield group, row_id, score, rank_by_group[group]


@pytest.mark.parametrize("n", [2, 1500])
def test_top_n(spark, scored, n):
    df = create_df(spark, scored, "group STRING, id STRING, score DOUBLE")
    top_df = top_n(df, ["group"], score_sort_order("score", "id"), n)
    assert_same_rows(
        collect_rows(top_df), (row for row in reference_ranking(scored) if row[-1] <= n)
    )


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n(
        spark.range(100).selectExpr("id % 2 AS group", "id"), ["group"], ["id"], 3
    )
    assert "3, Partial" in physical_plan(top_df)


def test_top_n_treats_floating_point_error_as_tie(spark):
    df = create_df(
        spark,
        [("g", "9", 0.1 + 0.2), ("g", "10", 0.3)],
        "g STRING, id STRING, score DOUBLE",
    )
    assert collect_rows(top_n(df, ["g"], score_sort_order("score", "id"), 1), "id") == [
        ("10",)
    ]


def test_rank_all_ranks_group_spanning_multiple_partitions(spark, scored):
    df = create_df(spark, scored, "group STRING, id STRING, score DOUBLE")
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        ranked_rows = collect_rows(
            rank_all(df, ["group"], score_sort_order("score", "id"))
        )
    assert_same_rows(ranked_rows, reference_ranking(scored))


@pytest.mark.parametrize("join", [skew_join, lookup_join])
def test_join_splits_skewed_partition_between_aggregations_on_join_key(spark, join):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(IF(id < 600, id, 0)) AS key", "id"
    )
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        joined_df = join(df, df.groupBy("key").agg(avg("id").alias("mean")), ["key"])
        max_deviation_df = joined_df.groupBy("key").agg(expr("max(id - mean)"))
        assert len(max_deviation_df.collect()) == 600
        assert "skew=true" in physical_plan(max_deviation_df)


def test_salted_join_distributes_hot_key_without_aqe_skew_handling(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    df = spark.range(10_000).selectExpr("string(IF(id < 600, id, 0)) AS key", "id")
    lookup_df = spark.range(1000).selectExpr("string(id % 500) AS key", "id AS value")
    with settings(
        spark, {**FORCE_SHUFFLE_CONFIG, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = joins.salted_join(df, lookup_df, "key", "id")
        actual = collect_rows(joined_df.select("id", "value", spark_partition_id()))
    key_by_id = {i: i if i < 600 else 0 for i in range(10_000)}
    expected = [
        (i, key + offset)
        for i, key in key_by_id.items()
        if key < 500
        for offset in (0, 500)
    ]
    assert_same_rows((row[:2] for row in actual), expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


def test_tiling_splits_hot_key_and_covers_each_pair_once(spark):
    df = spark.range(900).selectExpr(
        "id",
        "if(id < 800, NULL, id % 7) AS key",
        "id % 2 = 0 AS is_query",
        "id % 3 > 0 AS is_candidate",
    )

    def count_pairs(queries, candidates):
        return pa.table({"pairs": [len(queries) * len(candidates)]})

    pairs_per_tile = [
        n
        for (n,) in collect_rows(
            compare_in_tiles(df, ["key"], count_pairs, "pairs BIGINT", 100)
        )
    ]
    pairs_per_key = collect_rows(
        df.groupBy("key").agg(count_if("is_query") * count_if("is_candidate"))
    )
    assert sum(pairs_per_tile) == sum(n_pairs for _, n_pairs in pairs_per_key)
    assert max(pairs_per_tile) < 130 * 130


@pytest.mark.parametrize(
    "many_requests", [1, 1000], ids=["many_requests", "few_requests"]
)
def test_top_unseen_increases_depth_only_for_exhausted_charts(
    spark, monkeypatch, many_requests
):
    monkeypatch.setattr(serving, "MANY_REQUESTS", many_requests)
    history = {"new": [], "some": [1, 3], "edge": range(1, 10), "most": range(1, 150)}
    history |= {"nearly_all": range(1, 200), "all": range(1, 201)}
    seen = [(user, str(film)) for user, films in history.items() for film in films]
    requests = [("new", "shallow"), *((user, "deep") for user in history)]
    chart_calls = []

    def build_charts(keys, depth):
        chart_calls.append((depth, collect_rows(keys)))
        ranks_df = keys.withColumn(
            "place", expr(f"explode(sequence(1L, {min(depth, 200)}))")
        )
        return ranks_df.withColumn("catalog_id", col("place").cast("string"))

    recommendations_df = serving.get_top_unseen(
        create_df(spark, requests, "user_id STRING, chart STRING"),
        "chart",
        build_charts,
        create_df(spark, seen, "user_id STRING, catalog_id STRING"),
        n=3,
    )
    expected = [
        (user, chart, rank, str(film))
        for user, chart in requests
        for rank, film in enumerate(
            [f for f in range(1, 201) if f not in history[user]][:3], 1
        )
    ]
    assert_same_rows(
        collect_rows(recommendations_df, "user_id", "chart", "rank", "catalog_id"),
        expected,
    )
    assert chart_calls == [
        (12, [("deep",), ("shallow",)]),
        (96, [("deep",)]),
        (768, [("deep",)]),
    ]
