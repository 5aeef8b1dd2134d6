"""Test all-user jobs under data skew, where every user has the same top-rated film."""

import pytest

from matinee import FilmData
from matinee.operators import joins
from matinee.plans import get_table_jobs
from matinee.plans.definitions import load_definition
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    fetch_sql_rows,
    work_done,
    write_tables,
)

N_USERS = 4000

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    plot = "A plot that is made up for the test, and long enough."
    films = [str(film) for film in range(21)]
    hot_key_ratings = [(str(user), "0", "5", "1") for user in range(N_USERS)]
    other_ratings = [
        (str(user), films[1 + user % 20], "3", "1") for user in range(N_USERS // 10)
    ]
    tables = {
        "ratings": hot_key_ratings + other_ratings,
        "movie_links": [(film, film) for film in films],
        "film_catalog": [
            (
                f"tt{film}",
                film,
                "1999",
                "Drama" if film == "0" else "War",
                "Ann",
                "Bo",
                plot,
            )
            for film in films
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def run(spark, crowded_folder, tmp_path, monkeypatch):
    """Provide a function that runs a job by name and returns its rows and task metrics."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)

    def run_with_metrics(job):
        with settings(spark, FORCE_SHUFFLE_CONFIG), work_done(
            spark, tmp_path / "events"
        ) as metrics:
            rows = collect_rows(get_table_jobs()[job](spark, crowded_folder))
        return rows, metrics

    return run_with_metrics


def test_profile_plan_avoids_hash_aggregate_on_user_film_pairs(spark, crowded_folder):
    profile = FilmData.from_tables(spark, crowded_folder).profile()
    assert len(collect_rows(profile)) == N_USERS + N_USERS // 10
    assert "HashAggregate(keys=[user_id" not in physical_plan(profile)


def test_seed_title_join_avoids_partition_skew(run, crowded_folder):
    rows, metrics = run("user_seeds")
    assert_same_rows(
        rows, fetch_sql_rows(load_definition("user_seeds"), crowded_folder)
    )
    assert metrics["largest"] < N_USERS / 2


def test_profile_film_join_avoids_partition_skew(run, crowded_folder):
    rows, metrics = run("user_profiles")
    assert_same_rows(
        rows, fetch_sql_rows(load_definition("user_profiles"), crowded_folder)
    )
    assert metrics["largest"] < N_USERS / 2


def test_audience_sketches_avoid_partition_skew(run):
    rows, metrics = run("approx_genre_audience")
    assert rows == [
        (genre, decade, pytest.approx(n_users, rel=0.05))
        for genre, n_users in (("Drama", N_USERS), ("War", N_USERS // 10))
        for decade in (-1, 1990)
    ]
    assert metrics["largest"] < N_USERS / 2
