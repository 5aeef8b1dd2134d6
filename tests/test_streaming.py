"""Tests for incremental jobs against full batch recomputation."""

from datetime import date, timedelta
from math import ceil, log10
from random import Random

import pyarrow.parquet as pq
import pytest

from matinee import FilmData, TableStore
from matinee.plans import updates
from matinee.plans.definitions import load_definition
from matinee.sources.tables import SCHEMAS
from matinee.streaming.activity import LiveRatingSessions
from tests.messy import make_messy_tables
from tests.support import assert_same_rows, create_df, collect_rows, fetch_sql_rows

ALL_ITEMS = 1000


def split_into_batches(table_name):
    """Randomly split a messy table's rows into two large batches and one small batch."""
    rows = make_messy_tables()[table_name]
    Random(11).shuffle(rows)
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -9], rows[-9:]]


@pytest.fixture(scope="module")
def data(spark, messy_folder):
    return FilmData.from_tables(spark, messy_folder).stored(
        "catalog", "links", "votes", "lemmas"
    )


@pytest.fixture
def stated(messy_folder):
    return lambda name: fetch_sql_rows(load_definition(name), messy_folder)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


def epoch_to_date(ts):
    return None if ts is None else date(1970, 1, 1) + timedelta(seconds=ts)


def test_late_arriving_rating_merges_two_sessions(spark, store):
    job = LiveRatingSessions(store)
    job.apply(
        create_df(
            spark, [("u", "a", "4", "0"), ("u", "b", "4", "3600")], SCHEMAS["ratings"]
        ),
        0,
    )
    assert collect_rows(job.result()) == [("u", 0, 0, 1), ("u", 3600, 3600, 1)]
    job.apply(create_df(spark, [("u", "a", "2", "1800")], SCHEMAS["ratings"]), 1)
    assert collect_rows(job.result()) == [("u", 0, 3600, 2)]


def test_refresh_rewrites_only_affected_users_and_is_idempotent(
    spark, messy_folder, store, stated
):
    updates.refresh_recommendations(spark, messy_folder, store.folder)
    refreshed_store = TableStore(spark, store.folder)
    recommendations_df = refreshed_store.read(updates.CONTENT_LISTS)
    assert_same_rows(
        collect_rows(recommendations_df), stated("recommend_content_all_users")
    )

    cutoff_ts = updates.REFRESH_FROM.timestamp()
    affected_users = {
        (user,) for user, *_, ts in stated("valid_ratings") if (ts or 0) >= cutoff_ts
    }
    rewritten_df = spark.read.parquet(refreshed_store.paths(updates.CONTENT_LISTS)[-1])
    assert set(collect_rows(rewritten_df, "user_id")) == affected_users
    assert updates.refresh_recommendations(spark, messy_folder, store.folder).isEmpty()
