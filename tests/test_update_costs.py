"""Tests for the shuffle volume of incremental jobs when a batch affects every user."""

import pytest

from matinee import FilmData, TableStore
from matinee.operators.content_index import ContentIndex
from matinee.plans import updates
from matinee.streaming.activity import LiveRatingSessions
from matinee.streaming.votes import LiveVoteHistograms
from tests.support import create_df, collect_rows, settings, work_done

N_USERS, N_ITEMS = 200, 30
N_STORED = N_USERS * N_ITEMS


def ratings(spark, items, rating_expr, ts_expr):
    """Build raw ratings of the given items for every user.

    ``rating_expr`` and ``ts_expr`` are SQL expressions that may reference the ``item`` column.
    """
    pairs_df = spark.range(N_USERS).selectExpr(
        "id", f"explode(array{tuple(items)}) AS item"
    )
    select_exprs = (f"string({expr})" for expr in ("id", "item", rating_expr, ts_expr))
    return pairs_df.selectExpr(*select_exprs).toDF(
        "user_id", "movie_id", "rating", "rated_at"
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def data(spark):
    """Return FilmData linking each item to a distinct film, except items 0 and 99 share one."""
    links = [(str(item), f"tt{item % 99:02d}") for item in range(100)]
    films = [(f"tt{film:02d}",) for film in range(99)]
    return FilmData.of(
        links=create_df(spark, links, "item_id STRING, catalog_id STRING"),
        catalog=create_df(spark, films, "catalog_id STRING"),
        votes=create_df(
            spark, [], "catalog_id STRING, total_votes BIGINT, votes ARRAY<BIGINT>"
        ),
    )


@pytest.fixture
def shuffled_by(spark, tmp_path, monkeypatch):
    """Return a function that counts the rows a job shuffles while applying a batch.

    Every user's rating history is loaded first; that load is not measured.
    """
    monkeypatch.setattr("matinee.sources.store.MAX_BROADCAST_KEYS", 0, raising=False)

    def count_shuffled_rows(job, batch_df):
        job.apply(
            ratings(spark, range(N_ITEMS), "IF(item < 3, 4, 2)", "item * 3000"), 0
        )
        with (
            settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
            work_done(spark, tmp_path / "events") as metrics,
        ):
            job.apply(batch_df, 1)
        return metrics["shuffled"]

    return count_shuffled_rows


def test_session_update_shuffles_history_once(spark, store, shuffled_by):
    job = LiveRatingSessions(store)
    n_shuffled = shuffled_by(job, ratings(spark, [0, 0, 99], 3, 1500))
    single_item_sessions = [(3000 * item, 3000 * item, 1) for item in range(2, N_ITEMS)]
    expected = [
        (str(user), *session)
        for user in range(N_USERS)
        for session in [(0, 3000, 3), *single_item_sessions]
    ]
    assert sorted(collect_rows(job.result())) == sorted(expected)
    assert n_shuffled < 1.2 * N_STORED


def test_unchanged_votes_are_not_reprocessed(spark, store, data, shuffled_by):
    job = LiveVoteHistograms(store, data)
    n_shuffled = shuffled_by(job, ratings(spark, [1, 99], 5, 100_000))
    score_by_film = dict.fromkeys(range(N_ITEMS), 4) | {0: 10, 1: 10, 2: 8}
    expected = [
        (f"tt{film:02d}", N_USERS, score) for film, score in score_by_film.items()
    ]
    assert collect_rows(job.result(), "catalog_id", "total_votes", "score") == expected
    assert n_shuffled < 3.5 * N_STORED


def test_initial_and_refreshed_recommendations_share_content_index(
    spark, empty_folder, monkeypatch
):
    init_calls = []
    original_init = ContentIndex.__init__
    monkeypatch.setattr(
        ContentIndex, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    assert updates.refresh_recommendations(spark, empty_folder).isEmpty()
    assert len(init_calls) == 1
