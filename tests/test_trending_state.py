"""Tests for how the trending items job stores its count state."""

from matinee.sources.store import TableStore
from matinee.sources.tables import SCHEMAS
from matinee.streaming.activity import LiveTrendingItems
from tests.support import create_df, collect_rows, work_done

DAY = 19_000


def test_ratings_are_not_shuffled_once_per_window(spark, tmp_path):
    raw_ratings = [
        ("user", f"{item:04d}", "4", str(DAY * 86_400)) for item in range(3000)
    ]
    job = LiveTrendingItems(TableStore(spark, str(tmp_path / "store")))
    with work_done(spark, tmp_path / "events") as metrics:
        job.apply(create_df(spark, raw_ratings, SCHEMAS["ratings"]), 0)
    assert collect_rows(job.result(), "item_id") == sorted(
        [("0000",), ("0001",), ("0002",)] * 7
    )
    assert metrics["shuffled"] < 5 * len(raw_ratings)


def test_legacy_per_window_counts_are_migrated(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    legacy_counts_df = create_df(
        spark, [(DAY, "item", 5)], "window_day INT, item_id STRING, n_users BIGINT"
    )
    store.publish("counts", legacy_counts_df, ["window_day", "item_id"])
    job = LiveTrendingItems(store)
    job.apply(
        create_df(
            spark, [("user", "item", "4", str(DAY * 86_400))], SCHEMAS["ratings"]
        ),
        0,
    )
    assert collect_rows(job.result(), "n_users") == [(1,)] * 6 + [(6,)]
    assert "counts" not in store
