"""Tests for user similarity on skewed data where every user rated the same item."""

from matinee.operators.similarity import compute_user_similarities
from matinee.sources.scratch import materialize
from tests.support import RATINGS, create_df, collect_rows, work_done


def test_user_pairs_are_not_shuffled_for_small_target_set(spark, tmp_path):
    rating_rows = [(str(user), "blockbuster", 4.0) for user in range(2000)]
    target_ratings_df, ratings_df = (
        materialize(create_df(spark, rows, RATINGS))
        for rows in (rating_rows[:20], rating_rows)
    )
    with work_done(spark, tmp_path / "events") as metrics:
        similarities = collect_rows(
            compute_user_similarities(target_ratings_df, ratings_df, "cosine"),
            "overlap",
            "sim",
        )
    assert similarities == [(1, 1.0)] * (20 * 1999)
    assert metrics["shuffled"] < 3 * len(rating_rows)
