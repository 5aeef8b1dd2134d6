"""Test the approximate jobs against exact results."""

from collections import defaultdict
from random import Random

import pytest
from matinee.plans.definitions import load_definition, with_definitions
from tests.support import (
    assert_same_rows,
    collect_rows,
    parametrize_jobs,
    fetch_sql_rows,
)

ALL_SIMILARITIES_SQL = """
-- uses: load_ratings, user_rating_stats
WITH unit AS (SELECT *, rating / norm AS x FROM load_ratings JOIN user_rating_stats USING (user_id)
              WHERE rating > 0)
SELECT a.user_id, b.user_id, sum(a.x * b.x)
FROM unit a JOIN unit b USING (item_id) WHERE a.user_id <> b.user_id GROUP BY ALL
"""

# Exact plot scores for each row of viewers(viewer, seed_id), excluding seen(viewer, catalog_id).
PLOT_SCORES_SQL = """
-- uses: plot_query_terms, plot_tokens, own_lemmas, plot_lengths, user_seeds, user_profiles
WITH viewers(viewer, seed_id) AS ({viewers}), seen(viewer, catalog_id) AS ({seen}), held AS (
    SELECT DISTINCT seed_id, catalog_id, coalesce(lemma, token) AS term
    FROM (FROM plot_tokens, (SELECT DISTINCT seed_id FROM viewers))
    LEFT JOIN own_lemmas USING (seed_id, token)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY viewer, seed_id, term) AS df
    FROM held SEMI JOIN plot_query_terms asked(seed_id, term) USING (seed_id, term)
    JOIN viewers USING (seed_id) ANTI JOIN seen USING (viewer, catalog_id)
), sizes AS (
    SELECT viewer, (SELECT count(*) FROM load_catalog) - count(*) AS n FROM seen GROUP BY viewer
)
SELECT (viewer, seed_id), catalog_id, sum(log10(n // df) / n_tokens)
FROM counted JOIN sizes USING (viewer) JOIN plot_lengths USING (catalog_id) GROUP BY ALL
"""


def fetch_exact_scores(sql, folder):
    scores = defaultdict(dict)
    for query_key, candidate_id, score in fetch_sql_rows(with_definitions(sql), folder):
        scores[query_key][candidate_id] = score
    return scores


def sum_top_scores(scores, n):
    return sum(
        sum(sorted(candidate_scores.values())[-n:])
        for candidate_scores in scores.values()
    )


def rank_top_scores(scores, n):
    ordered = sorted(scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))
    return [(rank, *entry) for rank, entry in enumerate(ordered[:n], 1)]


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


@parametrize_jobs("approx_similar_films_by_plot", "sf0.001", "messy")
def test_similar_plots_have_exact_scores_and_are_near_optimal(result, folder):
    films_sql = "SELECT catalog_id, catalog_id FROM load_catalog"
    scores = fetch_exact_scores(
        PLOT_SCORES_SQL.format(viewers=films_sql, seen=films_sql), folder
    )
    neighbors = group_rows(collect_rows(result))
    assert len(neighbors) == len(
        fetch_sql_rows(load_definition("load_catalog"), folder)
    )
    for seed, actual in neighbors.items():
        exact_scores = {
            film: scores[seed, seed].get(film, 0.0) for _, film, _ in actual
        }
        assert len(exact_scores) == 2 and seed not in exact_scores
        assert_same_rows(actual, rank_top_scores(exact_scores, 2))
    assert sum(
        s for actual in neighbors.values() for *_, s in actual
    ) >= 0.9 * sum_top_scores(scores, 2)


@parametrize_jobs("approx_plot_all_users", "sf0.001", "messy")
def test_plot_recommendations_are_complete_unseen_and_near_optimal(result, folder):
    sql = PLOT_SCORES_SQL.format(
        viewers="SELECT user_id, seed_id FROM user_seeds",
        seen="SELECT user_id, catalog_id FROM user_profiles",
    )
    scores = fetch_exact_scores(sql, folder)
    recommendations = group_rows((row[:3], *row[3:]) for row in collect_rows(result))
    catalog = {
        film for film, *_ in fetch_sql_rows(load_definition("load_catalog"), folder)
    }
    seen = group_rows(fetch_sql_rows(load_definition("user_profiles"), folder))
    total_score = 0.0
    for user, seed_rank, seed, *_ in fetch_sql_rows(
        load_definition("user_seeds"), folder
    ):
        unseen = catalog - {film for film, *_ in seen[user]}
        ranks = {
            film: rank
            for rank, film in recommendations.pop((user, seed_rank, seed), [])
        }
        assert list(ranks.values()) == [1, 2][: len(unseen)] and ranks.keys() <= unseen
        total_score += sum(scores[user, seed].get(film, 0.0) for film in ranks)
    assert not recommendations and total_score >= 0.9 * sum_top_scores(scores, 2)


@parametrize_jobs("approx_genre_audience", "sf0.01")
def test_genre_audiences_are_within_five_percent(result, folder):
    exact_sql = """-- uses: user_profiles, film_genres
        SELECT genre, coalesce(release_year // 10 * 10, -1), count(DISTINCT user_id)
        FROM user_profiles JOIN film_genres USING (catalog_id)
        GROUP BY genre, ROLLUP (release_year // 10 * 10)"""
    expected = {
        (genre, decade): n
        for genre, decade, n in fetch_sql_rows(with_definitions(exact_sql), folder)
    }
    actual = collect_rows(result)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )


@parametrize_jobs("approx_size_quantiles", "sf0.001", "messy")
def test_size_quantiles_are_observed_values_within_rank_error(result, folder):
    sizes_sql = """-- uses: load_ratings, load_votes, load_catalog
        SELECT 'ratings_per_user', count(*) FROM load_ratings GROUP BY user_id
        UNION ALL SELECT 'ratings_per_item', count(*) FROM load_ratings GROUP BY item_id
        UNION ALL SELECT 'votes_per_film', total_votes FROM load_votes
        UNION ALL SELECT 'plot_length', length(description) FROM load_catalog"""
    values = group_rows(fetch_sql_rows(with_definitions(sizes_sql), folder))
    actual = collect_rows(result)
    assert len(actual) == 24
    for measure, pct, n, estimate in actual:
        ranks = [
            rank
            for rank, (value,) in enumerate(values[measure], 1)
            if value == estimate
        ]
        assert n == len(values[measure])
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= n / 1000 + 1
