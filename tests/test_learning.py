"""Tests for fitted models against dense reference computations and held-out data."""

import numpy as np
import pandas as pd
import pytest
from matinee.learning import clusters
from matinee.learning.embeddings import fit_embedding, find_nearest_plots
from matinee.learning.matrices import build_plot_matrix
from matinee.learning.topics import fit_topic_mixtures
from matinee.plans.definitions import load_definition
from tests.support import create_df, collect_rows, fetch_sql_rows

RATING_COLUMNS = ["user", "item", "rating", "ts"]


def table(name, folder, columns=RATING_COLUMNS):
    rows = fetch_sql_rows(load_definition(name), folder)
    return pd.DataFrame([row[: len(columns)] for row in rows], columns=columns)


def split(folder):
    holdout_pdf = table("latest_held_out", folder)
    return (
        pd.concat([table("load_ratings", folder), holdout_pdf]).drop_duplicates(
            keep=False
        ),
        holdout_pdf,
    )


def test_few_distinct_genre_profiles_get_separate_clusters(spark):
    films = [
        ("d", ["Drama"]),
        ("d2", ["Drama", "Drama"]),
        ("c", ["Comedy"]),
        ("none", []),
    ]
    seen = [("1", "d"), ("2", "d"), ("2", "d2"), ("3", "c"), ("4", "none")]
    assignments_df = clusters.cluster_users_by_genre(
        create_df(spark, seen, "user_id STRING, catalog_id STRING"),
        create_df(spark, films, "catalog_id STRING, genres ARRAY<STRING>"),
    )
    cluster_by_user = dict(collect_rows(assignments_df, "user_id", "cluster_id"))
    assert cluster_by_user["1"] == cluster_by_user["2"] and set(
        cluster_by_user.values()
    ) == {0, 1, 2}


@pytest.fixture(scope="module")
def themed(spark):
    """Return synthetic plots for three themes, their catalog and their document-term matrix.

    Each theme has its own vocabulary, and each film ID is prefixed with its theme.
    """
    rng = np.random.default_rng(4)
    plots = {
        f"{theme}-{i}": " ".join(
            f"the {theme}{word_id}" for word_id in rng.choice(40, 6)
        )
        for theme in ("sea", "war", "love")
        for i in range(80)
    }
    plots["lonely-0"] = "the unheard"
    catalog_df = create_df(
        spark, plots.items(), "catalog_id STRING, description STRING"
    )
    lemmas_df = create_df(spark, [], "form STRING, lemma STRING")
    return (
        plots,
        catalog_df,
        build_plot_matrix(
            catalog_df, lemmas_df, create_df(spark, [("the",)], "word STRING")
        ),
    )


def test_embedding_neighbors_match_theme_even_without_shared_terms(themed):
    plots, _, matrix = themed
    neighbors_df = find_nearest_plots(fit_embedding(matrix, width=3, iterations=8))
    pairs = collect_rows(neighbors_df, "seed_id", "catalog_id")
    assert len(set(pairs)) == 3 * 240
    assert all(
        seed != film and seed.split("-")[0] == film.split("-")[0]
        for seed, film in pairs
    )
    assert any(
        set(plots[seed].split()) & set(plots[film].split()) == {"the"}
        for seed, film in pairs
    )


def test_topic_model_recovers_themes(themed):
    plots, catalog_df, matrix = themed
    mixtures_pdf = fit_topic_mixtures(matrix, catalog_df, n_topics=3).toPandas()
    weight_sums = mixtures_pdf.groupby("catalog_id").weight.sum().to_dict()
    assert weight_sums == pytest.approx(dict.fromkeys(plots, 1.0))
    dominant_topics_pdf = mixtures_pdf[mixtures_pdf.weight > 0.5]
    assert len(dominant_topics_pdf) == 240
    for film, terms in zip(
        dominant_topics_pdf.catalog_id, dominant_topics_pdf.top_terms
    ):
        assert len(terms) == 8 and all(
            term.startswith(film.split("-")[0]) for term in terms
        )


def genre_overlap_lift(pairs, folder):
    """Return the film pairs' mean genre Jaccard similarity divided by that of random pairs."""
    genres = (
        table("film_genres", folder, ["film", "genre"]).groupby("film").genre.agg(set)
    )
    observed_pairs = [
        (genres[a], genres[b]) for a, b in pairs if a in genres and b in genres
    ]
    random_pairs = zip(genres, np.random.default_rng(1).permutation(genres))

    def mean_jaccard(set_pairs):
        return np.mean([len(a & b) / len(a | b) for a, b in set_pairs])

    return mean_jaccard(observed_pairs) / mean_jaccard(random_pairs)
