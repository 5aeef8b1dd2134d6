"""The four recommendation strategies for any set of target users.

Each takes the clean tables and a DataFrame of distinct ``target_id`` values. Targets with no
ratings get no rows, and those with no seen catalog films get only collaborative recommendations.
Each target's results are independent of the other targets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from matinee.data import FilmData
from matinee.operators.collaborative import (
    METHODS,
    N_NEIGHBORS,
    attach_titles,
    build_collaborative_lists,
    find_item_neighbors,
)
from matinee.operators.content_lists import content_lists
from matinee.operators.plot import (
    STANDARD_SCORING,
    PlotIndex,
    PlotScoring,
    build_plot_lists,
)
from matinee.operators.profiles import (
    N_SEEDS,
    UserPreferences,
    filter_target_ratings,
    get_seed_films,
    with_catalog_columns,
)
from matinee.operators.similarity import SIMILARITIES, Similarity
from matinee.operators.top_rated import MIN_VOTES, top_rated_lists, filter_by_min_votes
from matinee.options import STRATEGIES, check_choice
from matinee.session import run_concurrently


@dataclass(frozen=True)
class Settings:
    """Recommendation counts and scoring options for a run."""

    n_seeds: int = N_SEEDS
    n_content: int = 3
    n_plot: int = 2
    n_collaborative: int = 3
    n_top_rated: int = 3
    plot_scoring: PlotScoring = STANDARD_SCORING
    similarity: Similarity = "cosine"
    method: str = "centered"
    n_neighbors: int = N_NEIGHBORS
    min_votes: int = MIN_VOTES

    def __post_init__(self) -> None:
        check_choice("similarity", self.similarity, SIMILARITIES)
        check_choice("method", self.method, METHODS)


class Recommender:
    """Generates recommendations for target users, sharing their profiles across strategies."""

    def __init__(
        self, data: FilmData, targets: DataFrame, settings: Settings | None = None
    ):
        self.data = data
        self.targets = targets
        self.settings = settings or Settings()
        self._tastes: UserPreferences | None = None
        self._tastes_lock = Lock()

    @property
    def tastes(self) -> UserPreferences:
        """The targets' profiles and seeds, computed lazily on first access."""
        with self._tastes_lock:
            if self._tastes is None:
                target_ratings = filter_target_ratings(self.data.ratings, self.targets)
                self._tastes = UserPreferences.from_ratings(
                    target_ratings,
                    self.data.links,
                    self.data.catalog,
                    self.settings.n_seeds,
                )
            return self._tastes

    def plot_index(self) -> PlotIndex:
        """Build an index of the targets' seed terms and the films that contain them."""
        data = self.data
        seeds = get_seed_films(self.tastes.seeds, data.catalog)
        scoring = self.settings.plot_scoring
        return PlotIndex.build(
            seeds, data.catalog, data.lemmas, data.stop_words, scoring
        )

    def content(self) -> DataFrame:
        """Recommend unseen films most similar to each seed by year, genres, director and cast."""
        return self._titled(
            content_lists(self.tastes, self.data.catalog, self.settings.n_content)
        )

    def plot(self, index: PlotIndex | None = None) -> DataFrame:
        """Recommend unseen films most similar to each seed by plot."""
        index = index or self.plot_index()
        return self._titled(
            build_plot_lists(
                index, self.tastes, self.data.catalog, self.settings.n_plot
            )
        )

    def collaborative(self) -> DataFrame:
        """Recommend unrated items by neighbor-predicted rating, including non-catalog items."""
        settings = self.settings
        neighbors = find_item_neighbors(
            self.data.ratings, self.targets, settings.similarity, settings.n_neighbors
        )
        recommendations = build_collaborative_lists(
            neighbors, [settings.method], settings.n_collaborative
        )
        with_titles = attach_titles(recommendations, self.data.titles)
        return with_titles.select("target_id", "rank", "item_id", "title", "score")

    def top_rated(self) -> DataFrame:
        """Recommend unseen films with the highest vote scores in the seeds' genres."""
        catalog = self.data.catalog
        films = filter_by_min_votes(self.data.votes, catalog, self.settings.min_votes)
        return self._titled(
            top_rated_lists(self.tastes, catalog, films, self.settings.n_top_rated)
        )

    def strategy(self, name: str) -> DataFrame:
        """Return one strategy's recommendations in the common output schema.

        Recommendations not tied to a seed have ``seed_rank`` 0. Collaborative rows populate
        ``item_id``; all others populate ``catalog_id``.
        """
        check_choice("strategy", name, STRATEGIES)
        recommendations = getattr(self, name)().withColumn("strategy", lit(name))
        null_id = lit(None).cast("string")
        defaults = dict.fromkeys(("seed_id", "item_id", "catalog_id"), null_id)
        defaults["seed_rank"] = lit(0).cast("long")
        missing = {
            column: value
            for column, value in defaults.items()
            if column not in recommendations.columns
        }
        return recommendations.withColumns(missing).select(
            "target_id",
            "strategy",
            "seed_rank",
            "seed_id",
            "rank",
            "item_id",
            "catalog_id",
            "title",
            "score",
        )

    def all(self) -> DataFrame:
        """Return the union of all four strategies without blending or deduplicating films."""
        tasks = (partial(self.strategy, name) for name in STRATEGIES)
        return combine_recommendations(
            *run_concurrently(self.targets.sparkSession, *tasks)
        )

    def _titled(self, recommendations: DataFrame) -> DataFrame:
        with_titles = with_catalog_columns(recommendations, self.data.catalog, "title")
        return with_titles.select(
            expr("user_id AS target_id"),
            *recommendations.columns[1:-1],
            "title",
            "score",
        )


def combine_recommendations(*recommendations: DataFrame) -> DataFrame:
    """Union DataFrames that have the output schema of ``Recommender.strategy``."""
    return reduce(DataFrame.unionByName, recommendations)
