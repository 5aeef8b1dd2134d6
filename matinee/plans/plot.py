"""Jobs for plot text processing and plot-based recommendations."""

from pyspark.sql import DataFrame, SparkSession

from matinee.data import FilmData
from matinee.operators import plot, plot_search, plot_text
from matinee.operators.profiles import get_seed_films
from matinee.plans.inputs import create_targets_only_recommender
from matinee.recommend import Settings
from matinee.sources.sinks import open_output


def plot_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plot's normalized tokens with their positions and lemmas."""
    data = FilmData.from_tables(spark, folder)
    tokens = plot_text.lemmatize(plot_text.tokenize(data.catalog), data.lemmas)
    return tokens.selectExpr("catalog_id", "bigint(pos) AS pos", "token", "term")


def seed_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each film's seed dictionary: the lemma entries for the word forms in its plot."""
    data = FilmData.from_tables(spark, folder)
    return plot_text.get_seed_lemmas(data.catalog, data.lemmas)


def plot_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the query terms used to search other plots when a film is a seed."""
    data = FilmData.from_tables(spark, folder)
    return plot_text.extract_seed_terms(
        data.catalog, data.lemmas, data.stop_words
    ).drop("forms")


def plot_term_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the TF-IDF index of all plots and publish it to ``output`` as 'plot_terms'."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "lemmas")
    index = plot.build_term_index(data.catalog, data.lemmas)
    return open_output(spark, output).publish("plot_terms", index)


def seed_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the IDF of each term in a target's seed plots over that target's unseen films."""
    recommender = create_targets_only_recommender(spark, folder, "catalog", "lemmas")
    weights = plot.compute_term_weights(recommender.plot_index(), recommender.tastes)
    return weights.selectExpr(
        "user_id AS target_id", "seed_id", "term", "df", "n_docs", "idf"
    )


def plot_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the plot score of every unseen film that matches one of a target's seeds."""
    recommender = create_targets_only_recommender(spark, folder, "catalog", "lemmas")
    scores = plot.compute_plot_scores(recommender.plot_index(), recommender.tastes)
    return scores.selectExpr("user_id AS target_id", "seed_id", "catalog_id", "score")


def recommend_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top two unseen films by plot similarity for each of a target's two seeds."""
    return create_targets_only_recommender(spark, folder, "catalog", "lemmas").plot()


def recommend_plot_textbook(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend by plot using term counts, floating-point division and the full dictionary."""
    settings = Settings(plot_scoring=plot.TEXTBOOK_SCORING)
    return create_targets_only_recommender(
        spark, folder, "catalog", "lemmas", settings=settings
    ).plot()


def approx_similar_films_by_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Find two approximate nearest neighbors for each film by plot score."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "lemmas")
    index = plot.PlotIndex.build(
        data.catalog, data.catalog, data.lemmas, data.stop_words
    )
    return plot_search.similar_plots(index, data.catalog)


def approx_plot_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate plot recommendations for all users."""
    data = FilmData.from_tables(spark, folder).stored("catalog", "lemmas")
    preferences = data.tastes()
    seeds = get_seed_films(preferences.seeds, data.catalog)
    index = plot.PlotIndex.build(seeds, data.catalog, data.lemmas, data.stop_words)
    return plot_search.shared_plot_lists(index, preferences, data.catalog).drop("score")
