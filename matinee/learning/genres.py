"""Naive Bayes genre classification using the distinct terms in a film's plot.

The model is stored as two DataFrames derived from counts, so neither the vocabulary nor the genres
need to fit in memory. A training film can have multiple genre labels.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, log1p

from matinee.functions.fields import are_non_empty
from matinee.functions.scores import score_sort_order
from matinee.operators.cleaning import filter_catalog
from matinee.operators.joins import skew_join
from matinee.operators.plot_text import term_counts
from matinee.operators.profiles import explode_genres
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize

# Pseudocount added for each term, distributed across genres according to their priors.
SMOOTHING = 5.0


class GenreModel(NamedTuple):
    """Genre priors (``share``) and log weights (``evidence``) for observed term-genre pairs."""

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(
        cls, films: DataFrame, lemmas: DataFrame, smoothing: float = SMOOTHING
    ) -> GenreModel:
        labels = explode_genres(films.select("catalog_id", "genres"))
        share = (count("*") / films.count()).alias("share")
        priors = materialize(labels.groupBy("genre").agg(share))
        grouped = (
            term_counts(films, lemmas)
            .join(labels, "catalog_id")
            .groupBy("term", "genre")
        )
        evidence = log1p(col("count") / (smoothing * col("share"))).alias("evidence")
        term_weights = skew_join(grouped.count(), priors, "genre").select(
            "term", "genre", evidence
        )
        return cls(priors, term_weights)

    def predict(self, films: DataFrame, lemmas: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, using the most common genre for plots with no known terms."""
        top_prior = self.priors.orderBy(desc("share"), "genre").first()
        if top_prior is None:
            return films.withColumn("predicted_genre", lit("")).limit(0)
        total_evidence = (
            skew_join(term_counts(films, lemmas), self.evidence, "term")
            .groupBy("catalog_id", "genre")
            .agg(F.sum("evidence").alias("evidence"))
        )
        log_odds = expr("ln(share) + evidence")
        scores = skew_join(total_evidence, self.priors, "genre").withColumn(
            "odds", log_odds
        )
        top_genres = top_n(scores, ["catalog_id"], score_sort_order("odds", "genre"), 1)
        predicted = coalesce("genre", lit(top_prior.genre)).alias("predicted_genre")
        return films.join(top_genres, "catalog_id", "left").select(
            *films.columns, predicted
        )


def films_without_genre(raw_catalog: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the id and plot of films excluded from the catalog only because they have no genre."""
    unlabeled = raw_catalog.filter(~are_non_empty("genre")).withColumn(
        "genre", lit("unknown")
    )
    return (
        filter_catalog(unlabeled)
        .groupBy(col("imdb_title_id").alias("catalog_id"))
        .agg(F.min("description").alias("description"))
        .join(catalog, "catalog_id", "left_anti")
    )
