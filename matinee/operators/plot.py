"""Plot scoring: a TF-IDF search over all plots, using a seed film's plot as the query.

``score = sum(tf * idf) / n_tokens`` over the seed terms that a film contains. The ``idf`` is
``log10(n_docs / df)``, and both counts cover only the films that the user has not seen, so the same
seed can have different term weights for different users.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, log10, pmod

from matinee.functions.scores import score_sort_order, rounded_sort_key
from matinee.operators.joins import skew_join, repartition_for_fanout
from matinee.operators.plot_text import (
    LemmaScope,
    lemmatize,
    extract_seed_terms,
    term_counts,
    tokenize,
)
from matinee.operators.profiles import UserPreferences, exclude_seen
from matinee.operators.ranking import top_n
from matinee.operators.serving import get_top_unseen
from matinee.options import check_choice
from matinee.session import shuffle_partitions
from matinee.sources.scratch import materialize

_REQUEST_KEY = ["user_id", "seed_rank", "seed_id"]


@dataclass(frozen=True)
class PlotScoring:
    """Configuration of the TF-IDF variant.

    ``tf``: whether a term counts once per film ('binary') or once per occurrence ('count').
    ``idf``: whether ``n_docs / df`` is used as is ('ratio') or rounded down ('floor'), which gives
    zero weight to terms in more than half the films. ``lemma_scope``: see ``extract_seed_terms``.
    """

    tf: Literal["binary", "count"] = "binary"
    idf: Literal["floor", "ratio"] = "floor"
    lemma_scope: LemmaScope = "seed"

    def __post_init__(self) -> None:
        check_choice("tf", self.tf, ("binary", "count"))
        check_choice("idf", self.idf, ("floor", "ratio"))
        check_choice("lemma_scope", self.lemma_scope, ("seed", "global"))

    def term_frequency(self) -> Column:
        """Return the TF expression, computed from ``term_count`` and ``n_tokens``."""
        return expr("1 / n_tokens" if self.tf == "binary" else "term_count / n_tokens")

    def inverse_document_frequency(self) -> Column:
        """Return the IDF expression, computed from ``n_docs`` and a positive ``df``."""
        return log10(expr("n_docs div df" if self.idf == "floor" else "n_docs / df"))


STANDARD_SCORING = PlotScoring()
TEXTBOOK_SCORING = PlotScoring(tf="count", idf="ratio", lemma_scope="global")


class PlotIndex(NamedTuple):
    """Inverted index from seed terms to the films that contain them.

    Each seed has its own lemma dictionary, so a term may match different tokens for different
    seeds. ``feature`` identifies that token set. Seeds with the same feature share one postings
    list, and the catalog is tokenized once regardless of the number of seeds.
    """

    terms: DataFrame
    postings: DataFrame
    n_films: int
    scoring: PlotScoring

    @classmethod
    def build(
        cls,
        seed_films: DataFrame,
        catalog: DataFrame,
        lemmas: DataFrame,
        stop_words: DataFrame,
        scoring: PlotScoring = STANDARD_SCORING,
    ) -> PlotIndex:
        terms = materialize(
            extract_seed_terms(
                seed_films, lemmas, stop_words, scoring.lemma_scope
            ).selectExpr(
                "catalog_id AS seed_id",
                "term",
                "array_join(forms, ' ') AS feature",
                "forms",
            )
        )
        forms = materialize(
            terms.selectExpr("feature", "explode(forms) AS form").distinct()
        )
        if scoring.lemma_scope == "global":
            plot_tokens = lemmatize(tokenize(catalog), lemmas).withColumnRenamed(
                "term", "form"
            )
        else:
            plot_tokens = tokenize(catalog).withColumnRenamed("token", "form")
        postings = (
            repartition_for_fanout(skew_join(plot_tokens, forms, "form"), "catalog_id")
            .groupBy("catalog_id", "feature", "n_tokens")
            .agg(count("*").alias("term_count"))
            .select("feature", "catalog_id", scoring.term_frequency().alias("tf"))
        )
        return cls(terms.drop("forms"), materialize(postings), catalog.count(), scoring)

    def document_frequency(self) -> DataFrame:
        """Count the films that contain each feature, as ``df``."""
        return self.postings.groupBy("feature").agg(count("*").alias("df"))


def compute_corpus_size(profile: DataFrame, n_films: int) -> DataFrame:
    """Count each user's unseen films, as ``n_docs``."""
    return profile.groupBy("user_id").agg((n_films - count("*")).alias("n_docs"))


def compute_term_weights(index: PlotIndex, preferences: UserPreferences) -> DataFrame:
    """Compute ``df``, ``n_docs`` and ``idf`` per user, seed and term found in an unseen film.

    Per-user counts are the catalog-wide counts minus the counts for the user's seen films.
    """
    seen_doc_freq = (
        skew_join(preferences.profile, index.postings, "catalog_id")
        .groupBy("user_id", "feature")
        .agg(count("*").alias("seen_df"))
    )
    terms = skew_join(index.terms, index.document_frequency(), "feature")
    seeds = preferences.seeds.join(
        compute_corpus_size(preferences.profile, index.n_films), "user_id"
    )
    return (
        skew_join(seeds, terms, "seed_id")
        .join(seen_doc_freq, ["user_id", "feature"], "left")
        .selectExpr(
            *_REQUEST_KEY,
            "term",
            "feature",
            "df - coalesce(seen_df, 0) AS df",
            "n_docs",
        )
        .filter("df > 0")
        .withColumn("idf", index.scoring.inverse_document_frequency())
    )


def compute_plot_scores(index: PlotIndex, preferences: UserPreferences) -> DataFrame:
    """Score unseen films per user and seed, returning only positive scores."""
    weights = materialize(compute_term_weights(index, preferences).filter("idf > 0"))
    matches = skew_join(index.postings, weights, "feature")
    scored = matches.groupBy(*_REQUEST_KEY, "catalog_id").agg(
        expr("sum(tf * idf) AS score")
    )
    return exclude_seen(scored, preferences.profile)


def build_plot_lists(
    index: PlotIndex, preferences: UserPreferences, catalog: DataFrame, n: int = 2
) -> DataFrame:
    """Return the top ``n`` unseen films by plot score per user and seed, including zero scores."""
    scored = compute_plot_scores(index, preferences)
    top_matches = materialize(
        top_n(scored, _REQUEST_KEY, score_sort_order("score", "catalog_id"), n)
    )
    return pad_lists(top_matches, preferences, catalog, n)


def pad_lists(
    lists: DataFrame, preferences: UserPreferences, catalog: DataFrame, n: int
) -> DataFrame:
    """Pad lists that have fewer than ``n`` matches with unseen films, in id order and scored 0."""
    complete_requests = lists.filter(
        (col("rank") == n) & (rounded_sort_key("score") > 0)
    )
    incomplete_requests = preferences.seeds.join(
        complete_requests, _REQUEST_KEY, "left_anti"
    )
    if not incomplete_requests.isEmpty():
        padding = _get_first_unseen_by_id(
            incomplete_requests, preferences.profile, catalog, n
        )
        padded = lists.unionByName(padding.withColumn("score", lit(0.0)))
        deduplicated = padded.groupBy(*_REQUEST_KEY, "catalog_id").agg(
            F.max("score").alias("score")
        )
        lists = top_n(
            deduplicated, _REQUEST_KEY, score_sort_order("score", "catalog_id"), n
        )
    return lists.select(*_REQUEST_KEY, "rank", "catalog_id", "score")


def _get_first_unseen_by_id(
    requests: DataFrame, profile: DataFrame, catalog: DataFrame, n: int
) -> DataFrame:
    """Return the first ``n`` unseen films by id for each request.

    All requests share one ranking, so its key is salted to avoid a hot join key.
    """
    n_salts = shuffle_partitions(catalog.sparkSession)

    def build_charts(chart_keys: DataFrame, depth: int) -> DataFrame:
        salts = lit([row.chart for row in chart_keys.take(n_salts)]).cast("array<int>")
        ranked_by_id = top_n(
            catalog.select("catalog_id"), [], ["catalog_id"], depth, "place"
        )
        return ranked_by_id.withColumn("chart", explode(salts))

    salted_requests = materialize(
        requests.withColumn("chart", pmod(F.hash("user_id"), lit(n_salts)))
    )
    return get_top_unseen(salted_requests, "chart", build_charts, profile, n).drop(
        "chart"
    )


def build_term_index(catalog: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Compute the textbook TF-IDF ``weight`` of every term in every plot, including stop words."""
    counts = term_counts(catalog, lemmas)
    doc_freq = counts.groupBy("term").agg(expr("count_if(term_count > 0) AS df"))
    weight = (
        TEXTBOOK_SCORING.term_frequency()
        * TEXTBOOK_SCORING.inverse_document_frequency()
    )
    return (
        skew_join(counts, doc_freq, "term")
        .withColumn("n_docs", lit(catalog.count()))
        .select(
            "term", "catalog_id", "term_count", "n_tokens", "df", weight.alias("weight")
        )
    )
