"""Plot text processing: tokenization, lemmatization and seed term extraction."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    lit,
    lower,
    sort_array,
)

from matinee.functions.fields import prevent_inlining
from matinee.functions.text import normalize_text, tokens
from matinee.operators.joins import skew_join

LemmaScope = Literal["seed", "global"]


def tokenize(films: DataFrame) -> DataFrame:
    """Explode each plot into one row per ``token``, with its ``pos`` and the plot's ``n_tokens``."""
    tokenized = films.select(
        "catalog_id", prevent_inlining(tokens("description")).alias("tokens")
    )
    with_counts = tokenized.selectExpr(
        "catalog_id", "bigint(size(tokens)) AS n_tokens", "tokens"
    )
    return with_counts.selectExpr(
        "catalog_id", "n_tokens", "posexplode(tokens) AS (pos, token)"
    )


def lemmatize(df: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``term``: the lemma of ``token`` from a single lookup, falling back to the token."""
    joined = skew_join(df, lemmas.selectExpr("form AS token", "lemma"), "token", "left")
    return joined.withColumn("term", coalesce("lemma", "token")).drop("lemma")


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop rows whose ``word_col`` is a stop word, ignoring case."""
    lowercased = df.withColumn("_folded", lower(word_col))
    stop_word_keys = stop_words.selectExpr("word AS _folded")
    return skew_join(lowercased, stop_word_keys, "_folded", "left_anti").drop("_folded")


def term_counts(films: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Return ``term_count`` and the plot's ``n_tokens`` per film and non-empty ``term``."""
    terms = lemmatize(tokenize(films).filter("token <> ''"), lemmas)
    return terms.groupBy("catalog_id", "term", "n_tokens").agg(
        count("*").alias("term_count")
    )


def extract_raw_words(films: DataFrame) -> DataFrame:
    """Extract the distinct words of each plot, preserving case and punctuation."""
    return films.selectExpr(
        "catalog_id", "explode(array_distinct(split(description, ' '))) AS word"
    )


def get_seed_lemmas(films: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Return each film's lemma dictionary: the entries whose form appears verbatim in its plot."""
    return skew_join(
        extract_raw_words(films).withColumnRenamed("word", "form"), lemmas, "form"
    )


def extract_seed_terms(
    films: DataFrame,
    lemmas: DataFrame,
    stop_words: DataFrame,
    lemma_scope: LemmaScope = "seed",
) -> DataFrame:
    """Extract each film's distinct query terms, with the sorted ``forms`` that match each term.

    Stop words are removed before punctuation is stripped, so 'him.' is kept as 'him'. With scope
    'seed', words are looked up in the film's own dictionary and ``forms`` are the tokens that map
    to the term. With 'global', the full dictionary applies to all plots and the only form is the
    term itself.
    """
    words = remove_stop_words(extract_raw_words(films), stop_words)
    token = prevent_inlining(normalize_text("word")).alias("token")
    query_tokens = words.select("catalog_id", token).filter("token <> ''")
    if lemma_scope == "global":
        terms = lemmatize(query_tokens, lemmas).select("catalog_id", "term").distinct()
        return terms.withColumn("forms", array("term"))
    dictionary_tokens = get_seed_lemmas(films, lemmas).selectExpr(
        "catalog_id", "stack(2, form, lemma, lemma, NULL) AS (token, lemma)"
    )
    # A lemma can itself appear as a token in other plots, so it is looked up like any other token.
    return (
        query_tokens.withColumn("is_asked", lit(True))
        .unionByName(
            dictionary_tokens.filter("NOT contains(token, ' ')"),
            allowMissingColumns=True,
        )
        .repartition("catalog_id")
        .groupBy("catalog_id", "token")
        .agg(F.max("lemma").alias("lemma"), F.max("is_asked").alias("is_asked"))
        .groupBy("catalog_id", coalesce("lemma", "token").alias("term"))
        .agg(
            sort_array(collect_list("token")).alias("forms"),
            F.max("is_asked").alias("keep"),
        )
        .filter("keep")
        .drop("keep")
    )
