"""Tests for the quality classifier on held-out labels and edge-case rows."""

import random
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.quality import QualityClassifier, predict_knn
from tests.llm.support import read_input_rows, prose, create_texts_df, write_corpus
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    physical_plan,
    collect_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def make_low_quality_text(rng):
    """Generate text corrupted with uppercase letters and excessive punctuation."""
    return prose(rng, 40).upper().replace(" ", "?! ")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (i, prose(rng, 40) if i % 2 else make_low_quality_text(rng)) for i in range(60)
    ]
    rows += [rows[0], (70, None), (71, " "), (None, "unnamed")]
    labels = [(i, i % 2) for i in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (70, 1),
        (71, 0),
        (99, 0),
    ]
    return QualityClassifier.fit(
        create_texts_df(spark, rows),
        create_df(spark, labels, LABEL_SCHEMA),
        max_examples=40,
    )


def test_classifies_held_out_documents_accurately(spark):
    labels = dict(read_input_rows("sf0.1", "labels", "doc_id", "quality"))
    scores = collect_rows(queries.quality_scores(spark, data_folder("sf0.1")))
    assert len(scores) == len(read_input_rows("sf0.1", "documents", "doc_id"))
    assert all(
        held_out == is_held_out(i) and 0 <= score <= 1 and pred == (score >= 0.7)
        for i, held_out, score, pred in scores
    )
    for label in (0, 1):
        assert (
            mean(
                pred == label
                for i, held_out, _, pred in scores
                if held_out and labels.get(i) == label
            )
            > 0.95
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    documents = read_input_rows("sf0.001", "documents", "doc_id", "text")
    labels = read_input_rows("sf0.001", "labels", "doc_id", "quality")
    modified_folder = write_corpus(
        tmp_path,
        documents=[(i, text, None, "elsewhere", 0) for i, text in reversed(documents)],
        labels=[(i, 1 - label if is_held_out(i) else label, 1) for i, label in labels],
    )
    baseline_df = queries.quality_scores(spark, data_folder("sf0.001"))
    for actual, expected in zip(
        collect_rows(queries.quality_scores(spark, modified_folder)),
        collect_rows(baseline_df),
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_knn_weights_votes_by_similarity_and_includes_ties():
    similarities = np.array([[1.0, 0.5, 0.5, 0.4], [-1.0, 0.0, -0.2, 0.0]])
    scores = predict_knn(similarities, np.array([0.0, 1.0, 1.0, 1.0]), neighbors=2)
    assert scores == pytest.approx([2 * 0.5**8 / (1 + 2 * 0.5**8), 0.75])


def test_scores_edge_case_rows_without_a_shuffle(spark, classifier):
    rng = random.Random(2)
    clean_text = prose(rng, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_text),
        (4, clean_text),
        (None, make_low_quality_text(rng)),
    ]
    rows += [
        (5, prose(rng, 500_000)),
        (6, f"{clean_text} {' '.join(make_low_quality_text(rng) for _ in range(200))}"),
    ]
    scored_df = classifier.score(create_df(spark, rows, "doc_id BIGINT, text STRING"))
    expected = [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (None, 0), (5, 1), (6, 0)]
    assert_same_rows(
        [(i, round(score)) for i, score in collect_rows(scored_df)], expected
    )
    assert "Exchange" not in physical_plan(scored_df)
    assert len(classifier.model.value[1]) <= 40


def test_quality_filter_preserves_all_columns(spark, classifier):
    rng = random.Random(3)
    documents_df = create_texts_df(
        spark, [(1, prose(rng, 50)), (2, make_low_quality_text(rng))]
    )
    assert collect_rows(classifier.keep_good(documents_df)) == collect_rows(
        documents_df.filter("doc_id = 1")
    )


def test_untrained_classifier_rejects_only_texts_without_words(spark):
    documents_df = create_texts_df(spark, [(1, "Any text"), (2, "")])
    untrained_classifier = QualityClassifier.fit(
        documents_df, create_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_rows(untrained_classifier.score(documents_df)) == [
        (1, 1.0),
        (2, 0.0),
    ]
