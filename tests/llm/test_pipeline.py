"""End-to-end pipeline tests on a corpus seeded with synthetic test documents."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from matinee.llm.tables import SCHEMAS, read_table
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize
from tests.llm.support import (
    read_input_rows,
    sha256,
    with_clashing_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_rows

JUNK, COPY, NEAR_COPY, PERSONAL, NO_TEXT, EVERYDAY, NAMED, NAMED_COPY = range(
    9001, 9009
)


@pytest.fixture(scope="module")
def labels():
    return dict(read_input_rows("sf0.01", "labels", "doc_id", "quality"))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, labels):
    documents = read_input_rows(
        "sf0.01", "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    longest_text = max(
        (text for doc_id, text, *_ in documents if labels.get(doc_id) == 1), key=len
    )
    unique_text = " ".join(words(longest_text)[400:100:-1])
    text_with_name = f"{' '.join(words(longest_text)[700:400:-1])} Write to Quillon q@example.org today."
    synthetic_texts = {
        JUNK: unique_text.upper().replace(" ", "!! "),
        COPY: longest_text,
        NEAR_COPY: f"{longest_text} And more.",
        PERSONAL: f"{unique_text} Write to jo.doe@example.org today.",
        NO_TEXT: None,
        # The synthetic corpus lacks these common words. Without this document they would only
        # co-occur with email addresses and be flagged as revealing terms.
        EVERYDAY: f"{' '.join(words(longest_text)[1000:700:-1])} Write to us today.",
        NAMED: text_with_name,
        NAMED_COPY: text_with_name,
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            *documents,
            documents[0],
            *((i, text, None, None, None) for i, text in synthetic_texts.items()),
        ],
        labels=[(doc_id, label, None) for doc_id, label in labels.items()],
    )


@pytest.fixture(scope="module")
def after(spark, corpus):
    """Return the output DataFrame of each pipeline stage, keyed by stage name."""
    stage_outputs = {
        "start": with_clashing_columns(read_table(spark, corpus, "documents"), "score")
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, [*stage_outputs.values()][-1], corpus)
        )
    return stage_outputs


def ids(documents_df):
    return Counter(doc_id for (doc_id,) in collect_rows(documents_df, "doc_id"))


def test_all_stages_except_last_preserve_schema(after):
    assert all(df.dtypes == after["start"].dtypes for df in [*after.values()][:-1])


def test_quality_stage_drops_low_quality_and_retains_clean_documents(after, labels):
    retained_ids = ids(after["quality"])
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label == 1}
    assert {COPY, NEAR_COPY, PERSONAL} <= retained_ids.keys() and not {
        JUNK,
        NO_TEXT,
    } & retained_ids.keys()
    assert len(high_quality_ids & retained_ids.keys()) >= 0.99 * len(high_quality_ids)


def test_removes_exact_and_near_duplicates(after):
    retained_ids = ids(after["near_duplicates"])
    assert PERSONAL in retained_ids and not {COPY, NEAR_COPY} & retained_ids.keys()
    assert retained_ids.total() == len(
        set(collect_rows(after["near_duplicates"], "text"))
    )


def test_masks_pii_without_dropping_documents(after):
    [(text, n_chars)] = collect_rows(
        after["personal_data"].filter(f"doc_id = {PERSONAL}"), "text", "n_chars"
    )
    assert text.endswith("Write to [EMAIL] today.") and n_chars == len(text)
    assert ids(after["personal_data"]) == ids(after["near_duplicates"])


def test_redacts_revealing_name_left_in_one_document_after_deduplication(after):
    [(doc_id,)] = collect_rows(
        after["near_duplicates"].filter("text LIKE '%q@example.org%'"), "doc_id"
    )
    [(text,)] = collect_rows(after["personal_data"].filter(f"doc_id = {NAMED}"), "text")
    assert doc_id == NAMED and text.endswith("Write to  [EMAIL] today.")
    assert NAMED in ids(after["mixing"])
    assert after["mixing"].filter("text LIKE '%Quillon%'").isEmpty()


def test_small_source_is_upsampled_to_epoch_cap(after):
    mixed_ids = ids(after["mixing"])
    assert mixed_ids[PERSONAL] == max(mixed_ids.values()) == 3
    assert mixed_ids.keys() < ids(after["personal_data"]).keys()


def test_pipeline_encodes_exactly_the_mixing_stage_output(spark, corpus, after):
    expected = [
        (i, sha256(text)) for i, text in collect_rows(after["mixing"], "doc_id", "text")
    ]
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, corpus), "doc_id", "decoded_sha256"),
        expected,
    )


def test_all_stages_handle_nulls_duplicates_and_very_long_texts(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "No id", None, "a", None),
    ]
    rows += [(3, "Sent twice", "en", "a", 10)] * 2 + [
        (4, "Very long. " * 200_000, "en", "a", 0)
    ]
    documents_df = with_clashing_columns(create_df(spark, rows, SCHEMAS["documents"]))
    folder = write_corpus(tmp_path)
    jobs = (
        partial(stage, spark, documents_df, folder)
        for _, stage in corpus_pipeline.STAGES
    )
    assert [ids(result_df) for result_df in run_concurrently(spark, *jobs)] == [
        Counter([None, 3, 3, 4]),
        Counter([1, None, 3, 4]),
        Counter([1, 2, None, 3, 3, 4]),
        Counter([2, None, 3, 3, 4]),
        Counter([1, 2, None, 3, 3, 4]),
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
