"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matinee.llm import pieces, queries
from tests.llm.support import read_input_rows, sha256, create_texts_df
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

EDGE_CASE_TEXTS = st.lists(
    st.text(max_size=4)
    | st.sampled_from([" ", "   ", "▁", "\r\n", "the", "ing", "==", "<s>", "\x00"])
).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=6), st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(model, library, batch, add_bos, add_eos):
    encoded = model.encode(pa.array(batch, pa.string()), add_bos, add_eos).to_pylist()
    assert encoded == [
        library.encode(text, add_bos=add_bos, add_eos=add_eos) for text in batch
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(model, library, batch):
    decoded = model.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in batch]


def test_encode_matches_sentencepiece_for_full_vocabulary_and_long_words(
    model, library
):
    rng = random.Random(1)
    vocabulary = [library.id_to_piece(i) for i in range(len(library))]
    batch = vocabulary + ["".join(rng.choices(vocabulary, k=5)) for _ in range(3000)]
    batch += [
        unit * n
        for unit in (" ", "a", "=", "ab", "😀")
        for n in (31, 511, 512, 513, 20_000)
    ]
    batch += ["".join(rng.choices("etaoins", k=30_000))]
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " a"),
        (3, "twice"),
        (3, "twice"),
        (4, "Long text. " * 300_000),
    ]
    encoded_df = pieces.encode(create_texts_df(spark, rows), model)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(encoded_df), expected)
    assert_same_rows(
        collect_rows(pieces.decode(encoded_df, model)),
        [(i, text or "") for i, text in rows],
    )


def test_invalid_token_ids_decode_as_unknown(spark, model):
    token_ids_df = create_df(
        spark,
        [(1, None), (2, [None, -1, 32_000, 2**40])],
        "doc_id INT, ids ARRAY<BIGINT>",
    )
    assert collect_rows(pieces.decode(token_ids_df, model)) == [(1, ""), (2, " ⁇ " * 4)]


def test_piece_digests_job_matches_sentencepiece(spark, library):
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, text in read_input_rows("sf0.01", "documents", "doc_id", "text")
        for ids in [library.encode(text, add_eos=True)]
    ]
    assert_same_rows(
        collect_rows(queries.piece_digests(spark, data_folder("sf0.01"))), expected
    )
