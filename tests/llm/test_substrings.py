"""Test repeated passage removal against a brute-force lookup of all sliding windows."""

import random

import numpy as np
import pytest

from matinee.llm import word_windows
from matinee.llm.substrings import compact_paths, remove_repeated_passages
from tests.llm.support import prose, create_texts_df, words
from tests.support import assert_same_rows, create_df, collect_rows


def brute_force(rows, window):
    def enumerate_windows(text):
        return enumerate(zip(*(words(text)[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, passage in enumerate_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            pos
            for pos, passage in enumerate_windows(text)
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words(text)), len(removed_positions)


def collect_deduplicated(spark, rows, window):
    result = collect_rows(
        remove_repeated_passages(create_texts_df(spark, rows), window)
    )
    return [
        (doc_id, words(text), n_words, n_removed)
        for doc_id, text, n_words, n_removed, _ in result
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 40), (7, 3)])
def test_handles_densely_branching_graph_and_edge_cases(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-20, 60), prose(rng, rng.randrange(60), vocabulary))
        for _ in range(90)
    ]
    rows += [
        *rows[:5],
        (None, rows[0][1]),
        (70, None),
        (71, ""),
        (72, "w0 " * 99),
        (73, "w0 " * 20),
    ]
    assert_same_rows(
        collect_deduplicated(spark, rows, window), brute_force(rows, window)
    )


def test_handles_duplicates_near_duplicates_and_window_size_boundaries(spark):
    rng = random.Random(1)
    original = words(prose(rng, 400))
    long_text = prose(rng, 40_000)
    rows = [
        (0, " ".join(original)),
        (1, long_text),
        (2, f"{long_text[90_000:]} {long_text[:999]}"),
    ]
    for doc_id in range(3, 100):
        start = rng.randrange(300)
        passage = " ".join(original[start : start + rng.choice([49, 50, 51, 99])])
        edited = "\t".join("edit" if rng.random() < 0.01 else word for word in original)
        padded = f"{prose(rng, 30)} {passage} {prose(rng, 30)}"
        rows.append(
            (doc_id, rng.choice([rows[0][1], edited, padded, 2 * f"{prose(rng, 60)} "]))
        )
    assert_same_rows(collect_deduplicated(spark, rows, 50), brute_force(rows, 50))


def test_preserves_whitespace_in_remaining_text(spark):
    documents = create_texts_df(
        spark, [(1, "a b c"), (2, " x\n\ny a  b\tc z\u00a0z\n")]
    )
    second_doc = remove_repeated_passages(documents, 3).filter("doc_id = 2")
    assert collect_rows(second_doc) == [
        (2, " x\n\ny z\u00a0z\n", 6, 3, [{"start": 2, "end": 5}])
    ]


def test_compacted_paths_end_where_walks_merge_or_diverge(spark):
    walks = {0: b"a b c d e f g", 100: b"a b c d e f g", 200: b"x d e f g"}
    edges = [
        (start, start, *map(int, edge))
        for start, text in walks.items()
        for edge in zip(*word_windows.edges(text, start, window=3))
    ]
    schema = "doc_id BIGINT, walk BIGINT, tail BIGINT, head BIGINT, at BIGINT"
    assert collect_rows(
        compact_paths(create_df(spark, edges, schema)), "source", "n_edges"
    ) == [(0, 3), (3, 2)]


def test_verification_keeps_distinct_words_on_hash_collision(spark, monkeypatch):
    def hash_words_by_length(text):
        return np.array([len(word) for word in text.split()], np.uint64)

    monkeypatch.setattr(word_windows, "_word_hashes", hash_words_by_length)
    rows = [(1, "a bb ccc dddd"), (2, "x yy zzz wwww"), (3, "a bb ccc dddd eeeee")]
    assert [n_removed for *_, n_removed in collect_deduplicated(spark, rows, 3)] == [
        0,
        0,
        4,
    ]
