"""Tests for water-filling allocation and sampling against a pure Python reference."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from matinee.llm import queries
from matinee.llm.mixing import Mix, allocate_targets, table_weights
from tests.llm.support import prose, with_clashing_columns, words, write_corpus
from tests.support import assert_same_rows, create_df, collect_rows

SOURCE_SCHEMA = "source STRING, source_size BIGINT, weight DOUBLE"
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    low, high = 0, sum(sizes.values())
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            name: min(weights[name] * level, 3 * size) for name, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uffff", None], [60, 1, 9, 9, 2, 9, 9], k=6000
    )
    docs = [
        (i, prose(rng, rng.randrange(30)), source) for i, source in enumerate(sources)
    ]
    return [
        *docs,
        docs[0],
        (None, "no id", "a"),
        (-1, None, "void"),
        (-2, prose(rng, 9000), "é"),
    ]


@pytest.mark.parametrize(
    ("share", "expected"),
    [(1.0, [30, 300, 780, 0, 0]), (9.0, [30, 300, 2700, 0, 0]), (0.0, [0] * 5)],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share, expected):
    sources = [
        ("a", 10, 8.0),
        ("b", 100, 1.0),
        ("c", 900, 1.0),
        ("d", 0, 1.0),
        ("e", 100, None),
    ]
    targets_df = allocate_targets(
        create_df(spark, sources, SOURCE_SCHEMA), share, max_epochs=3
    )
    assert [target for *_, target in collect_rows(targets_df)] == pytest.approx(
        expected
    )


def test_source_mix_job_is_within_half_a_document_of_each_target(spark, tmp_path, rows):
    folder = write_corpus(
        tmp_path, documents=[(i, text, None, source, 0) for i, text, source in rows]
    )
    mixed_rows = queries.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in mixed_rows) == Counter(
        (i, len(words(text))) for i, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_mix_replicates_whole_rows_and_is_deterministic_per_seed(spark, rows):
    documents_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "epochs", "source_size"
    )
    weights = table_weights(
        create_df(spark, [("hot", 1.0), (None, 1.0)], "source STRING, weight DOUBLE")
    )
    copies = collect_rows(
        Mix(weights, 0.3).repetitions(documents_df), "doc_id", "copies"
    )
    mixed_df = Mix(weights, 0.3).apply(documents_df.repartition(5))
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(mixed_df, "doc_id"), [(i,) for i, n in copies for _ in range(n)]
    )
    assert (
        collect_rows(
            Mix(weights, 0.3, seed=1).repetitions(documents_df), "doc_id", "copies"
        )
        != copies
    )
