"""Tests for the column expressions and connected components helper shared by the operators."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from matinee.llm.components import find_connected_components
from matinee.llm.expressions import extract_span_texts, find_matches, running_totals
from tests.llm.support import label_components
from tests.support import create_df, collect_rows


def test_running_totals_of_short_and_long_arrays(spark):
    lengths = [0, 1, 9, 10, 11, 5000]
    arrays_df = create_df(
        spark, [(n, list(range(n))) for n in lengths], "n INT, values ARRAY<BIGINT>"
    )
    totals_df = arrays_df.select("n", running_totals(col("values").cast("array<int>")))
    assert dict(collect_rows(totals_df)) == {
        n: list(accumulate(range(n))) for n in lengths
    }


def test_spans_use_code_point_offsets_and_preserve_all_characters(spark):
    text = "😀 \ufeffa é \ufffeb\U00020000 c"
    pattern = r"[^ ]+"
    spans = find_matches(lit(text), pattern)
    actual_spans, span_texts = (
        spark.range(1).select(spans, extract_span_texts(lit(text), spans)).first()
    )
    assert [tuple(span) for span in actual_spans] == [
        (*m.span(), m[0]) for m in re.finditer(pattern, text)
    ]
    assert span_texts == text.split(" ")


@pytest.mark.parametrize("core_edges", [20, 100_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, core_edges):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(200)] + [
        (700, node) for node in range(300, 700)
    ]
    edges += [
        (rng.randrange(800, 1000), rng.randrange(800, 1000)) for _ in range(80)
    ] + [(5, 5)]
    roots = dict(
        collect_rows(
            find_connected_components(
                create_df(spark, edges * 2, "a BIGINT, b BIGINT"), core_edges
            )
        )
    )
    assert label_components(1000, roots.items()) == label_components(1000, edges)
    assert not roots.keys() & set(roots.values())
