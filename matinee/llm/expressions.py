"""Column expressions for texts and spans. They use built-in functions only.

A span counts code points from 0, and its end is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    cbrt,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def to_valid_utf8(column: str = "text") -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often array functions refer to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return aggregate(numbers, lit(0), lambda so_far, number: so_far + number)


def running_totals(numbers: Column) -> Column:
    """For each of an array of integers, the sum up to and including it.

    Appending to an array copies it, so a long array is summed in short blocks.
    """

    def scan(block: Column, start: Column) -> Column:
        return aggregate(
            block,
            array(start),
            lambda sums, n: array_append(sums, element_at(sums, -1) + n),
        )

    def cut(values: Column) -> Column:
        width = (cbrt(size(values)) + 8).cast("int")
        firsts = sequence(lit(1), size(values) + 1, width)
        return transform(firsts, lambda first: F.slice(values, first, width))

    def scan_all(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, total), lit(0)),
            lambda starts: transform(
                blocks, lambda block, i: F.slice(scan(block, starts[i]), 2, size(block))
            ),
        )

    return flatten(let(let(numbers, cut), scan_all))


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches of a pattern: an array of ``start, end, value``."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, running_totals(steps), span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The text under each span; empty where a span ends before it starts.

    ``substring`` walks a text from its beginning. In UTF-32 every span is reached in one step.
    """

    def excerpt(wide: Column, span: Column) -> Column:
        cut = substring(wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"]))
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), cut), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda wide: transform(spans, lambda span: excerpt(wide, span)),
    )
