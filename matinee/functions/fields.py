"""Validation and parsing of raw text fields.

Validation predicates never return null, so every row matches either a predicate or its negation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    transform,
    trim,
    when,
)

_SECONDS_PER_DAY = 24 * 60 * 60
_PLAIN_DECIMAL = r"\A *[0-9]{1,9}(\.[0-9]+)? *\z"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into downstream filters."""
    return explode(array(expr))


def are_non_empty(*col_names: str) -> Column:
    """Check that all the named columns are non-null and non-empty."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` <> ''" for name in col_names)
    )


def is_whole_number(col_name: str, max_digits: int) -> Column:
    """Check that the column consists only of 1 to ``max_digits`` ASCII digits."""
    return isnotnull(col_name) & col(col_name).rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def parse_whole_number(col_name: str, max_digits: int) -> Column:
    """Cast the column to long, returning null for values that are not valid whole numbers."""
    return when(is_whole_number(col_name, max_digits), col(col_name).try_cast("long"))


def is_plain_decimal(col_name: str) -> Column:
    """Check that the column is an unsigned decimal, e.g. '4' or ' 3.50 ' but not 'NaN' or '4,5'."""
    return isnotnull(col_name) & col(col_name).rlike(_PLAIN_DECIMAL)


def to_epoch_day(col_name: str) -> Column:
    """Convert epoch seconds to epoch days, independent of the session time zone."""
    return F.expr(f"int(`{col_name}` div {_SECONDS_PER_DAY})")


def split_or_empty(text: Column, separator: str) -> Column:
    """Strip trailing separators and split the text, returning an empty array if no text remains."""
    trimmed = rtrim(text, lit(separator))
    return when(trimmed != "", split(trimmed, separator)).otherwise(array())


def parse_comma_list(col_name: str) -> Column:
    """Split on commas and trim each entry, preserving order, duplicates and inner empty entries."""
    return transform(split_or_empty(col(col_name), ","), lambda entry: trim(entry))


def parse_csv_record(col_name: str, n_fields: int) -> Column:
    """Parse a CSV record into an array of unquoted fields, converting empty fields to null.

    Returns null unless the line has exactly ``n_fields`` well-formed fields. ``from_csv`` is not
    used because it silently repairs stray and unclosed quotes instead of reporting them.
    """
    line = concat(col_name, lit(","))
    fields = regexp_extract_all(line, lit(f"({_CSV_FIELD}),"), 1)
    is_well_formed = line.rlike(rf"\A(?:{_CSV_FIELD},){{{n_fields}}}\z")
    return when(is_well_formed, transform(fields, _unquote))


def opens_quote(col_name: str) -> Column:
    """Check whether a line starts a multiline CSV record, i.e. ends inside a quoted field."""
    return col(col_name).contains('"') & col(col_name).rlike(
        rf'\A(?:{_CSV_FIELD},)*+"{_QUOTED_CONTENT}\z'
    )


def closes_quote(col_name: str) -> Column:
    """Check whether a line that starts inside a quoted field completes its CSV record."""
    return col(col_name).rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_CSV_FIELD})*+\r?\z')


def _unquote(field: Column) -> Column:
    inner = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )
