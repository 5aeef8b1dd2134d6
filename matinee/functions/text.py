"""Text processing expressions for plots and titles."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from matinee.functions.fields import split_or_empty


def normalize_text(col_name: str) -> Column:
    """Lowercase the text and remove ASCII punctuation, e.g. 'Sci-Fi' becomes 'scifi'."""
    return lower(regexp_replace(col_name, r"\p{Punct}", ""))


def tokens(col_name: str) -> Column:
    """Normalize the text and split on single spaces. Only trailing empty tokens are dropped."""
    return split_or_empty(normalize_text(col_name), " ")


def strip_year(col_name: str) -> Column:
    """Remove a trailing year such as '(1999)' from a title, keeping other parentheses and years."""
    return regexp_replace(col_name, r" *\([0-9]{4}\) *\z", "")
