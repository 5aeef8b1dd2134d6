"""Scoring formulas and sort orders for ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, rint, try_divide, when

RANK_DECIMALS = 9
EPSILON = 1e-9
STARS = range(1, 11)


def rounded_sort_key(score: str | Column, decimals: int = RANK_DECIMALS) -> Column:
    """Return a key that sorts like the score rounded to ``decimals``, at a much lower cost."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * 10.0**decimals)


def score_sort_order(
    score: str, *tiebreakers: str, decimals: int = RANK_DECIMALS
) -> list[Column]:
    """Return sort expressions for score descending, then the tiebreaker columns ascending.

    Scores are rounded so that floating-point summation order does not affect the ranking.
    """
    return [rounded_sort_key(score, decimals).desc(), *map(asc, tiebreakers)]


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to suppress floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def encode_multiset(col_name: str, prefix: str) -> Column:
    """Encode an array as a set by tagging each element with a prefix and its occurrence number.

    With prefix 'g', [a, b, a] becomes {g1:a, g1:b, g2:a}. The intersection of two encoded sets is
    the multiset intersection of the original arrays.
    """
    distinct = f"array_distinct(`{col_name}`)"
    # Sorting makes duplicates adjacent, so the array_position lookup only runs for duplicates.
    duplicates = f"""transform(array(sort_array(`{col_name}`)), entries -> array_compact(transform(entries,
        (entry, i) -> IF(entry = get(entries, i - 1),
                         concat('{prefix}', i + 2 - array_position(entries, entry), ':', entry),
                         NULL))))[0]"""
    return expr(f"""concat(transform({distinct}, entry -> concat('{prefix}1:', entry)),
                   IF(size({distinct}) = size(`{col_name}`), array(), {duplicates}))""")


def year_score(year_gap: Column) -> Column:
    """Score release year proximity: 0.5 for the same year, decaying toward 0 as the gap grows."""
    return 1.0 / (2.0 + F.abs(year_gap))


def content_bonus(
    has_all_genres: Column, has_all_cast: Column, same_director: Column
) -> Column:
    """Return the bonus for matching the seed film's genres, cast or director.

    The bonus is 1 if a film has all of the seed's genres and all of its cast, 0.5 if it meets
    either condition or has the same director, and 0 otherwise.
    """
    return (
        when(has_all_genres & has_all_cast, 1.0)
        .when(has_all_genres | has_all_cast | same_director, 0.5)
        .otherwise(0.0)
    )


def vote_mean(votes_col: str = "votes", total_col: str = "total_votes") -> Column:
    """Return the mean of a 1-10 star histogram using its declared total, or null if that is 0."""
    weighted_sum = expr(
        " + ".join(f"{stars} * `{votes_col}`[{stars - 1}]" for stars in STARS)
    )
    return try_divide(weighted_sum, col(total_col))
