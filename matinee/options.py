"""Named options and their validation."""

from collections.abc import Collection

# Recommendation strategies, in report display order.
STRATEGIES = ("content", "plot", "collaborative", "top_rated")


def check_choice(option: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` on an invalid choice, so that a typo cannot silently change results."""
    if value not in choices:
        raise ValueError(f"{option} must be one of {', '.join(choices)}; got {value!r}")
