"""Access to the cleaned tables used by the recommenders."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.cleaning import CLEANERS
from matinee.operators.profiles import UserPreferences, build_user_profiles
from matinee.sources.scratch import materialize_all
from matinee.sources.tables import read_table


def _table_property(name: str, doc: str) -> property:
    return property(lambda data: data.table(name), doc=doc)


class FilmData:
    """Cleaned tables, loaded lazily by name so a job only requires the tables it reads."""

    ratings = _table_property(
        "ratings", "user_id, item_id, rating, ts; one row per user and item"
    )
    links = _table_property("links", "item_id, catalog_id; distinct pairs")
    catalog = _table_property(
        "catalog",
        "catalog_id, title, release_year, genres, director, actors, description",
    )
    votes = _table_property("votes", "catalog_id, total_votes, votes; one row per film")
    titles = _table_property(
        "titles", "item_id, title, display_title; one row per item"
    )
    lemmas = _table_property("lemmas", "form, lemma; one row per form")
    stop_words = _table_property("stop_words", "word; in lower case")

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> FilmData:
        """Create an instance from already cleaned tables."""
        return cls(tables.__getitem__)

    @classmethod
    def from_raw(cls, load_raw: Callable[[str], DataFrame]) -> FilmData:
        """Create an instance from a function that loads raw inputs by name."""

        def load_cleaned(name: str) -> DataFrame:
            cleaner = CLEANERS.get(name)
            return (
                cleaner.load(load_raw(cleaner.raw_name)) if cleaner else load_raw(name)
            )

        return cls(load_cleaned)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> FilmData:
        """Create an instance from a directory of raw Parquet tables."""
        return cls.from_raw(lambda name: read_table(spark, tables_dir, name))

    def replacing(self, **tables: DataFrame) -> FilmData:
        """Return a copy with the given tables replaced."""
        return FilmData(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def stored(self, *names: str) -> FilmData:
        """Return a copy with the named tables materialized, for jobs that read them repeatedly."""
        tables = materialize_all(*map(self.table, names))
        return self.replacing(**dict(zip(names, tables, strict=True)))

    def profile(self) -> DataFrame:
        """Return the films each user has seen, without materializing the result."""
        return build_user_profiles(self.ratings, self.links, self.catalog)

    def tastes(self) -> UserPreferences:
        """Materialize and return each user's profile and seed films."""
        return UserPreferences.from_ratings(self.ratings, self.links, self.catalog)
