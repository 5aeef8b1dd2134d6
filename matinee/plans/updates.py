"""Incremental updates to the stored catalog, ratings and content recommendations."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from matinee.data import FilmData
from matinee.functions.fields import parse_whole_number
from matinee.operators import merging
from matinee.operators.content_index import ContentIndex
from matinee.operators.content_lists import content_lists
from matinee.operators.feed import FEED_FIELDS
from matinee.operators.profiles import UserPreferences
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.sinks import open_output
from matinee.sources.store import TableStore
from matinee.sources.tables import read_table

CONTENT_LISTS = "content_lists"
REFRESH_FROM = datetime(2024, 12, 1, tzinfo=UTC)

_LIST_POSITION_KEY = ["user_id", "seed_rank", "rank"]


def parse_catalog_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each feed message's fields and status, quarantining invalid lines in ``output``."""
    with open_output(spark, output).transaction() as txn:
        parsed = merging.quarantine_feed(txn, read_table(spark, folder, "catalog_feed"))
    return parsed.select("update_id", "status", *FEED_FIELDS)


def merge_catalog_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the catalog in ``output``, writing the base catalog first if needed."""
    store = open_output(spark, output)
    merging.start_catalog(store, FilmData.from_tables(spark, folder).catalog)
    with store.transaction() as txn:
        merging.upsert_catalog(txn, read_table(spark, folder, "catalog_feed"))
    catalog = store.read(merging.CATALOG)
    return catalog.select(*catalog.columns[: len(FEED_FIELDS)], "origin", "update_id")


def merge_deliveries(store: TableStore, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert each batch of raw ratings in its own transaction and return the updated table."""
    for batch in batches:
        with scratch_scope(store.spark), store.transaction() as txn:
            merging.upsert_ratings(txn, batch)
    return store.read(merging.RATINGS)


def refresh_content_lists(
    store: TableStore,
    batch: DataFrame,
    data: FilmData,
    index: ContentIndex | None = None,
) -> DataFrame:
    """Upsert a batch of raw ratings and recompute content recommendations for affected users.

    Returns the list positions whose seed or recommended film changed.
    """
    with store.transaction() as txn:
        affected_users, ratings = merging.upsert_user_ratings(txn, batch)
        affected_users = materialize(affected_users)
        preferences = UserPreferences.from_ratings(ratings, data.links, data.catalog)
        recommendations = content_lists(preferences, data.catalog, index=index)
        before = store.read(
            CONTENT_LISTS, matching=affected_users, or_empty=recommendations
        )
        after = txn.upsert(
            CONTENT_LISTS, recommendations, ["user_id"], withdraw=affected_users
        )
    old = before.selectExpr(
        *_LIST_POSITION_KEY, "seed_id AS old_seed_id", "catalog_id AS old_catalog_id"
    )
    new = after.selectExpr(
        *_LIST_POSITION_KEY, "seed_id AS new_seed_id", "catalog_id AS new_catalog_id"
    )
    is_unchanged = "old_seed_id <=> new_seed_id AND old_catalog_id <=> new_catalog_id"
    return old.join(new, _LIST_POSITION_KEY, "full").filter(f"NOT ({is_unchanged})")


def refresh_recommendations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime = REFRESH_FROM,
) -> DataFrame:
    """Apply ratings from ``since`` onward and return the changes to content recommendations.

    If ``output`` has no content recommendations yet, they are first built from earlier ratings.
    """
    data = FilmData.from_tables(spark, folder).stored("catalog", "links")
    ratings = read_table(spark, folder, "ratings")
    is_new = coalesce(
        parse_whole_number("rated_at", 10) >= int(since.timestamp()), lit(False)
    )
    store, index = open_output(spark, output), None
    if CONTENT_LISTS not in store:
        index = ContentIndex(data.catalog, data.catalog)
        refresh_content_lists(store, ratings.filter(~is_new), data, index)
    return refresh_content_lists(store, ratings.filter(is_new), data, index)
