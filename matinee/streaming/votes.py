"""Public vote histograms, updated incrementally with user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matinee.data import FilmData
from matinee.functions.scores import STARS, vote_mean
from matinee.functions.vectors import sums
from matinee.operators.joins import skew_join
from matinee.operators.merging import upsert_user_ratings
from matinee.operators.profiles import filter_catalog_links, build_user_profiles
from matinee.sources.scratch import materialize
from matinee.sources.store import TableStore, Transaction
from matinee.streaming.job import IncrementalJob

_HISTOGRAMS_TABLE = "histograms"


class LiveVoteHistograms(IncrementalJob):
    """Maintain each catalog film's histogram and mean of public votes plus one vote per rater.

    A vote's star value is twice the rating, rounded up and clamped to 1-10. Each batch retracts the
    votes it changes and adds their replacements, so a film's other votes are never recounted. A
    film linked to a single item uses that item's counts. Only films linked to several items need
    their ratings grouped by user, since each user's highest rating is the one that counts.
    """

    def __init__(self, store: TableStore, data: FilmData):
        super().__init__(store)
        self._catalog = data.catalog
        links = materialize(filter_catalog_links(data.links, data.catalog))
        multi_item_films = links.groupBy("catalog_id").count().filter("count > 1")
        self._shared_links = materialize(
            skew_join(links, multi_item_films, "catalog_id", "left_semi")
        )
        self._sole_links = links.join(self._shared_links, "catalog_id", "left_anti")
        if _HISTOGRAMS_TABLE not in store:
            public_votes = data.votes.join(data.catalog, "catalog_id", "left_semi")
            store.publish(_HISTOGRAMS_TABLE, public_votes, ["catalog_id"])

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        ratings = upsert_user_ratings(txn, batch).ratings
        ratings = ratings.select("user_id", "item_id", "rating", "earlier_rating")
        changed = ratings.filter("NOT (rating <=> earlier_rating)")
        item_deltas = _compute_histogram_deltas(
            changed, _get_previous_ratings(changed), "item_id"
        ).join(self._sole_links, "item_id")

        shared_items = self._shared_links.select("item_id")
        multi_item_ratings = materialize(
            skew_join(ratings, shared_items, "item_id", "left_semi")
        )
        current, previous = (
            build_user_profiles(df, self._shared_links, self._catalog)
            for df in (multi_item_ratings, _get_previous_ratings(multi_item_ratings))
        )
        film_deltas = _compute_histogram_deltas(current, previous, "catalog_id")
        deltas = materialize(film_deltas.unionByName(item_deltas.drop("item_id")))
        stored = txn.read(_HISTOGRAMS_TABLE, matching=deltas.select("catalog_id"))
        histograms = (
            stored.unionByName(deltas)
            .groupBy("catalog_id")
            .agg(
                F.sum("total_votes").alias("total_votes"),
                sums(f"votes[{stars - 1}]" for stars in STARS).alias("votes"),
            )
        )
        txn.upsert(_HISTOGRAMS_TABLE, histograms, ["catalog_id"])

    def result(self) -> DataFrame:
        return self.store.read(_HISTOGRAMS_TABLE).withColumn("score", vote_mean())


def _get_previous_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating", col("earlier_rating")).filter(
        "rating IS NOT NULL"
    )


def _compute_histogram_deltas(
    current: DataFrame, previous: DataFrame, key: str
) -> DataFrame:
    """Return each key's histogram delta from replacing the previous votes with the current ones."""
    stars_expr = f"least(greatest(ceil(2 * rating), {STARS[0]}), {STARS[-1]}) AS stars"
    votes = current.selectExpr(key, stars_expr, "1 AS sign").union(
        previous.selectExpr(key, stars_expr, "-1")
    )
    return votes.groupBy(key).agg(
        F.sum("sign").alias("total_votes"),
        sums(f"IF(stars = {stars}, sign, 0)" for stars in STARS).alias("votes"),
    )
