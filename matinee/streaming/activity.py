"""Rating activity over time: weekly trending items and user sessions.

Both jobs use every valid rating that has a timestamp, including ratings that were later superseded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_from_unix_date,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)

from matinee.functions.fields import to_epoch_day
from matinee.functions.vectors import sums
from matinee.operators.cleaning import clean_ratings
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize
from matinee.sources.store import TableStore, Transaction
from matinee.streaming.job import IncrementalJob

WINDOW_DAYS = 7
SESSION_GAP_SECONDS = 1800

_PERIOD_DAYS = 16


class LiveTrendingItems(IncrementalJob):
    """Maintain the top ``n`` items by distinct raters per sliding window, aligned to UTC midnight.

    A rating increments the count of each window in which its user had not yet rated the item.
    Counts never decrease, so a window's new top items come from its previous top items and those
    whose counts just increased.

    An item's counts for a period of consecutive windows are stored in one row, so a rating updates
    one or two rows rather than one per window.
    """

    def __init__(self, store: TableStore, n: int = 3, window_days: int = WINDOW_DAYS):
        super().__init__(store)
        self._n = n
        self._window_days = window_days

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        new_days = (
            _clean_timestamped_ratings(batch)
            .select("user_id", "item_id", to_epoch_day("ts").alias("day"))
            .distinct()
        )
        new_days = txn.upsert("rating_days", new_days, new_days.columns)
        stored_days = self.store.read(
            "rating_days", new_days.select("user_id", "item_id"), or_empty=new_days
        )

        updates = self._gains(new_days, stored_days)
        if "counts" in self.store:
            # One-time migration from the legacy layout with one row per window.
            legacy_counts = self.store.read("counts")
            updates = updates.union(
                legacy_counts.select("item_id", "window_day", "window_day", "n_users")
            )
            txn.forget("counts")
        updates = _aggregate_by_period(updates)
        period_key = ["period", "item_id"]
        if "period_counts" in self.store:
            updates = materialize(updates)
            stored = txn.read("period_counts", matching=updates.select(period_key))
            joined = updates.join(
                stored.withColumnRenamed("counts", "earlier"), period_key, "left"
            )
            totals = (
                f"counts[{day}] + nvl(earlier[{day}], 0)" for day in range(_PERIOD_DAYS)
            )
            updates = joined.selectExpr(
                *period_key, f"array({', '.join(totals)}) AS counts"
            )
        counts = txn.upsert("period_counts", updates, period_key)

        key = ["window_day", "item_id"]
        batch_top = materialize(self._leaders(self._contenders(counts)))
        windows = batch_top.select("window_day").distinct()
        stored_top = self.store.read("leaders", matching=windows, or_empty=batch_top)
        candidates = (
            batch_top.unionByName(stored_top)
            .groupBy(key)
            .agg(F.max("n_users").alias("n_users"))
        )
        txn.upsert("leaders", self._leaders(candidates), ["window_day"])

    def result(self) -> DataFrame:
        start = date_from_unix_date("window_day").alias("window_start")
        return self.store.read("leaders").select(start, "rank", "item_id", "n_users")

    def _gains(self, new_days: DataFrame, stored_days: DataFrame) -> DataFrame:
        """Return the windows (``first`` to ``last``) where each new day adds a rater to its item.

        To avoid double counting, a day counts only toward windows that contain neither an earlier
        day for the same user and item, nor a later one that was already counted.
        """
        by_user_item = Window.partitionBy("user_id", "item_id")
        previous_day = lag("day").over(by_user_item.orderBy("day", "is_new"))
        next_stored_day = F.min(expr("IF(is_new, NULL, day)")).over(
            by_user_item.orderBy(desc("day"))
        )
        first_window = greatest(col("day") - self._window_days, previous_day) + 1
        last_window = least("day", next_stored_day - self._window_days)
        return (
            new_days.withColumn("is_new", lit(True))
            .unionByName(stored_days.withColumn("is_new", lit(False)))
            .withColumns({"first": first_window, "last": last_window})
            .filter("is_new AND first <= last")
            .selectExpr("item_id", "first", "last", "1L AS n_users")
        )

    def _contenders(self, counts: DataFrame) -> DataFrame:
        """Explode counts by window, pruning those below the period's ``n``-th highest minimum."""
        min_counts = counts.selectExpr("period", "array_min(counts) AS bar").filter(
            "bar > 0"
        )
        thresholds = top_n(min_counts, ["period"], [desc("bar")], self._n).filter(
            col("rank") == self._n
        )
        return (
            skew_join(counts, materialize(thresholds.drop("rank")), "period", "left")
            .selectExpr(
                "period", "item_id", "bar", "posexplode(counts) AS (day, n_users)"
            )
            .filter("n_users >= nvl(bar, 1)")
            .selectExpr(
                f"int(period * {_PERIOD_DAYS} + day) AS window_day",
                "item_id",
                "n_users",
            )
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n(counts, ["window_day"], [desc("n_users"), "item_id"], self._n)


class LiveRatingSessions(IncrementalJob):
    """Sessionize each user's ratings, allowing at most ``gap_seconds`` between consecutive events.

    A batch and its users' stored ratings are shuffled once, by user, and processed in time order.
    Only the sessions affected by the batch are rewritten.
    """

    def __init__(self, store: TableStore, gap_seconds: int = SESSION_GAP_SECONDS):
        super().__init__(store)
        self._gap = gap_seconds

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        events = _clean_timestamped_ratings(batch).select("user_id", "ts", "item_id")
        events = txn.upsert("events", events, events.columns).withColumn(
            "is_new", lit(True)
        )
        if "events" in self.store:
            stored_events = self.store.history("events", events)
            events = events.unionByName(stored_events.withColumn("is_new", lit(False)))
        affected_sessions = materialize(self._touched(events))
        sessions = affected_sessions.filter("NOT is_absorbed").drop("is_absorbed")
        superseded_sessions = affected_sessions.filter("is_absorbed")
        txn.upsert(
            "sessions", sessions, ["user_id", "first_ts"], withdraw=superseded_sessions
        )

    def result(self) -> DataFrame:
        return self.store.read("sessions")

    def _touched(self, events: DataFrame) -> DataFrame:
        """Return the sessions that contain a new event, and the old sessions merged into them."""
        ts = col("ts")
        is_new = col("is_new")
        start = col("start")
        by_time = Window.partitionBy("user_id").orderBy("ts")

        def is_session_start(timestamps: Column) -> Column:
            previous_ts = F.max(timestamps).over(
                by_time.rangeBetween(Window.unboundedPreceding, -1)
            )
            return coalesce(ts - previous_ts > self._gap, lit(True))

        start_flags = {
            "opens": is_session_start(ts),
            "opened": ~is_new & is_session_start(when(~is_new, ts)),
        }
        by_item = Window.partitionBy("user_id", "start").orderBy("item_id")
        session_starts = expr(
            "IF(opened AND NOT opens, array(start, ts), array(start))"
        )
        return (
            events.withColumns(start_flags)
            .withColumn("start", F.max(when(col("opens"), ts)).over(by_time))
            .withColumn("item_number", dense_rank().over(by_item))
            .withColumn("first_ts", explode(session_starts))
            .groupBy(
                "user_id", "first_ts", (col("first_ts") != start).alias("is_absorbed")
            )
            .agg(
                F.max(ts).alias("last_ts"),
                F.max("item_number").cast("long").alias("n_items"),
                bool_or(is_new).alias("is_touched"),
            )
            .filter("is_touched OR is_absorbed")
            .drop("is_touched")
        )


def _aggregate_by_period(increments: DataFrame) -> DataFrame:
    """Sum increments over window ranges into ``period, item_id, counts``, one count per window."""
    periods = f"explode(sequence(floor(first / {_PERIOD_DAYS}), floor(last / {_PERIOD_DAYS})))"
    counts = sums(
        f"IF(period * {_PERIOD_DAYS} + {day} BETWEEN first AND last, n_users, 0)"
        for day in range(_PERIOD_DAYS)
    )
    by_period = increments.withColumn("period", expr(periods)).groupBy(
        "period", "item_id"
    )
    return by_period.agg(counts.alias("counts"))


def _clean_timestamped_ratings(batch: DataFrame) -> DataFrame:
    return clean_ratings(batch).filter("ts IS NOT NULL")
