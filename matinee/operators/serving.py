"""Serving per-user recommendations from shared rankings (*charts*).

Many users need the same ranking, such as the films most similar to one popular film, minus those
they have already seen. Ranking once per chart and filtering out seen entries costs a few rows per
user, whereas ranking per user would process the whole catalog each time.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, when

from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize, materialize_with_metrics

ChartBuilder = Callable[[DataFrame, int], DataFrame]

OVERFETCH_ROWS = 9
DEPTH_GROWTH_FACTOR = 8

# Minimum request count at which a fast path for requests that need no re-ranking pays off.
MANY_REQUESTS = 50_000


def get_top_unseen(
    requests: DataFrame,
    chart_key: str,
    build_charts: ChartBuilder,
    seen: DataFrame,
    n: int,
    owner_col: str = "user_id",
    entry_col: str = "catalog_id",
) -> DataFrame:
    """Return the top ``n`` entries of each request's chart that its owner has not seen.

    ``requests`` must have distinct rows and include the ``owner_col`` and ``chart_key`` columns.
    ``build_charts(keys, depth)`` returns the top ``depth`` entries of the charts in ``keys``,
    numbered from 1 in ``place``. The result has the columns of both, with ``rank`` replacing
    ``place``.

    Charts start at a small depth. Requests that exhaust their chart are retried at increasing
    depths until all are served, so results are exact and a long history only adds work for its
    owner's requests.
    """
    request_key = requests.columns
    seen = seen.select(owner_col, entry_col)
    depth = n + OVERFETCH_ROWS
    chart = build_charts(requests.select(chart_key).distinct(), depth)
    completed_lists = []

    if requests.count() >= MANY_REQUESTS:
        # Fast path: most owners have seen none of their chart's top n, which can be returned as is.
        chart = materialize(chart)
        top_entries = chart.filter(col("place") <= n).withColumnRenamed("place", "rank")
        seen_matches = skew_join(requests, top_entries, chart_key).join(
            seen, [owner_col, entry_col], "left_semi"
        )
        pending = materialize(seen_matches.select(request_key).distinct())
        completed_lists.append(
            skew_join(
                requests.join(pending, request_key, "left_anti"), top_entries, chart_key
            )
        )
        requests = pending

    while True:
        if completed_lists:
            seen = skew_join(seen, requests.select(owner_col), owner_col, "left_semi")
        # Null out the last entry as a sentinel: any request that reaches it needs a deeper chart.
        chart = chart.withColumn(entry_col, when(col("place") < depth, col(entry_col)))
        candidates = skew_join(requests, chart, chart_key).join(
            seen, [owner_col, entry_col], "left_anti"
        )
        lists, (n_unserved,) = materialize_with_metrics(
            top_n(candidates, request_key, ["place"], n).drop("place"),
            count_if(isnull(entry_col)),
        )
        if not n_unserved:
            return reduce(DataFrame.unionByName, completed_lists, lists)
        requests = lists.filter(isnull(entry_col)).select(request_key)
        completed_lists.append(lists.join(requests, request_key, "left_anti"))
        depth *= DEPTH_GROWTH_FACTOR
        chart = build_charts(requests.select(chart_key).distinct(), depth)
