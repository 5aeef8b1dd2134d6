"""Exact top-N search by content score, using blocking to avoid scoring all pairs.

A film's *traits* are its genres, actors and director. Half the catalog may share a trait, so
joining films on their traits would be quadratic. Traits are therefore split by frequency.

* A *rare* trait occurs in a bounded number of films, which are joined directly.
* For *common* traits, a film is assigned to one *block* per combination that it can share with
  another film. All members of a block get the same overlap score from it, so only the few nearest
  by release year can rank in the top N. These are looked up in the block's year index.

The result is exact: a pruned film shares no rare trait with the query and, in the block of exactly
the traits it does share, is preceded by at least N films with an equal or higher score.

The cost is linear in the catalog size as long as films have at most ``HEAD_TRAITS`` common traits.
See ``trait_sets`` for films that have more.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    size,
    struct,
    substring,
    to_json,
    zeroifnull,
)

from matinee.functions.scores import score_sort_order, rounded_sort_key, year_score
from matinee.operators.content import (
    with_content_scores,
    select_film_attributes,
    with_bonus,
)
from matinee.operators.joins import lookup_join, skew_join, repartition_for_fanout
from matinee.operators.ranking import MAX_PUSHDOWN_LIMIT, top_n
from matinee.operators.trait_sets import head_subsets, tail_subsets
from matinee.sources.scratch import materialize, materialize_with_metrics

MAX_RARE_FILMS = 128
HEAD_TRAITS = 5

# Beyond this many years, adjacent gaps can round to the same score, so the id breaks the tie.
_YEAR_GAP_CAP = 30_000

_OVERLAP_COLUMNS = ("genre_overlap", "cast_overlap", "same_director")
_SEED_SIZE_COLUMNS = ("n_genres", "n_actors")
_MATCH_COLUMNS = ("member_id", "tie_break", "year_gap", *_SEED_SIZE_COLUMNS)

# Films with equal values in these columns are equivalent when matching on common traits.
_SIGNATURE_COLUMNS = ("common", "release_year", *_SEED_SIZE_COLUMNS)


class ContentIndex:
    """Index for finding the top-scoring ``members`` for each query, excluding self-matches.

    ``queries`` and ``members`` are both catalog rows. By default the query is the seed for scoring;
    with ``members_are_seeds`` the member is. Ties are broken by ascending ``tie_break``, if the
    members have that column, then by ascending id.
    """

    def __init__(
        self,
        queries: DataFrame,
        members: DataFrame,
        members_are_seeds: bool = False,
        max_rare_films: int = MAX_RARE_FILMS,
        head_traits: int = HEAD_TRAITS,
    ):
        self._members_are_seeds = members_are_seeds
        self._head_traits = head_traits
        self._max_rare_films = max_rare_films
        query_films = _with_traits(
            queries, is_query=True, is_seed=not members_are_seeds
        )
        member_films = _with_traits(members, is_query=False, is_seed=members_are_seeds)
        self._films, (self._has_tails, self._has_far_years) = materialize_with_metrics(
            _split_traits_by_frequency(query_films, member_films, max_rare_films),
            F.max(size("common")) > head_traits,
            F.max("release_year") - F.min("release_year") > _YEAR_GAP_CAP,
        )

    def best(self, n: int, query_ids: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` matches per query as ``query_id, place, member_id, score``.

        All queries are included unless ``query_ids`` restricts them.
        """
        queries = self._films.filter("is_query").withColumnRenamed(
            "catalog_id", "query_id"
        )
        members = self._films.filter("NOT is_query").withColumnRenamed(
            "catalog_id", "member_id"
        )
        if query_ids is not None:
            queries = queries.join(query_ids.toDF("query_id"), "query_id", "left_semi")
        # Fetch one extra match, since a query that is also a member matches itself.
        matches = self._common_matches(queries, members, n + 1).unionByName(
            _match_rare_traits(queries, members), allowMissingColumns=True
        )
        features = (
            _repartition_lists(matches.filter("query_id <> member_id"), "query_id", n)
            .groupBy("query_id", *_MATCH_COLUMNS)
            .agg(
                expr("max(genre_overlap) + count_if(rare_sort = 'g') AS genre_overlap"),
                expr("max(cast_overlap) + count_if(rare_sort = 'a') AS cast_overlap"),
                expr("any(same_director OR rare_sort <=> 'd') AS same_director"),
            )
        )
        ranked = top_n(
            with_content_scores(features), ["query_id"], _ranking_order(), n, "place"
        )
        return ranked.select("query_id", "place", "member_id", "score")

    def _common_matches(
        self, queries: DataFrame, members: DataFrame, n: int
    ) -> DataFrame:
        """Find each query's top ``n`` members by common traits, computed once per signature."""
        queries = queries.withColumn("kind", to_json(struct(*_SIGNATURE_COLUMNS)))
        query_blocks = self._blocks(
            queries.select("kind", *_SIGNATURE_COLUMNS).distinct(), members
        )
        if self._members_are_seeds:
            query_blocks = query_blocks.withColumn(
                "bonus", explode(lit([0.0, 0.5, 1.0]))
            )
        query_blocks = self._with_lane(query_blocks)

        pruned_members = repartition_for_fanout(
            top_n(members, _SIGNATURE_COLUMNS, ["tie_break", "member_id"], n),
            "member_id",
        )
        member_blocks = self._with_lane(
            with_bonus(self._blocks(pruned_members, queries))
        )

        nearest = self._nearest_in_year(
            query_blocks.select("lane", "release_year").distinct(), member_blocks, n
        )
        candidates = skew_join(
            query_blocks, nearest, ["lane", "release_year"]
        ).withColumns(_seed_size_columns())
        features = (
            _repartition_lists(candidates, "kind", n)
            .groupBy("kind", *_MATCH_COLUMNS)
            .agg(*(F.max(name).alias(name) for name in _OVERLAP_COLUMNS))
        )
        ranked = top_n(with_content_scores(features), ["kind"], _ranking_order(), n)
        matches = skew_join(queries.select("query_id", "kind"), ranked, "kind")
        return matches.select("query_id", *_MATCH_COLUMNS, *_OVERLAP_COLUMNS)

    def _blocks(self, films: DataFrame, other_films: DataFrame) -> DataFrame:
        """Return one row per film and subset of common traits it may share with ``other_films``."""
        blocks = head_subsets(films, self._head_traits)
        if self._has_tails:
            tails = tail_subsets(
                films, other_films, self._head_traits, self._max_rare_films
            )
            blocks = blocks.unionByName(lookup_join(films, tails, ["common"]))
        return blocks.withColumns(_overlap_columns("block"))

    def _with_lane(self, blocks: DataFrame) -> DataFrame:
        """Add ``lane``, the key of a sub-block in which members' scores differ only by year.

        A lane is the whole block, unless members are the seeds and can therefore differ in bonus.
        """
        key_cols = ["block", "bonus"] if self._members_are_seeds else ["block"]
        return blocks.withColumn("lane", to_json(struct(*key_cols)))

    def _nearest_in_year(
        self, query_years: DataFrame, member_blocks: DataFrame, n: int
    ) -> DataFrame:
        """For each queried lane and year, find the lane's ``n`` members nearest to that year.

        Each member has two index slots: a positive one for scanning forward through the years and a
        non-positive one for scanning backward. Candidates are the next ``n`` slots in each direction.
        """
        year_index = _build_year_index(query_years, member_blocks, n)
        members = year_index.filter("member_id IS NOT NULL").selectExpr(
            "lane",
            "member_id",
            "tie_break",
            "release_year AS member_year",
            "n_genres AS member_n_genres",
            "n_actors AS member_n_actors",
            "array(earlier + place, place - so_far) AS slots",
        )
        forward = f"sequence(earlier + 1, earlier + {n})"
        backward = (
            f"slice(sequence(1 - earlier, {n} - earlier), 1, int(least({n}, earlier)))"
        )
        query_slots = year_index.filter("member_id IS NULL").selectExpr(
            "lane", "release_year", f"explode(concat({forward}, {backward})) AS slot"
        )
        gap = expr("abs(member_year - release_year)")
        member_slots = members.withColumn("slot", explode("slots"))
        candidates = query_slots.join(member_slots, ["lane", "slot"]).drop("slot")
        if self._has_far_years:
            fallback_keys = candidates.filter(gap > _YEAR_GAP_CAP).select(
                "lane", "release_year"
            )
            candidates = candidates.unionByName(
                skew_join(fallback_keys.distinct(), members, "lane")
            ).distinct()
        candidates = candidates.withColumn("year_gap", gap).drop("slots", "member_year")
        order = [
            rounded_sort_key(year_score(col("year_gap"))).desc(),
            "tie_break",
            "member_id",
        ]
        return top_n(candidates, ["lane", "release_year"], order, n).drop("rank")


def _with_traits(catalog: DataFrame, is_query: bool, is_seed: bool) -> DataFrame:
    """Build each film's ``traits``, prefixed by type (g, a or d). Only seeds keep list sizes."""
    if "tie_break" not in catalog.columns:
        catalog = catalog.withColumn("tie_break", lit(""))
    return select_film_attributes(catalog, "tie_break").selectExpr(
        "catalog_id",
        f"{is_query} AS is_query",
        "tie_break",
        "release_year",
        f"IF({is_seed}, size(genres), NULL) AS n_genres",
        f"IF({is_seed}, size(actors), NULL) AS n_actors",
        "concat(genres, actors, array(concat('d', director))) AS traits",
    )


def _split_traits_by_frequency(
    queries: DataFrame, members: DataFrame, max_rare_films: int
) -> DataFrame:
    """Split each film's traits into ``common`` (most frequent first) and ``rare``.

    Traits that occur in no query are not counted. They are treated as rare and never match.
    """
    trait = explode_outer("traits").alias("trait")
    queried_traits = skew_join(
        members.select(trait), queries.select(trait).distinct(), "trait", "left_semi"
    )
    trait_counts = queried_traits.groupBy("trait").count()
    common_traits = materialize(trait_counts.filter(col("count") > max_rare_films))
    films = queries.unionByName(members)
    key_cols = ["catalog_id", "is_query"]
    common_by_film = (
        skew_join(films.select(*key_cols, trait), common_traits, "trait")
        .groupBy(key_cols)
        .agg(
            expr(
                "sort_array(collect_list(struct(count, trait)), false).trait AS common"
            )
        )
    )
    return (
        films.join(common_by_film, key_cols, "left")
        .withColumn("common", coalesce("common", array()))
        .withColumn("rare", array_except("traits", "common"))
        .drop("traits")
    )


def _match_rare_traits(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per query, member and shared rare trait, with their common-trait overlap."""
    query_traits = repartition_for_fanout(queries, "query_id").selectExpr(
        "query_id",
        "release_year",
        "common",
        *_SEED_SIZE_COLUMNS,
        "explode(rare) AS trait",
    )
    member_traits = members.selectExpr(
        "member_id",
        "tie_break",
        "release_year AS member_year",
        "common AS member_common",
        "n_genres AS member_n_genres",
        "n_actors AS member_n_actors",
        "explode(rare) AS trait",
    )
    pairs = skew_join(query_traits, member_traits, "trait").withColumns(
        {
            "year_gap": expr("abs(member_year - release_year)"),
            "shared": array_intersect("common", "member_common"),
            "rare_sort": substring("trait", 1, 1),
            **_seed_size_columns(),
        }
    )
    overlaps = pairs.withColumns(_overlap_columns("shared"))
    return overlaps.select("query_id", *_MATCH_COLUMNS, *_OVERLAP_COLUMNS, "rare_sort")


def _build_year_index(
    query_years: DataFrame, member_blocks: DataFrame, n: int
) -> DataFrame:
    """Index the first ``n`` members per lane and year, plus a null-member row per queried year.

    ``earlier`` counts the lane's members in prior years; ``so_far`` also includes the row's year.
    """
    members = member_blocks.select(
        "lane", "release_year", "member_id", "tie_break", *_SEED_SIZE_COLUMNS
    )
    top_members = top_n(
        members, ["lane", "release_year"], ["tie_break", "member_id"], n, "place"
    )
    index_rows = top_members.unionByName(query_years, allowMissingColumns=True)
    year_window = Window.partitionBy("lane").orderBy("release_year")
    prior_window = year_window.rangeBetween(Window.unboundedPreceding, -1)

    def build_running_counts(count_expr: Column) -> dict[str, Column]:
        return {
            "earlier": zeroifnull(count_expr.over(prior_window)),
            "so_far": count_expr.over(year_window),
        }

    if n <= MAX_PUSHDOWN_LIMIT:
        return materialize(
            index_rows.withColumns(build_running_counts(count("member_id")))
        )
    # For large n, a lane is too big for one task, so pre-aggregate by year before the window.
    totals = index_rows.groupBy("lane", "release_year").agg(
        count("member_id").alias("size")
    )
    totals = totals.withColumns(build_running_counts(F.sum("size"))).drop("size")
    return materialize(skew_join(index_rows, totals, ["lane", "release_year"]))


def _repartition_lists(df: DataFrame, key: str, n: int) -> DataFrame:
    """Partition by ``key`` to save a shuffle, adding ``member_id`` to spread load for large ``n``."""
    return (
        repartition_for_fanout(df, key)
        if n <= MAX_PUSHDOWN_LIMIT
        else repartition_for_fanout(df, key, "member_id")
    )


def _overlap_columns(traits_col: str) -> dict[str, Column]:
    return {
        "genre_overlap": expr(f"size(filter({traits_col}, t -> startswith(t, 'g')))"),
        "cast_overlap": expr(f"size(filter({traits_col}, t -> startswith(t, 'a')))"),
        "same_director": expr(f"exists({traits_col}, t -> startswith(t, 'd'))"),
    }


def _seed_size_columns() -> dict[str, Column]:
    return {name: coalesce(name, f"member_{name}") for name in _SEED_SIZE_COLUMNS}


def _ranking_order() -> list[Column]:
    return score_sort_order("score", "tie_break", "member_id")
