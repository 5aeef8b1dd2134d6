"""Mixing data sources to target weights using capped water-filling.

A word budget is allocated across sources in proportion to their weights. Each source is capped at
``max_epochs`` repetitions, and any shortfall is redistributed to the others. Each source then
contributes a whole number of epochs, plus a seeded sample of its documents for the remainder.

A null source is treated like any other source, and null text counts as zero words. Rows with the
same id and text are all counted and are sampled together. Empty input produces an empty mix.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matinee.llm.expressions import WORD
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import rank_all
from matinee.sources.scratch import materialize

# Takes a DataFrame of ``source, source_size`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

# Number of leading bits of the sampling hash (``draw``) used to bucket documents into strata.
_STRATUM_BITS = 12


def table_weights(weights: DataFrame) -> Weighting:
    """Build a weighting from a ``source, weight`` table. Duplicate sources use their max weight."""
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    return lambda sources: lookup_join(sources, max_weights, ["source"], "left")


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Build a weighting that assigns ``cycle`` round-robin to sources in name order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_all(sources, [], [asc_nulls_last("source")])
        cycle_idx = ((col("rank") - 1) % len(cycle)).cast("int")
        weights = array(*(lit(float(weight)) for weight in cycle))
        return ranked.withColumn("weight", weights[cycle_idx]).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A data mix for ``doc_id, text, source`` rows, with a budget of ``share`` times their words.

    Sources without a positive, finite weight are excluded. If the remaining sources cannot fill the
    budget within ``max_epochs``, the mix is smaller than the budget.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.share >= 0 and self.max_epochs > 0):
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )

    def repetitions(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, source, size, source_size, target`` and number of ``copies``.

        A source's sampled word count differs from its target by at most half a document, with
        duplicate rows counted together as one document.
        """
        doc_sizes = self._sized(documents)
        return _with_copy_counts(doc_sizes, self._plan(doc_sizes)).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat each row according to its copy count in the mix, preserving all columns."""
        rows = documents.select(struct("*").alias("row"), "source", self._draw())
        with_counts = _with_copy_counts(rows, self._plan(self._sized(documents)))
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return with_counts.select("row", repeats).select("row.*")

    def _draw(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", "text").alias("draw")

    def _sized(self, documents: DataFrame) -> DataFrame:
        word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
        return materialize(
            documents.select("doc_id", "source", word_count.alias("size"), self._draw())
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target, full ``epochs`` and extra-copy cutoff (``last_draw``)."""
        doc_sizes = doc_sizes.withColumn(
            "stratum", shiftright("draw", 64 - _STRATUM_BITS)
        )
        strata = materialize(
            doc_sizes.groupBy("source", "stratum").agg(F.sum("size").alias("size"))
        )
        sources = materialize(
            strata.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = allocate_targets(self.weighting(sources), self.share, self.max_epochs)
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumn("epochs", epochs)
        remainders = targets.selectExpr(
            "source", "target - epochs * source_size AS wanted"
        )
        cutoffs = _find_sampling_cutoffs(doc_sizes, strata, remainders)
        return materialize(lookup_join(targets, cutoffs, ["source"], "left"))


def allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Return ``source, source_size, target`` in words for rows of ``source, source_size, weight``.

    The water level is the number of words per unit of weight. Each iteration clamps the sources
    whose allocation exceeds their cap and raises the level by redistributing the excess, until no
    more are clamped. Only a few aggregates are collected to the driver, so this scales to any
    number of sources.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    valid_weight = when(
        (weight > 0) & (weight < float("inf")), weight.cast("double")
    ).otherwise(0.0)
    sources = materialize(
        sources.select("source", "source_size", valid_weight.alias("weight"))
    )
    level, n_clamped = 0.0, None
    while True:
        is_clamped = weight * level > cap
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (
                F.sum("source_size") * share - F.sum(when(is_clamped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.open_weight:
            break
        level = max(level, totals.left / totals.open_weight)
        n_clamped = totals.n_clamped
    return sources.select(
        "source", "source_size", least(weight * level, cap).alias("target")
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, strata: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the ``draw`` at which each source's cumulative word count is closest to ``wanted``.

    Per-stratum totals identify the stratum containing the cutoff, so only that stratum is sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    boundary_strata = (
        lookup_join(
            strata.withColumn("before", sum_preceding_words("stratum")),
            remainders,
            ["source"],
        )
        .filter("before < wanted AND wanted <= before + size")
        .selectExpr("source", "stratum", "wanted - before AS wanted")
    )
    draw_totals = (
        lookup_join(doc_sizes, materialize(boundary_strata), ["source", "stratum"])
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "is_taken", sum_preceding_words("draw") + col("size") / 2 <= col("wanted")
        )
    )
    last_draw = coalesce(F.max(when(col("is_taken"), col("draw"))), F.min("draw") - 1)
    return draw_totals.groupBy("source").agg(last_draw.alias("last_draw"))


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return lookup_join(df, plan, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )
