"""Vectorized computation over many targets, with one vector per row instead of one row per target.

Collaborative filtering combines every rating with every target. In long format, that replicates the
largest table, including its keys, before each shuffle. Instead, targets are batched into *panels*
of a few dozen, and each row holds one array with a slot for each target in its panel.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
)

from matinee.functions.vectors import sums
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialize

PANEL_SIZE = 40


class Panels:
    """Assigns each target a ``panel`` and a ``slot`` within it. Targets must be distinct."""

    def __init__(self, targets: DataFrame, panel_size: int = PANEL_SIZE):
        n_targets = targets.count()
        self.count = max(ceil(n_targets / panel_size), 1)
        slot = row_number().over(Window.partitionBy("panel").orderBy("target_id")) - 1
        panel = pmod(F.hash("target_id"), lit(self.count))
        self.seats = materialize(
            targets.withColumn("panel", panel).withColumn("slot", slot)
        )
        if self.count == 1:
            self.width = max(n_targets, 1)
        else:
            self.width = self.seats.select(F.max("slot")).first()[0] + 1

    def pack(self, df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        """Pivot rows of ``target_id``, key and value into one ``vector`` per key and panel."""
        with_slots = skew_join(df, self.seats, "target_id")
        return self._sum(with_slots, key_col, f"IF(slot = {{slot}}, {value_col}, 0d)")

    def unpack(self, vectors: DataFrame, key_col: str, value_col: str) -> DataFrame:
        """Reverse ``pack`` by exploding each vector into one row per slot that has a target."""
        slots = vectors.select(
            "panel", key_col, posexplode("vector").alias("slot", value_col)
        )
        return self.name_targets(slots)

    def name_targets(self, df: DataFrame) -> DataFrame:
        """Replace ``panel`` and ``slot`` with ``target_id``."""
        return df.join(self.seats, ["panel", "slot"]).drop("panel", "slot")

    def multiply(
        self, edges: DataFrame, vectors: DataFrame, src_col: str, dst_col: str
    ) -> DataFrame:
        """Multiply each edge's source vector by its ``weight``, and sum per destination."""
        return self._sum(
            skew_join(edges, vectors, src_col), dst_col, "vector[{slot}] * weight"
        )

    def add(self, left: DataFrame, right: DataFrame, key_col: str) -> DataFrame:
        """Sum two tables of vectors element-wise by key and panel."""
        return self._sum(left.unionByName(right), key_col, "vector[{slot}]")

    def fill(self, df: DataFrame, vectors: DataFrame, key_col: str) -> DataFrame:
        """Join ``df`` (one row per key) to its vector in every panel, zero-filling missing vectors."""
        panels = df.withColumn("panel", explode(sequence(lit(0), lit(self.count - 1))))
        vector = coalesce("vector", array_repeat(lit(0.0), self.width))
        return panels.join(vectors, [key_col, "panel"], "left").withColumn(
            "vector", vector
        )

    def _sum(self, df: DataFrame, key_col: str, expr_template: str) -> DataFrame:
        vector = sums(expr_template.format(slot=slot) for slot in range(self.width))
        return df.groupBy(key_col, "panel").agg(vector.alias("vector"))
