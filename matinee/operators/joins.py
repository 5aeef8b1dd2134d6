"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr

from matinee.session import shuffle_partitions

ROWS_PER_SALT = 100_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, which may contain hot keys, to a lookup table.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if the join does
    not share its shuffles. It skips this when either side is grouped by the same key before or after
    the join, which is the usual case here (e.g. ratings joined to per-user means). Comparing the key
    as binary produces the same matches and forces dedicated shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    first_key, *other_keys = keys
    conditions = [
        f"binary(string(`{first_key}`)) = binary(string(`{aliases[first_key]}`))"
    ]
    conditions += [f"`{key}` = `{aliases[key]}`" for key in other_keys]
    joined = rows.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than ``ROWS_PER_SALT`` rows and the number of salts for each."""
    n_salts = ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
    return rows.groupBy(col(key).alias("_hot")).agg(n_salts).filter("_salts > 1")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    by: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner-join to a lookup table, salting hot keys with a hash of the ``by`` column.

    ``hot_keys`` defaults to the result of ``find_hot_keys``. AQE splits a partition based on its
    compressed size. Narrow rows need many times that much memory to sort and aggregate, so a hot key
    can exhaust a task's memory well before its partition is split.
    """
    hot_keys = broadcast(find_hot_keys(rows, on) if hot_keys is None else hot_keys)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, col(on) == col("_hot"), "left")
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_hot", "_salts"
        )

    salted_rows = add_salt(rows, f"pmod(hash(`{by}`), nvl(_salts, 1))")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_salts, 1) - 1))")
    return skew_join(salted_rows, replicated_lookup, [on, "_salt"]).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``skew_join``, but with null-safe equality and join keys of any type.

    The null-safe comparison also forces dedicated shuffles for the join.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small table with a large fan-out would get too few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
