"""Shared test helpers for the training-data operators."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.llm.expressions import WORD
from matinee.llm.tables import SCHEMAS
from tests.support import arrow_table, data_folder, create_df

TEXT_SCHEMA = "doc_id BIGINT, text STRING"

# Intermediate column names that the operators use internally.
CLASHING_NAMES = (
    "at col col1 copies digest draw end entities fingerprint height holder id identity ids places"
    " rank rest root row size spans start target term version walk weight _tile _place"
    " _lookup_doc_id"
).split()


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame, plus columns to test name collisions."""
    return with_clashing_columns(create_df(spark, rows, TEXT_SCHEMA).repartition(3))


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from random synthetic words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_input_rows(scale_factor: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_folder(scale_factor)) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def label_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = parents[a] = parents[b] = min_root
    return [find_root(node) for node in range(n_nodes)]
