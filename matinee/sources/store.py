"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a small versioned manifest then lists the directories that
make up each table. If a job fails before writing its manifest, readers see no change. An upsert
writes only the changed rows, as a delta layer that supersedes earlier rows with the same key.

The files of a keyed table are sorted by a hash bucket of its leading key. A lookup of a few keys
pushes a bucket filter down to Parquet, which then skips all other row groups and pages.

A store supports one writer at a time. The writer deletes its own layers and manifests once they are
``KEPT_VERSIONS`` commits out of date, and never deletes those of an earlier run.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, pmod, zeroifnull

from matinee.sources.filesystem import SharedPath

MAX_LAYERS = 12
KEPT_VERSIONS = 16
MAX_BROADCAST_KEYS = 100_000

_N_BUCKETS = 65_536
_PAGE_ROWS = 1024
# Maximum bucket ranges per lookup filter. Because of this cap, a lookup may read extra buckets.
_MAX_RANGES = 32


@dataclass(frozen=True)
class _TableMetadata:
    schema: str
    layers: list[str]
    key: list[str] = field(default_factory=list)


class TableStore:
    """The latest committed tables in a directory, with their commit metadata (``notes``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._commit_lock = Lock()
        self._own_versions: deque[int] = deque()
        self._own_layers: dict[str, int] = {}
        self._load_latest()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        or_empty: DataFrame | None = None,
    ) -> DataFrame:
        """Read a committed table. If it is missing, return no rows with ``or_empty``'s schema.

        ``matching`` holds a subset of the key columns and filters the table with a semi join. If it
        includes the leading key, only the buckets of those keys are read.
        """
        if name in self:
            return self._current_rows(self._tables[name], matching)
        if or_empty is None:
            raise LookupError(f"{self.folder} has no finished table '{name}'")
        return or_empty.limit(0)

    def history(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose leading key appears in ``lookup_df``.

        To avoid shuffling stored data, the result includes superseded rows, and also all other keys
        if ``lookup_df`` is too large to broadcast. This suits callers that group the result with
        newer rows anyway.
        """
        return self._history(self._tables[name], lookup_df)

    def paths(self, name: str) -> list[str]:
        """Return the table's layer paths. A fully rewritten table has one, in plain Parquet."""
        return [f"{self.folder}/{layer}" for layer in self._tables[name].layers]

    @contextmanager
    def transaction(self, **notes: Any) -> Iterator[Transaction]:
        """Atomically commit the block's writes and ``notes``, unless the block raises."""
        txn = Transaction(self, notes)
        yield txn
        self._commit(txn)

    def publish(
        self, name: str, rows: DataFrame, key: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the committed table."""
        with self.transaction(**notes) as txn:
            txn.replace(name, rows, key)
        return self.read(name)

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_versions/{version:010d}.json")

    def _latest_version(self) -> int:
        versions_dir = SharedPath(self.spark, f"{self.folder}/_versions")
        manifests = versions_dir.files() if versions_dir.exists() else []
        return int(manifests[-1].name.removesuffix(".json")) if manifests else 0

    def _load_latest(self) -> None:
        self.version = self._latest_version()
        if self.version:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.notes = manifest["notes"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    def _commit(self, txn: Transaction) -> None:
        with self._commit_lock:
            notes = self.notes | txn.notes
            retained = {
                name: self._tables[name] for name in self._tables.keys() - txn.forgotten
            }
            tables = retained | txn.tables
            entries = {name: asdict(table) for name, table in tables.items()}
            manifest = json.dumps(
                {"notes": notes, "tables": entries}, indent=1, sort_keys=True
            )
            if self._latest_version() != self.version:
                raise FileExistsError(f"{self.folder} was changed by another writer")
            self._manifest(self.version + 1).create_text(manifest)
            self.version, self.notes, self._tables = self.version + 1, notes, tables
            self._retire(txn.written)

    def _retire(self, new_layers: Sequence[str]) -> None:
        """Track when this writer's layers were last used; delete expired layers and manifests."""
        active_layers = {
            layer for table in self._tables.values() for layer in table.layers
        }
        self._own_layers |= dict.fromkeys(
            [*new_layers, *active_layers & self._own_layers.keys()], self.version
        )
        self._own_versions.append(self.version)
        if len(self._own_versions) > KEPT_VERSIONS:
            expired = self._own_versions.popleft()
            self._manifest(expired).remove()
            for layer in [
                layer
                for layer, last_used in self._own_layers.items()
                if last_used <= expired
            ]:
                SharedPath(self.spark, f"{self.folder}/{layer}").remove()
                del self._own_layers[layer]

    def _history(self, table: _TableMetadata, lookup_df: DataFrame) -> DataFrame:
        keys = lookup_df.select(table.key[0])
        matching = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else None
        rows = self._all_layers(table, matching)
        return rows.filter("_withdrawn IS NULL").drop("_layer", "_withdrawn")

    def _all_layers(
        self, table: _TableMetadata, matching: DataFrame | None
    ) -> DataFrame:
        bucket_filter = lit(True)
        if matching is not None and table.key and table.key[0] in matching.columns:
            bucket_filter = isnull("_bucket") | _build_bucket_filter(
                matching, table.key[0]
            )

        schema = f"{table.schema}, _layer INT, _withdrawn BOOLEAN, _bucket INT"
        paths = (f"{self.folder}/{layer}" for layer in table.layers)
        rows = (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .filter(bucket_filter)
            .drop("_bucket")
        )
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi").select(
                rows.columns
            )
        return rows

    def _unhidden(
        self, table: _TableMetadata, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows and tombstones from the latest layer that contains each key."""
        rows = self._all_layers(table, matching)
        if len(table.layers) == 1:
            return rows
        # The window reuses the lookup's shuffle, as does a later groupBy on the same columns.
        layer = zeroifnull("_layer")
        rows = rows.withColumn(
            "_latest", F.max(layer).over(Window.partitionBy(table.key))
        )
        return rows.filter(layer == col("_latest")).drop("_latest")

    def _current_rows(
        self, table: _TableMetadata, matching: DataFrame | None = None
    ) -> DataFrame:
        rows = self._unhidden(table, matching)
        if table.key:
            rows = rows.filter("_withdrawn IS NULL")
        return rows.drop("_layer", "_withdrawn")


class Transaction:
    """Staged writes that are invisible to the store's readers until committed."""

    def __init__(self, store: TableStore, notes: dict[str, Any]):
        self.store = store
        self.notes = notes
        self.tables: dict[str, _TableMetadata] = {}
        self.forgotten: set[str] = set()
        self.written: list[str] = []

    def forget(self, *names: str) -> None:
        """Drop tables from the manifest."""
        self.forgotten.update(names)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the table with this transaction's writes applied."""
        if name in self.tables:
            return self.store._current_rows(self.tables[name], matching)
        return self.store.read(name, matching)

    def history(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return ``TableStore.history`` with this transaction's writes applied."""
        return self.store._history(
            self.tables.get(name) or self.store._tables[name], lookup_df
        )

    def replace(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table, clustered for lookups by ``key`` if given, and read it back."""
        self.tables[name] = _TableMetadata(
            _schema_to_ddl(rows), [self._write(name, rows, key)], list(key)
        )
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        withdraw: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all stored rows that share a key with ``rows``, and read the written rows back.

        Keys must be non-null but need not be unique: one key may identify a user's whole list. Keys
        in ``withdraw`` have their stored rows deleted even if ``rows`` has no replacement for them.
        """
        existing = self.tables.get(name) or self.store._tables.get(name)
        layers = existing.layers if existing else []
        delta = rows
        if withdraw is not None and layers:
            tombstones = withdraw.select(*key, lit(True).alias("_withdrawn"))
            delta = rows.unionByName(tombstones, allowMissingColumns=True)
        layer = self._write(name, delta.withColumn("_layer", lit(len(layers))), key)
        self.tables[name] = _TableMetadata(
            _schema_to_ddl(rows), [*layers, layer], list(key)
        )
        if len(layers) >= MAX_LAYERS:
            self._compact(name)
        return self.store._current_rows(
            _TableMetadata(_schema_to_ddl(rows), [layer], list(key))
        )

    def _compact(self, name: str) -> None:
        """Merge the delta layers into one, or into the base layer once they reach its size."""
        table = self.tables[name]
        base_layer, *delta_layers = table.layers
        base_size, *delta_sizes = (
            SharedPath(self.store.spark, f"{self.store.folder}/{layer}").size()
            for layer in table.layers
        )
        if sum(delta_sizes) >= base_size:
            self.replace(name, self.read(name), table.key)
        else:
            merged = self.store._unhidden(
                _TableMetadata(table.schema, delta_layers, table.key)
            )
            layer = self._write(name, merged.withColumn("_layer", lit(1)), table.key)
            self.tables[name] = _TableMetadata(
                table.schema, [base_layer, layer], table.key
            )

    def _write(self, name: str, rows: DataFrame, key: Sequence[str]) -> str:
        layer = f"{name}/{self.store.version + 1:010d}-{uuid4().hex[:12]}"
        writer = rows.write
        if key:
            clustered = rows.withColumn(
                "_bucket", _bucket(key[0])
            ).sortWithinPartitions("_bucket")
            writer = clustered.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self.store.folder}/{layer}")
        self.written.append(layer)
        return layer


def _bucket(column: str) -> Column:
    return pmod(F.hash(col(column).cast("string")), lit(_N_BUCKETS))


def _build_bucket_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that cover the keys' buckets and skip the widest gaps."""
    buckets = sorted(
        bucket for (bucket,) in keys.select(_bucket(column)).distinct().collect()
    )
    gaps = sorted(
        sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [*buckets[:1], *(bound for gap in gaps for bound in gap), *buckets[-1:]]
    ranges = (
        f"_bucket >= {low} AND _bucket <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges) or "false")


def _schema_to_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
