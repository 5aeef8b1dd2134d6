"""Tests for TableStore and materialized intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matinee.sources import store as store_module
from matinee.sources.scratch import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_scope,
    replace_materialized,
)
from matinee.sources.store import TableStore
from tests.support import create_df, collect_rows

SCHEMA = "key STRING, value BIGINT"


def test_interrupted_transaction_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("first", create_df(spark, [("a", 1)], SCHEMA), step=1)
    with pytest.raises(KeyboardInterrupt), store.transaction(step=2) as txn:
        txn.upsert("first", create_df(spark, [("a", 2)], SCHEMA), ["key"])
        txn.replace("second", create_df(spark, [("b", 2)], SCHEMA))
        assert collect_rows(txn.read("first")) == [("a", 2)]
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert collect_rows(reader.read("first")) == [("a", 1)]
        assert "second" not in reader and reader.notes == {"step": 1}


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    snapshot_df = store.publish(
        "lists", create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA)
    )
    with store.transaction() as txn:
        delete_keys_df = create_df(spark, [("a",), ("b",)], "key STRING")
        upserted_df = txn.upsert(
            "lists", create_df(spark, [("a", 5)], SCHEMA), ["key"], delete_keys_df
        )
    assert collect_rows(upserted_df) == [("a", 5)]
    assert collect_rows(store.read("lists")) == [("a", 5), ("c", 4)]
    assert snapshot_df.count() == 4


@pytest.mark.parametrize("n_rows", [4, 20_000], ids=["small_table", "large_table"])
def test_compaction_merges_layers_without_rewriting_large_base(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    store = TableStore(spark, str(tmp_path))
    expected = {str(key): key for key in range(n_rows)}
    store.publish("table", create_df(spark, expected.items(), SCHEMA).coalesce(1))
    (base_layer,) = store.paths("table")
    for value, (key, deleted_key) in enumerate(["01", "a2", "10", "ba", "03"]):
        with store.transaction() as txn:
            delete_keys_df = create_df(spark, [(deleted_key,)], "key STRING")
            txn.upsert(
                "table",
                create_df(spark, [(key, -value)], SCHEMA),
                ["key"],
                delete_keys_df,
            )
        expected[key] = -value
        del expected[deleted_key]
        assert sorted(collect_rows(store.read("table"))) == sorted(expected.items())
        assert len(store.paths("table")) <= 2
    assert (base_layer in store.paths("table")) == (n_rows > 4)


def test_lookup_returns_all_matches_across_any_number_of_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(str(key), key) for key in range(20_000)]
    store.publish("table", create_df(spark, rows, SCHEMA), ["key"])
    for expected in ([], rows[:1], rows[::7]):
        matched_df = store.read(
            "table", matching=create_df(spark, expected, SCHEMA).select("key")
        )
        assert sorted(collect_rows(matched_df)) == sorted(expected)


def test_writer_deletes_only_its_own_expired_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 2)
    TableStore(spark, str(tmp_path)).publish(
        "table", create_df(spark, [("earlier run", 0)], SCHEMA)
    )
    (tmp_path / "table" / "notes.txt").write_text("somebody else's")
    existing_paths = set(tmp_path.rglob("*"))
    stale_store = TableStore(spark, str(tmp_path))

    store = TableStore(spark, str(tmp_path))
    store.publish("lasting", create_df(spark, [("kept", 1)], SCHEMA))
    for value in range(5):
        store.publish("table", create_df(spark, [("a", value)], SCHEMA))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert (
        len(list(tmp_path.glob("table/0*")))
        == len(list(tmp_path.glob("_versions/0*")))
        == 3
    )
    assert collect_rows(store.read("lasting").union(store.read("table"))) == [
        ("a", 4),
        ("kept", 1),
    ]
    with pytest.raises(FileExistsError):
        stale_store.publish("table", create_df(spark, [], SCHEMA))


def test_replace_materialized_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediate_df = replace_materialized(source_df, source_df.filter("id > 0"))
    intermediate_file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
    assert (
        replace_materialized(intermediate_df, intermediate_df.filter("id > 1")).count()
        == 1
    )
    assert source_df.count() == 3 and not intermediate_file.exists()


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish("table", create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.publish("table", create_df(spark, [("a", 2)], SCHEMA))
    assert collect_rows(TableStore(spark, str(tmp_path)).read("table")) == [("a", 1)]


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = [
            get_first_input_file(df)
            for df in materialize_all(spark.range(3), spark.range(4))
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "output")
