"""Tests for the shuffle cost of reading a table with multiple layers."""

from matinee.sources.store import TableStore
from tests.support import collect_rows, settings, work_done


def test_lookup_shuffles_each_stored_row_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    pairs_df = spark.range(5000).selectExpr(
        "string(id % 50) AS user_id", "string(id) AS item_id"
    )
    for version in range(3):
        with store.transaction() as txn:
            txn.upsert(
                "ratings",
                pairs_df.selectExpr("*", f"{version} AS version"),
                pairs_df.columns,
            )
    users_df = spark.range(50).selectExpr("string(id) AS user_id")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        work_done(spark, tmp_path / "events") as metrics,
    ):
        totals = collect_rows(
            store.read("ratings", matching=users_df).groupBy("user_id").sum("version")
        )
    assert dict(totals) == {str(user): 200 for user in range(50)}
    assert metrics["shuffled"] < 16_000
