"""Test warehouse transactions, published tables and views, and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reviewlake import cli
from reviewlake.operators.views import View, quote_sql_string
from reviewlake.plans import upkeep
from reviewlake.storage import files
from reviewlake.storage.scratch import materialize, get_shared_folder
from reviewlake.storage.warehouse import ConcurrentWriteError, Warehouse
from tests.rows import create_df
from tests.support import assert_same_rows, expect_crash_before_commit, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows).coalesce(1)


def test_transaction_is_atomic(warehouse, pairs):
    warehouse.save("a.one", pairs(("k", 1)))
    with expect_crash_before_commit(), warehouse.transaction() as tx:
        tx.replace("a.one", pairs(("k", 2)))
        tx.replace("a.two", pairs(("k", 2)))
        assert collect_tuples(tx.read("a.one")) == [("k", 2)]
        assert collect_tuples(warehouse.read("a.one")) == [("k", 1)]
    assert collect_tuples(warehouse.read("a.one")) == [("k", 1)]
    with pytest.raises(LookupError):
        warehouse.read("a.two")


def test_query_can_overwrite_its_source_table(warehouse, pairs):
    original_df = warehouse.save("a.t", pairs(("k", 1)))
    warehouse.save("a.t", original_df.selectExpr("key", "value + 1 AS value"))
    assert (collect_tuples(original_df), collect_tuples(warehouse.read("a.t"))) == (
        [("k", 1)],
        [("k", 2)],
    )


def test_snapshot_resolves_latest_version_after_each_commit(warehouse):
    for version in range(10):
        assert warehouse.snapshot().version == version
        with warehouse.transaction() as tx:
            tx.claim_batch("job", version)


def test_concurrent_write_conflict_rejects_later_commit(warehouse, pairs):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as stale_tx:
        stale_tx.replace("a.t", pairs(("slow", 1)))
        warehouse.save("a.t", pairs(("fast", 1)))
    assert collect_tuples(warehouse.read("a.t")) == [("fast", 1)]


def test_upsert_replaces_rows_without_rewriting_files(warehouse, pairs):
    with warehouse.transaction() as tx:
        tx.append("a.t", pairs(("a", 1)))
        tx.append(
            "a.t", pairs(("b", 1), ("c", 1), (None, 1)).repartitionByRange(3, "key")
        )
    original_files = set(warehouse.read("a.t").inputFiles())
    with warehouse.transaction() as tx:
        tx.upsert("a.t", pairs((None, 2), ("d", 2)), ["key"])
    assert_same_rows(
        warehouse.read("a.t"), [("a", 1), ("b", 1), ("c", 1), (None, 2), ("d", 2)]
    )
    assert original_files < set(warehouse.read("a.t").inputFiles())
    with warehouse.transaction() as tx:
        tx.upsert("a.t", pairs(("b", 3), ("d", 3)), ["key"])
    assert_same_rows(
        warehouse.read("a.t"), [("a", 1), ("b", 3), ("c", 1), (None, 2), ("d", 3)]
    )


def test_append_new_skips_existing_keys(warehouse, pairs):
    warehouse.save("a.t", pairs(("a", 1)))
    with warehouse.transaction() as tx:
        assert collect_tuples(
            tx.append_new("a.t", pairs(("a", 2), ("b", 2)), ["key"])
        ) == [("b", 2)]
    assert_same_rows(warehouse.read("a.t"), [("a", 1), ("b", 2)])


def test_append_adds_columns_but_rejects_type_changes(spark, warehouse, pairs):
    warehouse.save("a.t", pairs(("a", 1)))
    with warehouse.transaction() as tx:
        tx.append("a.t", create_df(spark, "extra boolean, key string", [(True, "b")]))
        with pytest.raises(ValueError, match="value is int"):
            tx.append("a.t", create_df(spark, "value string", [("x",)]))
    assert_same_rows(warehouse.read("a.t"), [("a", 1, None), ("b", None, True)])


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 2)
    large_df = spark.range(5_000, numPartitions=1).selectExpr(
        "string(id) AS key", "hash(id) AS value"
    )
    [large_file] = warehouse.save("a.t", large_df).inputFiles()
    for key, value in [("1", 1), ("2", 2), ("1", 3), ("3", 4)]:
        with warehouse.transaction() as tx:
            tx.upsert("a.t", pairs((key, value)), ["key"])
    upkeep.merge_small_folders(warehouse, small_bytes=10_000)
    df = warehouse.read("a.t")
    table = warehouse.snapshot().tables["a.t"]
    assert_same_rows(
        df.filter("key IN ('1', '2', '3')"), [("1", 3), ("2", 2), ("3", 4)]
    )
    assert df.count() == 5_000 and large_file in df.inputFiles()
    assert len(table.paths) == 2 and len(table.removed.paths) <= 2


def test_appends_are_not_compacted_until_upkeep_runs(warehouse, pairs):
    rows = [("k", i) for i in range(25)]
    with warehouse.transaction() as tx:
        for row in rows:
            tx.append("a.t", pairs(row))
    assert len(tx.tables["a.t"].paths) == len(rows)
    for _ in range(2):
        assert cli.main(["upkeep", "--warehouse", warehouse.location]) == 0
    snapshot = warehouse.snapshot()
    assert len(snapshot.tables["a.t"].paths) == 1
    assert (snapshot.version, snapshot.marks) == (tx.version + 2, tx.marks)
    assert_same_rows(snapshot.read("a.t"), rows)


def test_write_split_routes_each_row_to_exactly_one_output(spark, warehouse, pairs):
    with warehouse.transaction() as tx:
        df = pairs(("a", 1), ("b", 2), ("c", None))
        matched, unmatched = tx.write_split("a.t", df, F.col("value") < 2)
        empty, _ = tx.write_split("a.t", df, F.lit(False))
    assert_same_rows(matched.read(spark), [("a", 1)])
    assert_same_rows(unmatched.read(spark), [("b", 2), ("c", None)])
    assert_same_rows(empty.read(spark), [])


def test_batch_claim_persists_only_on_commit(warehouse):
    with expect_crash_before_commit(), warehouse.transaction() as tx:
        assert tx.claim_batch("job", 0)
    with warehouse.transaction() as tx:
        assert tx.claim_batch("job", 0)
    with warehouse.transaction() as tx:
        assert not tx.claim_batch("job", 0)
        assert tx.claim_batch("job", 1) and tx.claim_batch("other", 0)


def test_published_views_reflect_commits_from_any_session(spark, warehouse, pairs):
    key = "it's \\ ${spark.app.name} {x}"
    view = View(
        "bronze.t",
        ["value"],
        f"key = {quote_sql_string(key)}",
        descending=["value"],
        limit=2,
    )
    with warehouse.transaction() as tx:
        tx.replace("bronze.t", pairs((key, 1), (key, None), ("other", 9)))
        tx.views["silver.v"] = view
    new_session_warehouse = Warehouse(spark.newSession(), warehouse.location)
    for reader in (warehouse, new_session_warehouse):
        assert collect_tuples(reader.published("silver.v")) == [(1,), (None,)]

    with new_session_warehouse.transaction() as tx:
        tx.upsert(
            "bronze.t",
            create_df(tx.spark, "key string, value int", [(key, 2)]),
            ["key"],
        )
    assert collect_tuples(warehouse.published("silver.v")) == [(2,)]
    assert_same_rows(warehouse.published("bronze.t"), [(key, 2), ("other", 9)])


def test_warehouses_with_same_folder_name_are_isolated(spark, tmp_path, pairs):
    warehouses = {
        region: Warehouse(spark, f"{tmp_path}/{region}/shop") for region in ("eu", "us")
    }
    for region, warehouse in warehouses.items():
        with warehouse.transaction() as tx:
            tx.replace("bronze.t", pairs((region, 1)))
            tx.views["silver.v"] = View("bronze.t", ["key"])
    assert [
        collect_tuples(warehouse.published("silver.v"))
        for warehouse in warehouses.values()
    ] == [[("eu",)], [("us",)]]


def test_staged_files_stay_in_shared_folder_until_transaction_ends(
    spark, warehouse, pairs
):
    materialized_path = files.qualify_path(
        spark, materialize(pairs(("k", 1))).inputFiles()[0]
    )
    with warehouse.transaction() as tx:
        staged_path = files.qualify_path(
            spark, tx.stage(pairs(("k", 1))).inputFiles()[0]
        )
    for path in (materialized_path, staged_path):
        assert Path(path).is_relative_to(
            files.qualify_path(spark, get_shared_folder(spark))
        )
    assert files.exists(spark, materialized_path) and not files.exists(
        spark, staged_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
