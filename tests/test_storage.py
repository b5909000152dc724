"""Tests for keyed tables, published outputs and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from sessionmill.sources import catalog, filesystem, outputs, scratch
from sessionmill.sources.tables import ConcurrentWriteError, KeyedTable, TableSpec
from tests.support import make_df, collect_rows, collect_column

STOCK_LAYOUT = TableSpec(
    "item string, amount bigint, revision bigint, shop string",
    key=("item", "shop"),
    partition="shop",
    present="amount > 0",
)


def make_stock_df(spark, *rows):
    return make_df(spark, rows, "item string, shop string, amount bigint")


def read_amounts_by_item(table: KeyedTable) -> dict:
    return dict(
        collect_rows(
            table.spark.sql(f"SELECT item, amount FROM {table.database}.{table.name}")
        )
    )


@pytest.fixture
def table(spark, database, tmp_path) -> KeyedTable:
    catalog.create_database(spark, database, str(tmp_path / "it's a folder"))
    table = KeyedTable(spark, database, "stock", STOCK_LAYOUT)
    table.upsert_revision(
        make_stock_df(spark, ("a", "x", 1), ("b", None, 2), ("c", "x", 3))
    )
    table.upsert_revision(
        make_stock_df(spark, ("b", None, 5), ("c", "x", 0), ("d", "y", 4))
    )
    return table


def test_upsert_inserts_updates_and_deletes(table):
    assert read_amounts_by_item(table) == {"a": 1, "b": 5, "d": 4}
    assert collect_column(
        table.current().filter(table.in_partitions([None, "y"])), "item"
    ) == ["b", "d"]


def test_replaying_old_revision_leaves_current_rows_unchanged(spark, table):
    table.upsert_revision(
        make_stock_df(spark, ("a", "x", 1), ("b", None, 2), ("c", "x", 3)), 0
    )
    assert read_amounts_by_item(table) == {"a": 1, "b": 5, "d": 4}


def test_compaction_preserves_data_and_table_stays_writable(spark, table):
    table.compact()
    assert table.history().count() == 3
    table.upsert_revision(make_stock_df(spark, ("b", None, 6)))
    assert read_amounts_by_item(table) == {"a": 1, "b": 6, "d": 4}
    assert len(outputs.list_superseded_runs(spark, table.folder)) == 1


def test_upsert_succeeds_after_compaction_by_another_writer(spark, table):
    KeyedTable(spark, table.database, "stock", STOCK_LAYOUT).compact()
    table.upsert_revision(make_stock_df(spark, ("e", "z", 7)))
    assert read_amounts_by_item(table) == {"a": 1, "b": 5, "d": 4, "e": 7}


def test_compaction_aborts_on_concurrent_write(spark, table, monkeypatch):
    writer = KeyedTable(spark, table.database, "stock", STOCK_LAYOUT)
    write_parquet = DataFrameWriter.parquet

    def write_with_concurrent_upsert(*args, **kwargs):
        write_parquet(*args, **kwargs)
        writer.upsert_revision(make_stock_df(spark, ("e", "z", 7)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert read_amounts_by_item(table) == {"a": 1, "b": 5, "d": 4, "e": 7}


def test_table_is_recovered_after_catalog_entries_are_dropped(spark, table):
    spark.sql(f"DROP VIEW {table.database}.stock")
    spark.sql(f"DROP TABLE {table.database}.stock_history_1")
    assert read_amounts_by_item(
        KeyedTable(spark, table.database, "stock", STOCK_LAYOUT)
    ) == {"a": 1, "b": 5, "d": 4}


def test_failed_run_keeps_previous_output_published_and_deletes_nothing(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    outputs.publish(spark.range(3), output_dir)
    with pytest.raises(RuntimeError), outputs.new_run(spark, output_dir) as run_dir:
        spark.range(9).write.parquet(run_dir)
        raise RuntimeError("stopped")
    assert outputs.read_published(spark, output_dir).count() == 3

    outputs.publish(spark.range(1), output_dir)
    assert outputs.read_published(spark, output_dir).count() == 1
    assert [
        outputs.run_number(run_dir)
        for run_dir in outputs.list_superseded_runs(spark, output_dir)
    ] == [1, 2]
    assert (tmp_path / "notes.txt").exists()


def test_reading_unpublished_output_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        outputs.read_published(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_materialized_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(5)) as materialized_df:
        assert materialized_df.count() == 5
    assert not any(
        filesystem.has_match(spark, path) for path in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_requires_explicit_warehouse_dir():
    conf = {"spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse"}
    session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        catalog.create_database(session, "logs")


def test_iterate_until_keeps_only_last_checkpoint(spark):
    checkpoint_files = []

    def should_stop(df) -> bool:
        checkpoint_files.append(df.inputFiles()[0])
        return len(checkpoint_files) == 3

    result_df = scratch.iterate_until(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), should_stop
    )
    assert collect_rows(result_df) == [(2,)]
    assert [filesystem.has_match(spark, file) for file in checkpoint_files] == [
        False,
        False,
        True,
    ]


def test_key_lookup_scans_similar_row_count_in_10x_larger_table(spark, database):
    spec = TableSpec("item string, revision bigint", key=("item",), cluster="item")

    def make_items_df(num_rows: int):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "md5(string(id)) AS item"
        )

    def count_scanned_rows(table_size: int) -> int:
        table = KeyedTable(spark, database, f"items_{table_size}", spec)
        table.upsert_revision(make_items_df(table_size))
        matched_df = table.matching(make_items_df(15))
        assert len(matched_df.collect()) == 15
        plan = matched_df._jdf.queryExecution().executedPlan().executedPlan().plan()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert (
        count_scanned_rows(1_000_000)
        <= 1.5 * count_scanned_rows(100_000)
        <= 1.5 * 30_000
    )
