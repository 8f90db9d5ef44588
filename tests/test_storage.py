"""Tests for file warehouses, keyed tables and scratch directories."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import filesystem
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import ScratchSpace, new_scratch_dir
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    FileWarehouse,
    Layer,
    IncompleteTableError,
)
from tests.support import assert_same_rows, make_df


def test_reading_uncommitted_table_raises(spark, warehouse):
    warehouse.replace(Layer.REPORT, "numbers", spark.range(3))
    Path(warehouse.location(Layer.REPORT, "numbers"), "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        warehouse.read(Layer.REPORT, "numbers")


def test_add_batch_overwrites_batch_with_same_id(spark, warehouse):
    for batch_id, bounds in [(0, (0, 2)), (1, (5, 6)), (1, (7, 8))]:
        warehouse.add_batch(Layer.AUDIT, "numbers", spark.range(*bounds), batch_id)
    assert_same_rows(warehouse.read(Layer.AUDIT, "numbers"), [(0,), (1,), (7,)])


def test_file_warehouse_rejects_untyped_formats(spark, tmp_path):
    with pytest.raises(ValueError, match="column types"):
        FileWarehouse(spark, str(tmp_path), "csv")


def test_read_skips_uncommitted_batches(spark, warehouse):
    for batch_id in (0, 1):
        warehouse.add_batch(
            Layer.AUDIT, "numbers", spark.range(batch_id, batch_id + 1), batch_id
        )
    Path(
        warehouse.location(Layer.AUDIT, "numbers"), "batch-0000000001", "_SUCCESS"
    ).unlink()
    assert_same_rows(warehouse.read(Layer.AUDIT, "numbers"), [(0,)])


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    for target in (warehouse, CatalogWarehouse(spark, "failing_")):
        target.replace(Layer.REPORT, "numbers", spark.range(1))
        with pytest.raises(Exception, match="planned fault"):
            target.replace(
                Layer.REPORT,
                "numbers",
                spark.range(9).filter("id < 8 OR raise_error('planned fault')"),
            )
        assert_same_rows(target.read(Layer.REPORT, "numbers"), [(0,)])


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, expected = Random(1), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], "coalesce(ascii(key) % 4, 0)")
    for step in range(8):
        *upserted_keys, deleted_key = rng.sample([None, *"abcde"], 3)
        rows = [(key, step) for key in upserted_keys]
        table.upsert(
            make_df(spark, "key string, step int", [*rows, (deleted_key, None)]),
            delete_if=F.isnull("step"),
        )
        expected.pop(deleted_key, None)
        expected.update(rows)
        assert_same_rows(table.read(), expected.items())


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id % 3")
    table.upsert(spark.range(6).withColumn("value", F.lit(0)))
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("part=[12]/*.parquet")
    }
    for file in unaffected_files:
        file.write_text("made up for the test: reading this would fail")
    table.upsert(make_df(spark, "id long, value int", [(3, 1), (6, 1)]))

    assert (
        set(tmp_path.glob("part=[12]/*.parquet")) == unaffected_files.keys()
        and len(unaffected_files) == 2
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert_same_rows(table.read(), [(i, int(i in (3, 6))) for i in range(7)])


def test_labelled_upsert_is_idempotent_when_retried_after_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1).withColumn("total", F.lit(0)))
    for _ in range(2):
        table.upsert(
            table.read().withColumn("total", F.col("total") + 1), label="add one"
        )
        (applied_marker,) = tmp_path.glob("_applied/*.json")
        applied_marker.unlink()
    assert_same_rows(table.read(), [(0, 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1), label="first")
    with pytest.raises(Exception, match="planned fault"):
        table.upsert(
            spark.range(1, 9).filter(
                F.assert_true(F.col("id") < 8, "planned fault").isNull()
            ),
            label="second",
        )
    assert table.has_applied("first") and not table.has_applied("second")
    assert_same_rows(table.read(), [(0,)])


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    filesystem.create_json(spark, path, {"run": 1})
    with pytest.raises(FileExistsError):
        filesystem.create_json(spark, path, {"run": 2})
    assert filesystem.read_json(spark, path) == {"run": 1}


def test_scratch_space_writes_to_checkpoint_dir_and_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark, "test") as scratch:
        assert all(
            str(checkpoint_dir) in file
            for file in scratch.keep(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_new_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "test")
