"""Tests for full refreshes, resumable refreshes and publishing to an external warehouse."""

import csv
import io
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.publish import (
    BufferedWarehouse,
    IncompleteLoadError,
    external_warehouse_publish,
)
from tallyhouse.plans.refresh import (
    refresh_derived_tables,
    resumable_refresh,
    warehouse_full_refresh,
)
from tallyhouse.plans.reports import PARTICIPANT_REPORT, TRANSACTION_REPORT
from tallyhouse.schemas import RAW_TABLES, TRANSACTIONS
from tallyhouse.sources.warehouse import FileWarehouse, Layer
from tests.support import assert_same_rows, write_snapshot


def parse_in_python(files):
    tables = {table.source_name: [] for table in RAW_TABLES.values()}
    table_by_path = {
        (table.folder_name, table.file_name): table for table in RAW_TABLES.values()
    }
    for file in files:
        table = table_by_path.get((file["folder_name"], file["file_name"]))
        csv_rows = filter(None, csv.reader(io.StringIO(file["content"], newline="")))
        header = [name.lower() for name in next(csv_rows, [])]
        if table and len(set(header)) == len(header):
            for values in csv_rows:
                row = dict(zip(header, values, strict=False))
                tables[table.source_name].append(
                    {name: row.get(name) or None for name in table.columns}
                )
    return tables


def inject_failure(df):
    return df.withColumn(df.columns[0], F.raise_error("planned fault").cast("string"))


def test_reports_are_not_built_after_staging_failure(spark, tmp_path, warehouse):
    snapshot_dir = write_snapshot(tmp_path / "raw")
    Path(snapshot_dir, "raw_transaction.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(Exception, match="raw_transaction.parquet"):
        refresh_derived_tables(snapshot_dir, warehouse)
    assert not Path(warehouse.root, Layer.REPORT).exists()


def test_failed_job_leaves_external_table_unchanged(spark, warehouse):
    buffered_warehouse = BufferedWarehouse(warehouse)
    buffered_warehouse.replace(Layer.RAW, TRANSACTIONS.name, spark.range(2))
    with pytest.raises(Exception, match="planned fault"):
        buffered_warehouse.replace(
            Layer.RAW, TRANSACTIONS.name, inject_failure(spark.range(5))
        )
    assert_same_rows(
        buffered_warehouse.read(Layer.RAW, TRANSACTIONS.name), [(0,), (1,)]
    )


def test_load_raises_on_row_count_mismatch(spark, tmp_path):
    class LossyWarehouse(FileWarehouse):
        def replace(self, layer, table, df):
            return super().replace(layer, table, df.limit(1))

    with pytest.raises(IncompleteLoadError, match="holds 1 rows after a load of 3"):
        BufferedWarehouse(LossyWarehouse(spark, str(tmp_path))).replace(
            Layer.RAW, TRANSACTIONS.name, spark.range(3)
        )
