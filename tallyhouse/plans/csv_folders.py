"""Load the raw layer from a full export: a directory tree with one CSV file of any size per table.

A table's path may also be a directory of the same name containing multiple part files.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ingest import compute_table_stats
from tallyhouse.schemas import EVENTS, RAW_TABLES, RawTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import (
    Layer,
    Source,
    Target,
    Warehouse,
    open_target,
    read_raw,
)

log = logging.getLogger(__name__)


def load_csv_folder(folder: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the seven raw tables from their configured paths under `folder`, and return the stored tables.

    All files are validated first, so a missing or invalid file leaves every table unchanged. Each table gets the
    columns in its schema, with any others stored in `EXTRA_CELLS`.
    """
    spark = warehouse.spark

    def read_table(table: RawTable, scratch: ScratchSpace) -> DataFrame:
        df = read_csv(
            spark, f"{folder}/{table.file_path}", list(table.columns), scratch
        )
        log.info("schema of %s: %s", table.file_path, df.schema.simpleString())
        return df

    with ScratchSpace(spark, "csv-lines") as scratch:
        dfs = run_concurrently(
            spark,
            {
                name: partial(read_table, table, scratch)
                for name, table in RAW_TABLES.items()
            },
        )
        return run_concurrently(
            spark,
            {
                name: partial(warehouse.replace, Layer.RAW, name, dfs[name])
                for name in dfs
            },
        )


def ingest_csv_folder(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Overwrite the seven raw tables from a CSV folder, and return record, distinct ID and non-null cell counts."""
    return compute_table_stats(load_csv_folder(source, open_target(spark, target)))


def export_table(
    spark: SparkSession, source: Source, folder: str, table: RawTable
) -> str:
    """Write a raw table as CSV to its configured path under `folder`, overwriting existing data, and return the path."""
    output_path = f"{folder}/{table.file_path}"
    write_csv(read_raw(spark, source, table), output_path)
    return output_path


def export_csv_folder(spark: SparkSession, source: Source, folder: str) -> None:
    """Write all seven raw tables under `folder` in the platform's export layout, for sharing or archiving."""
    export_jobs = {
        name: partial(export_table, spark, source, folder, table)
        for name, table in RAW_TABLES.items()
    }
    run_concurrently(spark, export_jobs)


def csv_table_roundtrip(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the events table as CSV files under `folder`, and return the re-ingested data.

    Events contain the platform's hardest text to parse. All values are preserved, except that empty strings become null.
    """
    with ScratchSpace(spark, "csv-roundtrip") as scratch:
        export_path = export_table(
            spark, source, folder or scratch.new_location(), EVENTS
        )
        return materialize(
            read_csv(spark, export_path, list(EVENTS.columns), scratch).select(
                *EVENTS.columns
            ),
            "events",
        )
