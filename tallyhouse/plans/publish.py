"""Publish the warehouse to an external service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.refresh import compute_control_totals, refresh_derived_tables
from tallyhouse.schemas import RAW_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace, new_scratch_dir
from tallyhouse.sources.warehouse import (
    ConnectorWarehouse,
    Layer,
    Source,
    Target,
    Warehouse,
    read_raw,
)


class IncompleteLoadError(RuntimeError):
    """Raised when the target table's row count differs from the number of rows written."""


class BufferedWarehouse(Warehouse):
    """Buffers writes to another warehouse in temporary storage and validates the row count of each load.

    Many connectors truncate a table before any new rows are computed, and write duplicates when a task is retried.
    The new data is fully materialized in shared storage before the target table is modified, so a failed computation
    leaves that table unchanged. A load that drops or duplicates rows raises an error.
    """

    def __init__(self, service: Warehouse) -> None:
        super().__init__(service.spark)
        self._service = service

    def read(self, layer: Layer, table: str) -> DataFrame:
        return self._service.read(layer, table)

    def replace(self, layer: Layer, table: str, df: DataFrame) -> DataFrame:
        with ScratchSpace(self.spark, "load") as scratch:
            buffered_df = scratch.keep(df)
            stored_df = self._service.replace(layer, table, buffered_df)
            expected_count = buffered_df.count()
            actual_count = stored_df.count()
        if actual_count != expected_count:
            raise IncompleteLoadError(
                f"{layer}.{table} holds {actual_count} rows after a load of {expected_count}"
            )
        return stored_df


def external_warehouse_publish(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the raw, staging and report tables in an external service, and return control totals read from it.

    `target` is normally a `ConnectorWarehouse`. Given a directory, the job simulates the load using Spark's Parquet
    source instead of the connector. Each layer is built from the previous layer as stored in the service.
    """
    if not isinstance(target, Warehouse):
        folder = target or new_scratch_dir(spark, "rehearsal")
        target = ConnectorWarehouse(
            spark,
            "parquet",
            table_option="path",
            table_pattern=folder + "/{layer}/{table}",
        )
    warehouse = BufferedWarehouse(target)

    def publish_raw(name: str) -> DataFrame:
        return warehouse.replace(
            Layer.RAW, name, read_raw(spark, source, RAW_TABLES[name])
        )

    raw_tables = run_concurrently(
        spark, {name: partial(publish_raw, name) for name in RAW_TABLES}
    )
    return compute_control_totals(
        {Layer.RAW: raw_tables, **refresh_derived_tables(warehouse, warehouse)}
    )
