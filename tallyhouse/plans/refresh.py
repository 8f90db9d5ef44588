"""Rebuild the whole warehouse, layer by layer.

Tables within a layer are written concurrently. A layer starts only after the previous one has completed, so no job
reads the output of a failed upstream job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_by_name
from tallyhouse.plans.csv_folders import load_csv_folder
from tallyhouse.plans.ingest import load_raw_tables
from tallyhouse.plans.reports import REPORTS, TRANSACTION_REPORT, Report
from tallyhouse.plans.staging import stage_table
from tallyhouse.plans.views import define_views
from tallyhouse.schemas import RAW_TABLES, TRANSACTIONS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import filesystem
from tallyhouse.sources.deliveries import read_deliveries
from tallyhouse.sources.warehouse import (
    Layer,
    Source,
    Target,
    IncompleteTableError,
    Warehouse,
    open_target,
)

log = logging.getLogger(__name__)

VIEW_LAYER = "view"

# The column to sum in each output with monetary amounts, used as a control total across layers.
_AMOUNT_COLUMNS = {
    (Layer.STAGING, TRANSACTIONS.name): "amount_paid",
    (Layer.REPORT, TRANSACTION_REPORT.name): "amount_paid",
    (VIEW_LAYER, "learner_transaction_summary"): "total_amount_spent",
    (VIEW_LAYER, "product_contribution_summary"): "total_revenue",
}

type Job = Callable[[], DataFrame]


def build_derived_table_jobs(
    source: Source, warehouse: Warehouse, reports: Sequence[Report] = REPORTS
) -> dict[Layer, dict[str, Job]]:
    """Return the jobs that build staging tables and reports from the raw tables of `source`, by layer in execution order."""
    return {
        Layer.STAGING: {
            name: partial(stage_table, warehouse.spark, source, warehouse, table)
            for name, table in RAW_TABLES.items()
        },
        Layer.REPORT: {
            report.name: partial(report.refresh, warehouse, warehouse)
            for report in reports
        },
    }


def refresh_derived_tables(
    source: Source, warehouse: Warehouse
) -> dict[Layer, dict[str, DataFrame]]:
    """Overwrite all staging tables and reports, and return the stored tables keyed by layer and name."""
    return {
        layer: run_concurrently(warehouse.spark, jobs)
        for layer, jobs in build_derived_table_jobs(source, warehouse).items()
    }


def compute_control_totals(outputs: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return one row per output with its row count and total amount, if any. `outputs` is keyed by layer and name."""
    return union_by_name(
        df.select(
            F.lit(str(layer)).alias("layer"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.sum(_AMOUNT_COLUMNS.get((layer, name), F.lit(None).cast("double"))).alias(
                "amount_total"
            ),
        )
        for layer, tables in outputs.items()
        for name, df in tables.items()
    )


def warehouse_full_refresh(
    spark: SparkSession,
    source: str,
    target: Target = None,
    storage_format: str = "parquet",
) -> DataFrame:
    """Rebuild raw tables, staging tables, reports and views from the delivered files, and return control totals."""
    warehouse = open_target(spark, target, storage_format)
    return _rebuild_downstream(
        load_raw_tables(read_deliveries(spark, source), warehouse.replace), warehouse
    )


def refresh_from_csv_folder(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild raw tables, staging tables, reports and views from a folder of CSV files, and return control totals."""
    warehouse = open_target(spark, target)
    return _rebuild_downstream(load_csv_folder(source, warehouse), warehouse)


def _rebuild_downstream(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    derived_tables = refresh_derived_tables(warehouse, warehouse)
    return compute_control_totals(
        {Layer.RAW: raw_tables, **derived_tables, VIEW_LAYER: define_views(warehouse)}
    )


class ResumableRefresh:
    """A refresh of staging tables and reports that can be interrupted and resumed by another process.

    The `journal` directory records each run and holds a completion marker for each fully written table. A later run
    with the same journal skips completed tables. Use a new journal to refresh from new raw data.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        journal: str,
        reports: Sequence[Report] = REPORTS,
    ) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._journal = journal.rstrip("/")
        self._jobs = build_derived_table_jobs(source, warehouse, reports)

    def run(self) -> DataFrame:
        """Write all pending tables, and return one row per table with its row count and the run that wrote it."""
        run_number = self._record_run()
        for layer, jobs in self._jobs.items():
            pending_jobs = {
                table: partial(self._write, layer, table, job, run_number)
                for table, job in jobs.items()
                if self.written_by(layer, table) is None
            }
            log.info(
                "run %d: %d of %d %s tables to write",
                run_number,
                len(pending_jobs),
                len(jobs),
                layer,
            )
            run_concurrently(self._spark, pending_jobs)
        return union_by_name(
            self._describe(layer, table)
            for layer, jobs in self._jobs.items()
            for table in jobs
        )

    def written_by(self, layer: Layer, table: str) -> int | None:
        """Return the number of the run that completed the table, or None if it is still pending."""
        marker_path = self._table_record(layer, table)
        return (
            filesystem.read_json(self._spark, marker_path)["run"]
            if filesystem.exists(self._spark, marker_path)
            else None
        )

    def read(self, layer: Layer, table: str) -> DataFrame:
        """Read a table completed by this refresh. Raise `IncompleteTableError` otherwise, even if the table exists."""
        if self.written_by(layer, table) is None:
            raise IncompleteTableError(
                f"{layer}.{table} has not been finished by this refresh"
            )
        return self._warehouse.read(layer, table)

    def _write(self, layer: Layer, table: str, job: Job, run_number: int) -> None:
        job()
        filesystem.create_json(
            self._spark, self._table_record(layer, table), {"run": run_number}
        )

    def _record_run(self) -> int:
        latest_run_path = filesystem.find_last_glob_match(
            self._spark, f"{self._journal}/run-*.json"
        )
        run_number = (
            filesystem.read_json(self._spark, latest_run_path)["run"] + 1
            if latest_run_path
            else 1
        )
        filesystem.create_json(
            self._spark,
            f"{self._journal}/run-{run_number:06d}.json",
            {"run": run_number},
        )
        return run_number

    def _table_record(self, layer: Layer, table: str) -> str:
        return f"{self._journal}/finished-{layer}.{table}.json"

    def _describe(self, layer: Layer, table: str) -> DataFrame:
        return self.read(layer, table).select(
            F.lit(str(layer)).alias("layer"),
            F.lit(table).alias("table_name"),
            F.lit(self.written_by(layer, table)).alias("written_by_run"),
            F.count("*").alias("row_count"),
        )


def resumable_refresh(
    spark: SparkSession, source: Source, target: Target, journal: str
) -> DataFrame:
    """Start a refresh of staging tables and reports, or resume the interrupted one recorded in the `journal` directory."""
    return ResumableRefresh(source, open_target(spark, target), journal).run()
