"""Warehouse storage backends: a file system, a Spark catalog or an external service.

Jobs address a table by layer and name, independently of the backend.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from enum import StrEnum
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import quoted
from tallyhouse.schemas import RAW_TABLES, RawTable
from tallyhouse.session import apply_time_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import ScratchSpace, new_scratch_dir

log = logging.getLogger(__name__)


class Layer(StrEnum):
    """A warehouse layer. Data flows from raw through staging to report; audit holds quarantined data."""

    RAW = "raw"
    STAGING = "staging"
    REPORT = "report"
    AUDIT = "audit"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, is still being written, or was left incomplete by a failed write."""


class TableSource(ABC):
    """Base class for backends that can read tables."""

    def __init__(self, spark: SparkSession) -> None:
        apply_time_settings(spark)
        self.spark = spark

    @abstractmethod
    def read(self, layer: Layer, table: str) -> DataFrame:
        """Read the current contents of a table."""

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a temporary view. `query` references staging tables as ``{table}``."""
        inputs = {
            table: self.read(Layer.STAGING, table)
            for table in _get_referenced_tables(query)
        }
        self.spark.sql(query, **inputs).createOrReplaceTempView(name)
        return self.spark.table(name)


class Warehouse(TableSource):
    """Base class for backends that can read and overwrite tables."""

    @abstractmethod
    def replace(self, layer: Layer, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored table."""


class RawSnapshot(TableSource):
    """A directory containing a snapshot of each raw table as ``<source name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def location(self, table: str) -> str:
        """Return the file or directory path of a raw table."""
        return f"{self.folder}/{RAW_TABLES[table].source_name if table in RAW_TABLES else table}.parquet"

    def read(self, layer: Layer, table: str) -> DataFrame:
        if layer is not Layer.RAW:
            raise ValueError(f"a snapshot folder has no {layer} tables")
        return self.spark.read.parquet(self.location(table))


class FileWarehouse(Warehouse):
    """A warehouse that stores tables at ``<root>/<layer>/<table>`` in a self-describing format such as Parquet or ORC.

    New data is written under ``<root>/_incoming`` and moved into place only once the write completes. The previous
    version is archived under ``<root>/_replaced``.
    """

    def __init__(
        self, spark: SparkSession, root: str, storage_format: str = "parquet"
    ) -> None:
        if storage_format.lower() in ("csv", "json", "text", "xml"):
            raise ValueError(
                f"{storage_format} files would lose the declared column types"
            )
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.storage_format = storage_format

    def location(self, layer: Layer, table: str) -> str:
        """Return the directory path of a table."""
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: Layer, table: str) -> DataFrame:
        location = self.location(layer, table)
        if filesystem.find_last_glob_match(
            self.spark, location + "/{_SUCCESS,_spark_metadata}"
        ):
            return self.spark.read.load(location, self.storage_format)
        if (keyed_table := KeyedTable(self.spark, location)).exists():
            return keyed_table.read()
        if markers := filesystem.matches(self.spark, f"{location}/batch-*/_SUCCESS"):
            return self.spark.read.load(
                [marker.removesuffix("/_SUCCESS") for marker in markers],
                self.storage_format,
            )
        raise IncompleteTableError(
            f"{layer}.{table} is missing or not completely written"
        )

    def replace(self, layer: Layer, table: str, df: DataFrame) -> DataFrame:
        location = self.location(layer, table)
        attempt_id = (
            f"{layer}/{table}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        temp_path = f"{self.root}/_incoming/{attempt_id}"
        df.write.save(
            temp_path, self.storage_format, **filesystem.SUCCESS_MARKER_OPTIONS
        )
        filesystem.replace_directory(
            self.spark, temp_path, location, f"{self.root}/_replaced/{attempt_id}"
        )
        self.spark.catalog.refreshByPath(location)
        log.info("replaced %s", location)
        return self.spark.read.load(location, self.storage_format, df.schema)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a temporary view as SQL over the table paths, so each query reads the current files."""
        paths = {
            table: self.location(Layer.STAGING, table)
            for table in _get_referenced_tables(query)
        }
        view_sql = query.format_map(
            {
                table: f"{self.storage_format}.{quoted(path)}"
                for table, path in paths.items()
            }
        )
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_sql}")
        return self.spark.table(name)

    def add_batch(
        self, layer: Layer, table: str, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append a batch to a table and return the stored batch. A replayed batch overwrites its previous attempt."""
        return self.replace(layer, f"{table}/batch-{batch_id:010d}", df)

    def keyed(
        self, layer: Layer, table: str, keys: Sequence[str], partition: str = "0"
    ) -> KeyedTable:
        """Open a table for upserts. It can be read with `read` like any other table."""
        return KeyedTable(self.spark, self.location(layer, table), keys, partition)


class CatalogWarehouse(Warehouse):
    """A warehouse of Spark catalog tables named ``<prefix><layer>.<table>``, with persistent views for dashboards."""

    def __init__(
        self, spark: SparkSession, prefix: str = "", storage_format: str = "parquet"
    ) -> None:
        super().__init__(spark)
        self.prefix = prefix
        self.storage_format = storage_format

    def read(self, layer: Layer, table: str) -> DataFrame:
        return self.spark.table(self._name(layer, table))

    def replace(self, layer: Layer, table: str, df: DataFrame) -> DataFrame:
        self._create_schema(layer)
        # Spark drops the table before computing the new rows, so materialize them first.
        with ScratchSpace(self.spark, "load") as scratch:
            scratch.keep(df).write.saveAsTable(
                self._name(layer, table), self.storage_format, mode="overwrite"
            )
        log.info("replaced %s", self._name(layer, table))
        return self.read(layer, table)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a persistent view in the report layer. `query` references staging tables as ``{table}``."""
        self._create_schema(Layer.REPORT)
        view_sql = query.format_map(
            {
                table: self._name(Layer.STAGING, table)
                for table in _get_referenced_tables(query)
            }
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(Layer.REPORT, name)} AS {view_sql}"
        )
        return self.read(Layer.REPORT, name)

    def _name(self, layer: Layer, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def _create_schema(self, layer: Layer) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer}")


class ConnectorWarehouse(Warehouse):
    """A warehouse in an external service, accessed through its Spark data source.

    The table name is formatted from `table_pattern` and passed in the option named by `table_option`. `options` holds
    the remaining connector settings, such as an endpoint or a staging bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options: Mapping[str, str] | None = None,
        table_option: str = "table",
        table_pattern: str = "{layer}.{table}",
    ) -> None:
        super().__init__(spark)
        self.connector = connector
        self.options = dict(options or {})
        self.table_option = table_option
        self.table_pattern = table_pattern

    def read(self, layer: Layer, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self._options(layer, table))
            .load()
        )

    def replace(self, layer: Layer, table: str, df: DataFrame) -> DataFrame:
        df.write.format(self.connector).options(**self._options(layer, table)).save(
            mode="overwrite"
        )
        log.info("replaced %s.%s through %s", layer, table, self.connector)
        return self.read(layer, table)

    def _options(self, layer: Layer, table: str) -> dict[str, str]:
        return {
            **self.options,
            self.table_option: self.table_pattern.format(layer=layer, table=table),
        }


# Job input: a snapshot directory path or any TableSource.
type Source = str | TableSource

# Job output: a file warehouse root path, any Warehouse, or None for a new scratch directory.
type Target = str | Warehouse | None


def read_raw(spark: SparkSession, source: Source, table: RawTable) -> DataFrame:
    """Read a table from the raw layer, where all columns are strings."""
    table_source = RawSnapshot(spark, source) if isinstance(source, str) else source
    return table_source.read(Layer.RAW, table.name)


def open_target(
    spark: SparkSession, target: Target, storage_format: str = "parquet"
) -> Warehouse:
    """Resolve a job's `target` argument to a warehouse."""
    if isinstance(target, Warehouse):
        return target
    return FileWarehouse(
        spark, target or new_scratch_dir(spark, "warehouse"), storage_format
    )


def open_file_target(spark: SparkSession, target: Target) -> FileWarehouse:
    """Like `open_target`, but require a file warehouse, the only backend that supports batch appends and upserts."""
    warehouse = open_target(spark, target)
    if not isinstance(warehouse, FileWarehouse):
        raise TypeError(
            f"this job needs a file warehouse, not a {type(warehouse).__name__}"
        )
    return warehouse


def _get_referenced_tables(query: str) -> set[str]:
    return {field for _, field, _, _ in Formatter().parse(query) if field}
