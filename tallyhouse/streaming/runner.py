"""Shared helpers for reading streaming sources and starting checkpointed, resumable queries.

Transactions can arrive months late and must not be dropped, so no job sets a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import apply_time_settings, session_settings
from tallyhouse.sources.warehouse import FileWarehouse, Layer

FILES_PER_BATCH = 1_000

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory tree, reading at most `files_per_batch` per micro-batch."""
    apply_time_settings(spark)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to a warehouse and checkpoint under its root.

    With a trigger `interval` such as "1 minute", a query runs until stopped. Without one, it processes the available
    data and terminates. Either way, a restart resumes from the checkpoint. `state_partitions` is fixed when a query
    first starts and defaults to the session's shuffle partition count.
    """

    warehouse: FileWarehouse
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, df: DataFrame, layer: Layer, table: str) -> StreamingQuery:
        """Append a stream to a table using Spark's file sink, whose metadata log provides exactly-once semantics."""
        writer = df.writeStream.format(self.warehouse.storage_format)
        return self._start(
            writer.option("path", self.warehouse.location(layer, table)),
            f"{layer}.{table}",
        )

    def upsert(
        self,
        aggregated_df: DataFrame,
        layer: Layer,
        table: str,
        keys: Sequence[str],
        partition: str,
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregation that changed in each micro-batch. Replays are idempotent."""
        target_table = self.warehouse.keyed(layer, table, keys, partition)
        return self.for_each_batch(
            aggregated_df,
            f"{layer}.{table}",
            lambda batch_df, _: target_table.upsert(batch_df),
            "update",
        )

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each batch and its ID. It must be idempotent, as a restart can replay the last batch."""
        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.warehouse.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.warehouse.root}/_streams/{name}"
            )
