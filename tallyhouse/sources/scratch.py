"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import locate

_INPUT_BYTES_PER_TASK = 16 * 2**20
_MAX_PARTITIONS = 2**31 - 1


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Name a folder of its own under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse-{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary directory for one job's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_dir(spark, label)

    def new_location(self) -> str:
        """Return a unique path within the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage."""
        location = self.new_location()
        df.write.partitionBy(*partition_by).parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = locate(self._spark, self._folder)
        fs.delete(path, True)


def coalesce_by_input_size(
    df: DataFrame, bytes_per_task: int = _INPUT_BYTES_PER_TASK
) -> DataFrame:
    """Coalesce `df` before a write when its input is small relative to the shuffle partition count.

    Targets one partition per `bytes_per_task` of input, with a minimum of two per core. The task count therefore grows
    with the input, rather than the task size, until the coalesce becomes a no-op.
    """
    num_partitions = min(_estimate_input_bytes(df) // bytes_per_task, _MAX_PARTITIONS)
    return df.coalesce(
        max(num_partitions, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a query's input size from its tables' file listings. Spark treats an unknown size as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` without cleanup, so a lazily evaluated result can still read it after the job returns."""
    return ScratchSpace(df.sparkSession, label).keep(df)
