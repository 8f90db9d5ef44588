"""Upserts into a plain partitioned Parquet table using Spark's dynamic partition overwrite."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.ranks import max_row_per_key
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import ScratchSpace

PARTITION_COLUMN = "part"


def hash_partition_expr(spark: SparkSession, column: str) -> str:
    """Return a SQL expression that hashes a column into `spark.sql.shuffle.partitions` partitions."""
    return f"pmod(xxhash64({column}), {spark.conf.get('spark.sql.shuffle.partitions')})"


def period_partition_expr(column: str, period: str = "day") -> str:
    """Return a SQL expression that truncates a timestamp to its day, week or month, in days since the Unix epoch."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"{period!r} is not a day, week or month")
    return f"unix_date(date(date_trunc('{period}', {column})))"


class KeyedTable:
    """A table with one row per key, using null-safe key equality. Concurrent writers are not supported.

    `partition` is an integer SQL expression over the key columns. It is fixed on the first write, as is the schema.
    An upsert reads and overwrites only the affected partitions, and Spark commits them once all are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        partition: str = "0",
    ) -> None:
        self._spark = spark
        self._location = location
        self._keys = list(keys)
        self._first_partition = partition
        self._layout_file = f"{location}/_layout.json"

    def exists(self) -> bool:
        """Return whether the first write has started, even if it has not completed."""
        return filesystem.exists(self._spark, self._layout_file)

    def read(self) -> DataFrame:
        """Read the full table."""
        return (
            self._spark.read.schema(self._schema())
            .parquet(self._location)
            .drop(PARTITION_COLUMN)
        )

    def read_around(self, keys: DataFrame, like: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `keys` map to, selecting the columns of `like`."""
        if not self.exists():
            return like.limit(0)
        partition_ids = [
            partition_id
            for (partition_id,) in keys.select(self._partition()).distinct().collect()
        ]
        return self._read_parts(like.sparkSession, partition_ids).select(*like.columns)

    def has_applied(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return filesystem.exists(self._spark, f"{self._record_of(label)}.json")

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_if: Column | None = None,
        prefer: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Insert or update the rows of `df` by key. A row matching `delete_if` deletes its key.

        With `prefer`, duplicate keys are allowed: the row with the highest values in those columns is kept, whether
        existing or new. Rows derived from this table require a `label` as an idempotency key. They are staged under it
        before the merge, so a retry after a crash writes identical rows.
        """
        spark = df.sparkSession
        if not self.exists():
            layout = {
                "partition": self._first_partition,
                "schema": df.schema.jsonValue(),
            }
            filesystem.create_json(spark, self._layout_file, layout)
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes = df.withColumns(
            {PARTITION_COLUMN: self._partition(), "_removed": is_deleted}
        )
        if label is None:
            with ScratchSpace(spark, "upsert") as scratch:
                self._merge(scratch.keep(changes), prefer)
        elif not self.has_applied(label):
            staging_path = self._record_of(label)
            if not filesystem.exists(spark, f"{staging_path}/_SUCCESS"):
                changes.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                    staging_path, mode="overwrite"
                )
            self._merge(spark.read.schema(changes.schema).parquet(staging_path), prefer)
            filesystem.create_json(spark, f"{staging_path}.json", label)

    def _merge(self, changes: DataFrame, prefer: Sequence[str]) -> None:
        delete_only_by_partition = dict(
            changes.groupBy(PARTITION_COLUMN).agg(F.bool_and("_removed")).collect()
        )
        versions = union_by_name(
            [changes, self._read_parts(changes.sparkSession, delete_only_by_partition)]
        )
        # Existing rows have a null `_removed`, so incoming changes take precedence when `prefer` ties.
        merged = max_row_per_key(versions, self._keys, [*prefer, "_removed"]).filter(
            "_removed IS NOT TRUE"
        )
        merged = merged.drop("_removed")

        empty_partitions = {
            partition_id
            for partition_id, delete_only in delete_only_by_partition.items()
            if delete_only
        }
        if empty_partitions:
            empty_partitions -= {
                partition_id
                for (partition_id,) in merged.select(PARTITION_COLUMN)
                .distinct()
                .collect()
            }
        writer = merged.hint("rebalance", PARTITION_COLUMN).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._location, mode="overwrite", partitionBy=PARTITION_COLUMN)
        for partition_id in empty_partitions:
            merged.drop(PARTITION_COLUMN).limit(0).write.parquet(
                f"{self._location}/{PARTITION_COLUMN}={partition_id}", mode="overwrite"
            )

    def _read_parts(
        self, spark: SparkSession, partition_ids: Collection[int]
    ) -> DataFrame:
        paths = (
            f"{self._location}/{PARTITION_COLUMN}={partition_id}"
            for partition_id in partition_ids
        )
        reader = spark.read.schema(self._schema()).option("basePath", self._location)
        return reader.parquet(
            *(path for path in paths if filesystem.exists(spark, path))
        )

    def _partition(self) -> Column:
        return F.expr(
            filesystem.read_json(self._spark, self._layout_file)["partition"]
        ).cast("bigint")

    def _schema(self) -> StructType:
        return StructType.fromJson(
            filesystem.read_json(self._spark, self._layout_file)["schema"]
        ).add(PARTITION_COLUMN, "long")

    def _record_of(self, label: str) -> str:
        return f"{self._location}/_applied/{hashlib.sha256(label.encode()).hexdigest()[:32]}"
