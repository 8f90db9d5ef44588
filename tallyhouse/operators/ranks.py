"""Exact ranks, medians and top-N queries that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import ScratchSpace, materialize

_BUCKETS_PER_LOG_UNIT = 2**16
_RANGE_CHUNK_SIZE = 10_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "place"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a global 1-based row number in `order_by` order, avoiding the single-task sort of an unpartitioned window.

    Spark's sort range-partitions the data, so a row's number is its position in its partition plus the row count of
    all preceding partitions. Partition bounds are randomly sampled, so the data is materialized before being read twice.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    offset = F.sum("_size").over(Window.orderBy("_range")) - F.col("_last_serial")
    joined_df = skew_aware_join(
        sorted_df,
        sizes_df.select("_range", offset.alias("_shift")),
        ["_range"],
        "inner",
    )
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row over the integers from `start` to `end` inclusive. Long ranges are repartitioned in chunks."""
    chunk_start = F.col("_piece_start")
    return (
        df.withColumn(
            "_piece_start", F.explode(F.sequence(start, end, F.lit(_RANGE_CHUNK_SIZE)))
        )
        .repartition(*df.columns, chunk_start)
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _RANGE_CHUNK_SIZE - 1, end)
                )
            ),
        )
        .drop(chunk_start)
    )


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    sums: Sequence[str] = (),
    few_values: bool = False,
    keep_in: ScratchSpace | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with its row count in `ties` and the totals of the `sums` columns.

    `below` counts the group's rows with a lower value and `total` counts all its rows; both exclude null values.

    Values are ranked within narrow logarithmic buckets and then offset by the preceding buckets, so a task processes
    one bucket of a group or one row per bucket. Both steps use the value counts, which are materialized in `keep_in`
    (or a separate directory if omitted), so `df` is scanned once. Set `few_values` to skip bucketing and
    materialization when every group is known to have low cardinality, as with day counts.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("ties"), *(F.sum(name).alias(name) for name in sums)
    )
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("ties")).otherwise(0)
    if few_values:
        return counts_df.withColumns(
            _cumulative_count_columns(non_null_count, keys, value_col)
        )

    bucket = F.struct(
        *keys, F.floor(F.asinh(value_col) * _BUCKETS_PER_LOG_UNIT).alias("_level")
    )
    materialized_df = (
        keep_in.keep(counts_df) if keep_in else materialize(counts_df, "value-counts")
    )
    bucketed_df = materialized_df.withColumn("_band", bucket)
    offsets_df = (
        bucketed_df.groupBy("_band")
        .agg(F.sum(non_null_count).alias("_rows"))
        .withColumns(
            _cumulative_count_columns(
                F.col("_rows"), [f"_band.{key}" for key in keys], "_band._level"
            )
        )
    )
    local_ranks_df = bucketed_df.withColumn(
        "_below",
        _cumulative_count_columns(non_null_count, ["_band"], value_col)["below"],
    )
    return local_ranks_df.join(offsets_df, "_band").select(
        *counts_df.columns, (F.col("below") + F.col("_below")).alias("below"), "total"
    )


def _cumulative_count_columns(
    count: Column, keys: Sequence[str], order_by: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return {
        "below": F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - count,
        "total": F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }


def median_from_ranks(value_col: str) -> Column:
    """Aggregate `compute_value_ranks` output to the exact median, averaging the two middle values for an even count."""
    reaches_midpoint = 2 * (F.col("below") + F.col("ties")) >= F.col("total")
    return F.avg(
        F.when(
            reaches_midpoint & (2 * F.col("below") <= F.col("total")), F.col(value_col)
        )
    )
