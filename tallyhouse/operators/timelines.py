"""Skew-resistant time-series operators that avoid sorting a key's entire history in one task.

A window partitioned only by key would send a hot key, such as a shared account or a popular product, to a single task.
These operators range-partition on the full sort key instead, which keeps partitions balanced even when the data is
skewed on one key or timestamp. Windows run within each partition, and one row per partition propagates values across
boundaries. Partition bounds are randomly sampled, so the data is materialized in a `scratch` directory, which the
returned DataFrames continue to read from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.ranks import max_row_per_key
from tallyhouse.sources.scratch import ScratchSpace

_TIME_BUCKET_WIDTH = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_to(micros: Column, width: timedelta) -> Column:
    """Round a microsecond value down to a multiple of `width`."""
    return micros - F.pmod(micros, F.lit(to_micros(width)))


def _range_partition(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    return scratch.keep(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lag_ignore_nulls(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replace `value_col` with the last non-null value in the preceding rows of the same key."""
    partitioned_df = _range_partition(df, [*keys, *order_by], scratch)
    carryover_df = (
        partitioned_df.groupBy("_range")
        .agg(
            F.max(
                F.when(all_not_null(value_col), F.struct(*keys, *order_by, value_col))
            ).alias("_last")
        )
        .withColumn(
            "_last", F.max("_last").over(_preceding_rows(Window.orderBy("_range")))
        )
        .select("_range", "_last.*", F.lit(True).alias("_carried"))
    )
    window = Window.partitionBy("_range", *keys).orderBy(F.desc("_carried"), *order_by)
    lagged_df = union_by_name([partitioned_df, carryover_df]).withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(_preceding_rows(window))
    )
    return lagged_df.filter(~all_not_null("_carried")).select(*df.columns)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` columns from the key's preceding row, or null for its first row.

    The combination of `order_by` columns must be unique within each key.
    """
    return _lag_ignore_nulls(
        df.withColumn("previous", F.struct(*order_by)),
        keys,
        order_by,
        "previous",
        scratch,
    )


def with_previous_row_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: timedelta,
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply `with_previous_row` and keep rows at most `within` after their previous row, measured on `order_by[0]`."""
    gap_micros = F.unix_micros(order_by[0]) - F.unix_micros(
        F.col("previous")[order_by[0]]
    )
    return with_previous_row(df, keys, order_by, scratch).filter(
        gap_micros <= to_micros(within)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a global running total of `value_col`, including the current row. `order_by` must uniquely identify a row."""
    partitioned_df = _range_partition(df, order_by, scratch)
    offset = F.coalesce(
        F.sum(F.sum(value_col)).over(_preceding_rows(Window.orderBy("_range"))),
        F.lit(0),
    )
    offsets_df = partitioned_df.groupBy("_range").agg(offset.alias("_before"))
    running_total = F.col("_before") + F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, running_total.alias(output_col)
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_cols: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``<column>_before`` for each of `value_cols`: `agg_func` over the key's preceding rows, null for the first.

    `agg_func` must be able to merge its own partial aggregates, as sum, min and max can. The combination of
    `order_by` columns must be unique within each key.
    """
    partitioned_df = _range_partition(df, [*keys, *order_by], scratch)
    partial_aggs_df = partitioned_df.groupBy("_range", *keys).agg(
        *(agg_func(column).alias(column) for column in value_cols)
    )
    carryover_df = max_row_per_key(partial_aggs_df, ["_range"], keys).select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_next"),
        *keys,
        *(
            agg_func(column)
            .over(Window.partitionBy(*keys).orderBy("_range"))
            .alias(column)
            for column in value_cols
        ),
        F.lit(True).alias("_carried"),
    )
    window = _preceding_rows(
        Window.partitionBy("_range", *keys).orderBy(F.desc("_carried"), *order_by)
    )
    agg_exprs = {
        f"{column}_before": agg_func(column).over(window) for column in value_cols
    }
    combined_df = union_by_name(
        [partitioned_df, carryover_df.withColumnRenamed("_next", "_range")]
    )
    return (
        combined_df.withColumns(agg_exprs)
        .filter(~all_not_null("_carried"))
        .select(*df.columns, *agg_exprs)
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive rows with equal `value_col` (null-safe) into periods from `valid_from` to `valid_to`.

    Each period ends where the next starts, and the last is open-ended. Timestamps must be non-null and unique per key.
    This rules out skew on a single timestamp, so partitioning by key and hour is sufficient.
    """

    def is_change(window: WindowSpec) -> Column:
        return F.lag("valid_from").over(window).isNull() | ~F.lag(value_col).over(
            window
        ).eqNullSafe(F.col(value_col))

    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("valid_from")
    segments_df = (
        df.select(*keys, F.col(time_col).alias("valid_from"), value_col)
        .withColumn("_slice", floor_to(F.unix_micros("valid_from"), _TIME_BUCKET_WIDTH))
        .withColumn("_is_change", is_change(bucket_window))
        .filter("_is_change")
        .withColumn("valid_to", F.lead("valid_from").over(bucket_window))
        .withColumn("_opens_slice", F.lag("valid_from").over(bucket_window).isNull())
    )
    # Only a time bucket's first segment can merge with an earlier one, and only its last with a later one.
    is_boundary = F.col("_opens_slice") | ~all_not_null("valid_to")
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(key_window))
    merged_df = (
        segments_df.filter(is_boundary)
        .withColumns(
            {
                "_is_change": ~F.col("_opens_slice") | is_change(key_window),
                "valid_to": valid_to,
            }
        )
        .withColumn("_period", F.count_if("_is_change").over(key_window))
        .groupBy(*keys, "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    return union_by_name(
        periods_df.select(*keys, "valid_from", "valid_to", value_col)
        for periods_df in (segments_df.filter(~is_boundary), merged_df)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    scratch: ScratchSpace,
    *,
    within: timedelta | None = None,
    forward: bool = False,
    same_instant: bool = False,
) -> DataFrame:
    """Left join each row to the nearest earlier right row with the same key, with `within` as an optional tolerance.

    `forward` matches the nearest later row instead, and `same_instant` also allows exact timestamp matches.
    Null join keys or timestamps never match. `right` must have at most one row per key and timestamp. The two sides
    are unioned into one timeline rather than joined pairwise, so the work is linear regardless of how many rows
    a key has.
    """
    left_columns = [column for column in left.columns if column not in keys]
    right_columns = [column for column in right.columns if column not in keys]

    def with_sort_keys(df: DataFrame, time_col: str, last_on_tie: bool) -> DataFrame:
        micros = -F.unix_micros(time_col) if forward else F.unix_micros(time_col)
        return df.withColumns({"_ticks": micros, "_goes_last": F.lit(last_on_tie)})

    # The hash acts as a salt, so left rows with the same timestamp can be split across partitions.
    order_by = ["_ticks", "_goes_last", "_hash"]
    left_timeline_df = with_sort_keys(left, left_time, same_instant).select(
        *keys,
        *order_by[:2],
        F.hash(*left_columns).alias("_hash"),
        F.struct(*left_columns).alias("_seeker"),
    )
    right_timeline_df = with_sort_keys(
        right.filter(all_not_null(*keys, right_time)), right_time, not same_instant
    ).select(*keys, *order_by[:2], F.struct("_ticks", *right_columns).alias("_offer"))
    match = F.col("_offer")
    if within is not None:
        match = F.when(match["_ticks"] >= F.col("_ticks") - to_micros(within), match)
    return (
        _lag_ignore_nulls(
            union_by_name([left_timeline_df, right_timeline_df]),
            keys,
            order_by,
            "_offer",
            scratch,
        )
        .filter(all_not_null("_seeker"))
        .select(
            *keys,
            "_seeker.*",
            *(match.getField(column).alias(column) for column in right_columns),
        )
    )
