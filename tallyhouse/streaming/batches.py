"""Partition-pruned state lookups for streaming jobs that use their output table as state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.keyed_table import KeyedTable


def rows_near(
    table: KeyedTable,
    like: DataFrame,
    stored_time: str,
    batch: DataFrame,
    time: str,
    *,
    keys: Sequence[str],
    margin: timedelta,
) -> DataFrame:
    """Read the stored rows matching the batch's keys, scanning only partitions within `margin` of a batch timestamp.

    The table must be partitioned by a period of `stored_time`. The result has the columns of `like`.
    """
    days = F.sequence(F.to_date(F.col(time) - margin), F.to_date(F.col(time) + margin))
    candidates = table.read_around(
        batch.select(F.explode(days).alias(stored_time)), like
    )
    return skew_aware_join(
        candidates, batch.select(*keys).distinct(), keys, "left_semi"
    )
