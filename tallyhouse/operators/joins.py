"""Joins that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can always split a hot key in `facts` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A lookup just aggregated by the join key, the usual case here, fails the first
    condition, so the hot key silently ends up in one task. Adding the key's hash to the join keys satisfies both
    conditions at the cost of reshuffling the smaller side. The result matches a plain join, and Spark still broadcasts
    the lookup when its runtime size is below `spark.sql.autoBroadcastJoinThreshold`.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    return (
        facts.withColumns(key_hash)
        .join(lookup.withColumns(key_hash), [*key_hash, *keys], how)
        .drop(*key_hash)
    )
