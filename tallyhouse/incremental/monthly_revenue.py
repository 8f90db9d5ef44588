"""Update the monthly revenue summary incrementally, without rescanning earlier transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.functions.values import timestamp_literal
from tallyhouse.operators.columns import union_by_name
from tallyhouse.plans.staging import read_staged
from tallyhouse.plans.views import MONTHLY_REVENUE, with_revenue_percent
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.warehouse import (
    FileWarehouse,
    Layer,
    Source,
    Target,
    open_file_target,
)

log = logging.getLogger(__name__)

# Report table holding the summary and the changes made by the latest increment.
RESTATED_REVENUE = "monthly_contribution_restated"


def apply_revenue_increment(
    warehouse: FileWarehouse, transactions_df: DataFrame, label: str
) -> DataFrame:
    """Merge staged transactions into the stored summary and return the updated summary.

    `change_kind` marks each month and product type as NEW, RESTATED or UNCHANGED by the latest increment. Replaying an
    increment would double-count it, so its `label` is recorded with the summary as an idempotency key.
    """
    table = warehouse.keyed(Layer.REPORT, RESTATED_REVENUE, list(MONTHLY_REVENUE.keys))
    if table.has_applied(label):
        log.info("increment %r is already part of the summary", label)
        return table.read()

    increment_df = MONTHLY_REVENUE.of(transactions_df)
    existing_df = (
        table.read().select(*increment_df.columns)
        if table.exists()
        else increment_df.limit(0)
    )
    previous_df = existing_df.withColumn(
        "previous_transactions", F.col("total_transactions")
    )
    merged_df = (
        union_by_name([previous_df, increment_df])
        .groupBy(*MONTHLY_REVENUE.keys)
        .agg(
            *(F.sum(measure).alias(measure) for measure in MONTHLY_REVENUE.measures),
            sum_or_zero("previous_transactions").alias("previous_transactions"),
        )
    )
    previous_count = F.col("previous_transactions")
    change_kind = (
        F.when(previous_count == 0, "NEW")
        .when(previous_count < F.col("total_transactions"), "RESTATED")
        .otherwise("UNCHANGED")
    )
    summary_df = with_revenue_percent(merged_df).select(
        *increment_df.columns, "revenue_percent", previous_count
    )
    table.upsert(summary_df.withColumn("change_kind", change_kind), label=label)
    return table.read()


def add_revenue_increment(
    spark: SparkSession, source: str, target: Target, label: str
) -> DataFrame:
    """Add transactions from the snapshot folder `source` to the stored monthly summary, once per `label`."""
    return apply_revenue_increment(
        open_file_target(spark, target), read_staged(spark, source, TRANSACTIONS), label
    )


def monthly_contribution_restate(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    closed_at: str = "2025-04-01",
) -> DataFrame:
    """Restate the monthly revenue summary to show the effect of transactions recorded since the period close.

    Stores the summary as of `closed_at`, then applies all transactions recorded from that time on as one increment.
    Rerunning against the same `target` folder is a no-op, because both increments have already been applied.
    """
    warehouse = open_file_target(spark, target)
    transactions_df = read_staged(spark, source, TRANSACTIONS)
    is_late = F.coalesce(
        F.col("createdat") >= timestamp_literal(closed_at), F.lit(False)
    )
    apply_revenue_increment(
        warehouse, transactions_df.filter(~is_late), f"recorded before {closed_at}"
    )
    return apply_revenue_increment(
        warehouse, transactions_df.filter(is_late), f"recorded from {closed_at}"
    )
