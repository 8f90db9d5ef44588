"""Streaming aggregations over transactions. Spark keeps one state row per group, which late rows still update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.commerce import is_resolved_payment_attempt, is_failure
from tallyhouse.operators.columns import all_not_null
from tallyhouse.plans.staging import clean_transactions
from tallyhouse.plans.views import (
    LEARNER_TRANSACTIONS,
    MONTHLY_REVENUE,
    with_revenue_percent,
)
from tallyhouse.sources.keyed_table import hash_partition_expr, period_partition_expr
from tallyhouse.sources.warehouse import Layer
from tallyhouse.streaming.runner import StreamRunner

# The report tables maintained by these jobs.
MONTHLY_CONTRIBUTION = "monthly_contribution"
LEARNER_TOTALS = "learner_totals"
PAYMENT_FAILURE_WINDOWS = "payment_failure_windows"


def start_monthly_contribution(
    runner: StreamRunner, raw_transactions: DataFrame
) -> StreamingQuery:
    """Keep a stored copy of the view `product_contribution_summary` current.

    Any payment changes every group's share, so all rows of this small table are written after each batch.
    """
    target_table = runner.warehouse.keyed(
        Layer.REPORT, MONTHLY_CONTRIBUTION, list(MONTHLY_REVENUE.keys)
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        target_table.upsert(with_revenue_percent(batch_df))

    totals = MONTHLY_REVENUE.of(clean_transactions(raw_transactions))
    return runner.for_each_batch(totals, MONTHLY_CONTRIBUTION, upsert_batch, "complete")


def start_learner_totals(
    runner: StreamRunner, raw_transactions: DataFrame
) -> StreamingQuery:
    """Maintain a materialized copy of the `learner_transaction_summary` view, upserting each batch's changed groups."""
    totals = LEARNER_TRANSACTIONS.of(clean_transactions(raw_transactions))
    partition_expr = hash_partition_expr(
        raw_transactions.sparkSession, "learnerobjectid"
    )
    return runner.upsert(
        totals,
        Layer.REPORT,
        LEARNER_TOTALS,
        list(LEARNER_TRANSACTIONS.keys),
        partition_expr,
    )


def compute_failure_windows(
    transactions: DataFrame, min_attempts: int = 5, alert_threshold: float = 0.5
) -> DataFrame:
    """Compute provider failure rates over 24-hour windows sliding every 6 hours. `alert` flags a likely outage."""
    attempts = transactions.filter(
        is_resolved_payment_attempt()
        & all_not_null("paymentprovider", "transactioncreatedat")
    )
    counts = attempts.groupBy(
        "paymentprovider", F.window("transactioncreatedat", "24 hours", "6 hours")
    ).agg(F.count("*").alias("attempts"), F.count_if(is_failure()).alias("failures"))
    failure_rate = F.col("failures") / F.col("attempts")
    return counts.select(
        "paymentprovider",
        F.col("window.start").alias("window_start"),
        "attempts",
        "failures",
        failure_rate.alias("failure_rate"),
        ((F.col("attempts") >= min_attempts) & (failure_rate >= alert_threshold)).alias(
            "alert"
        ),
    )


def start_payment_failure_windows(
    runner: StreamRunner, raw_transactions: DataFrame, period: str = "month"
) -> StreamingQuery:
    """Maintain a table of `compute_failure_windows` results partitioned by `period`, including open windows."""
    windows = compute_failure_windows(clean_transactions(raw_transactions))
    keys = ["paymentprovider", "window_start"]
    return runner.upsert(
        windows,
        Layer.REPORT,
        PAYMENT_FAILURE_WINDOWS,
        keys,
        period_partition_expr("window_start", period),
    )
