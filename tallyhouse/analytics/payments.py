"""Payment analytics: channel health, failed payment recovery, refunds, double charges and exchange rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_distinct_transactions, read_payments
from tallyhouse.functions.commerce import (
    is_failure,
    is_payment,
    is_refund,
    is_success,
    month_start,
)
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import median_from_ranks, compute_value_ranks
from tallyhouse.operators.timelines import (
    as_of_join,
    with_previous_row_within,
    with_running_total,
)
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Source

_PURCHASE_KEY = ["learnerobjectid", "entityobjectid"]


def payment_channel_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count payment attempts, successes, retries and chargebacks by month, provider and method.

    Transactions are deduplicated by ID, so one exported as pending and again as successful counts as one success.
    """
    group_cols = ["month_start", "paymentprovider", "paymentmethod"]
    outcomes = {
        "successes": is_success(),
        "retries": F.col("retrycount") > 0,
        "chargebacks": F.col("ischargeback"),
    }
    return (
        read_staged(spark, source, TRANSACTIONS)
        .filter(
            all_not_null("_id", "transactioncreatedat") & (F.col("originalamount") > 0)
        )
        .withColumn("month_start", month_start("transactioncreatedat"))
        .groupBy(*group_cols, "_id")
        .agg(
            *(F.bool_or(condition).alias(name) for name, condition in outcomes.items())
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
        .withColumn("success_rate", F.col("successes") / F.col("attempts"))
    )


def failed_payment_recovery(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Match each failed payment to the learner's next payment for the same product, if any, in the `within` window."""
    failures = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_failure() & all_not_null(*_PURCHASE_KEY, "transactioncreatedat"))
        .select(*_PURCHASE_KEY, F.col("transactioncreatedat").alias("failed_at"))
        .distinct()
    )
    recoveries = (
        read_payments(spark, source)
        .groupBy(*_PURCHASE_KEY, F.col("transactioncreatedat").alias("recovered_at"))
        .agg(F.max("amount_paid").alias("recovered_amount"))
    )
    with ScratchSpace(spark, "recovery") as scratch:
        matched = as_of_join(
            failures,
            recoveries,
            _PURCHASE_KEY,
            "failed_at",
            "recovered_at",
            scratch,
            within=within,
            forward=True,
        )
        return materialize(matched, "recoveries")


def refund_matches(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=180)
) -> DataFrame:
    """Match each refund to its original payment, which the export doesn't reference.

    The match is inferred as the latest payment with the same learner, product and amount that has not already been
    refunded, provided it falls in the `within` lookback window. Unmatched refunds are partial, incorrectly recorded or
    issued twice, and should be reviewed. Transactions are deduplicated, and those with a null ID are included, so
    check `paid_at` rather than `payment_id` to tell whether a refund matched.
    """
    match_key = [*_PURCHASE_KEY, "amount"]
    time_col = "transactioncreatedat"
    with ScratchSpace(spark, "refunds") as scratch:
        settled = scratch.keep(
            read_distinct_transactions(spark, source)
            .filter(is_payment() | is_refund())
            .select(
                *_PURCHASE_KEY,
                F.abs("amount_paid").alias("amount"),
                time_col,
                is_refund().alias("is_refund"),
                "_id",
            )
            .withColumn("serial", F.monotonically_increasing_id())
        )
        # Refunds are rare, so filtering to refunded purchases first keeps the downstream shuffles small.
        refunds = settled.filter("is_refund")
        refund_keys = refunds.select(*match_key).distinct()
        candidates = union_by_name(
            [
                refunds,
                skew_aware_join(
                    settled.filter("NOT is_refund"), refund_keys, match_key, "left_semi"
                ),
            ]
        )
        # Match in LIFO order: the running total (+1 per payment, -1 per refund) is the stack depth, and a refund
        # matches the latest payment whose level equals the depth just before the refund.
        deltas = candidates.withColumn(
            "step", F.when(F.col("is_refund"), -1).otherwise(1)
        )
        levels = with_running_total(deltas, settled.columns, "step", "level", scratch)
        refund_levels = levels.filter("is_refund").select(
            "_id", *match_key, time_col, F.col("level") + 1
        )
        payment_levels = levels.filter("NOT is_refund").select(
            "_id", *match_key, time_col, "level"
        )
        matched = as_of_join(
            refund_levels.toDF("refund_id", *match_key, "refunded_at", "level"),
            payment_levels.toDF("payment_id", *match_key, "paid_at", "level"),
            [*match_key, "level"],
            "refunded_at",
            "paid_at",
            scratch,
            within=within,
            same_instant=True,
        )
        return materialize(
            matched.select(
                "refund_id", *match_key, "refunded_at", "payment_id", "paid_at"
            ),
            "refunds",
        )


def double_charge_suspects(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find charges that follow another with the same learner, product and amount in the `within` window.

    The transaction IDs must differ, so duplicate exports of a single transaction are not flagged.
    """
    match_key = [*_PURCHASE_KEY, "amount_paid"]
    charges = (
        read_payments(spark, source)
        .filter(all_not_null("_id", *_PURCHASE_KEY, "transactioncreatedat"))
        .select(
            F.col("_id").alias("transaction_id"),
            *match_key,
            F.col("transactioncreatedat").alias("charged_at"),
        )
        .distinct()
    )
    with ScratchSpace(spark, "charges") as scratch:
        suspected_duplicates = (
            with_previous_row_within(
                charges, match_key, ["charged_at", "transaction_id"], within, scratch
            )
            .withColumns(
                {
                    "previous_id": F.col("previous.transaction_id"),
                    "previous_at": F.col("previous.charged_at"),
                }
            )
            .filter(F.col("previous_id") != F.col("transaction_id"))
        )
        return materialize(suspected_duplicates.drop("previous"), "double-charges")


def implied_exchange_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute implied exchange rates (original / settled amount) by month and currency pair. The median is exact."""
    group_cols = ["month_start", "originalcurrency", "settlement_currency"]
    conversions = (
        read_payments(spark, source)
        .filter(
            (F.col("originalcurrency") != F.col("currency"))
            & (F.col("originalamount") > 0)
        )
        .filter(all_not_null("transactioncreatedat"))
        .withColumns(
            {
                "month_start": month_start("transactioncreatedat"),
                "settlement_currency": F.col("currency"),
                "rate": F.try_divide("originalamount", "amount_paid"),
            }
        )
    )
    return (
        compute_value_ranks(
            conversions, group_cols, "rate", sums=["originalamount", "amount_paid"]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("payments"),
            (F.sum("originalamount") / F.sum("amount_paid")).alias("weighted_rate"),
            median_from_ranks("rate").alias("median_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )
