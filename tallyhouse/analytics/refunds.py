"""Allocate full and partial refunds to payments, and report amounts refunded in excess of what was paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import distinct_transactions, read_distinct_transactions
from tallyhouse.functions.commerce import is_payment, is_refund
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.timelines import aggregate_preceding
from tallyhouse.plans.staging import open_source
from tallyhouse.schemas import SUPPORT_REFUNDS
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Layer, Source

_ACCOUNT_KEY = ["learnerobjectid", "entityobjectid", "currency"]
_SORT_COLUMNS = ["time", "is_refund", "_id", "amount", "by_staff", "serial"]


def refund_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate refunds FIFO to payments with the same learner, product and currency, one row per refund-payment pair.

    Platform and staff (`by_staff`) refunds are processed together in order of time, then id. Each consumes the remaining
    balance of payments made at or before its timestamp, oldest first. Any unallocated amount gets a row flagged
    `is_excess`, as does the full amount of a refund with a null learner, product, currency or timestamp. The `amount`
    values of a refund's rows therefore sum to the refund, to the cent. Transactions are deduplicated to their latest
    version and included only if successful.
    """
    staff_refunds = distinct_transactions(
        open_source(spark, source).read(Layer.RAW, SUPPORT_REFUNDS)
    ).filter(is_refund())
    platform_transactions = read_distinct_transactions(spark, source).filter(
        is_payment() | is_refund()
    )
    with ScratchSpace(spark, "allocations") as scratch:
        transactions = scratch.keep(
            _select_payments_and_refunds(
                union_by_name(
                    [
                        platform_transactions,
                        staff_refunds.withColumn("by_staff", F.lit(True)),
                    ]
                )
            )
        )
        allocatable = transactions.filter("has_place")
        refunded_account_rows = skew_aware_join(
            allocatable,
            allocatable.filter("is_refund").select(*_ACCOUNT_KEY).distinct(),
            _ACCOUNT_KEY,
            "inner",
        )
        ledger = scratch.keep(
            aggregate_preceding(
                refunded_account_rows,
                _ACCOUNT_KEY,
                _SORT_COLUMNS,
                F.sum,
                ["paid", "refunded"],
                scratch,
            )
        )
        refunds = scratch.keep(
            _add_refund_coverage(ledger.filter("is_refund"), scratch)
        )

        unallocatable_refunds = transactions.filter("is_refund AND NOT has_place")
        over_refunds = refunds.filter("excess > 0").withColumn(
            "amount", F.col("excess").cast("double")
        )
        excess_dfs = [
            df.select(*_ACCOUNT_KEY, _transaction_ref().alias("refund"), "amount")
            for df in (unallocatable_refunds, over_refunds)
        ]
        allocations = union_by_name(
            [
                _allocate_refunds_to_payments(
                    ledger.filter("NOT is_refund"), refunds, scratch
                ),
                *excess_dfs,
            ]
        ).select(
            F.col("refund._id").alias("refund_id"),
            "refund.by_staff",
            *_ACCOUNT_KEY,
            F.col("refund.time").alias("refunded_at"),
            F.col("payment._id").alias("payment_id"),
            F.col("payment.time").alias("paid_at"),
            "amount",
            F.isnull("payment").alias("is_excess"),
        )
        return materialize(allocations, "refund-allocations")


def _transaction_ref() -> Column:
    return F.struct("_id", "time", "by_staff")


def _select_payments_and_refunds(transactions: DataFrame) -> DataFrame:
    """Select payments and refunds with decimal amounts, so that partial refunds leave no floating-point remainder."""
    amount = F.abs("amount_paid")
    decimal_amount = amount.try_cast("decimal(20, 2)")
    return transactions.select(
        *_ACCOUNT_KEY,
        "_id",
        F.col("transactioncreatedat").alias("time"),
        amount.alias("amount"),
        is_refund().alias("is_refund"),
        all_not_null("by_staff").alias("by_staff"),
        F.when(is_payment(), decimal_amount).alias("paid"),
        F.when(is_refund(), decimal_amount).alias("refunded"),
        (
            all_not_null(*_ACCOUNT_KEY, "transactioncreatedat")
            & (F.zeroifnull(decimal_amount) > 0)
        ).alias("has_place"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _add_refund_coverage(refunds: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each refund's `excess`, and the `start` and `end` of its covered part in the account's cumulative payments.

    An account's cumulative excess is the running maximum of cumulative refunds minus cumulative payments, floored at 0.
    """
    refunded_before = F.zeroifnull("refunded_before")
    excess_before = F.zeroifnull("ahead_before")
    deficit = F.greatest(
        refunded_before + F.col("refunded") - F.zeroifnull("paid_before"), F.lit(0)
    )
    excess = F.greatest(F.col("ahead") - excess_before, F.lit(0))
    start = refunded_before - excess_before
    with_max_deficit = aggregate_preceding(
        refunds.withColumn("ahead", deficit),
        _ACCOUNT_KEY,
        _SORT_COLUMNS,
        F.max,
        ["ahead"],
        scratch,
    )
    return with_max_deficit.withColumns(
        {"excess": excess, "start": start, "end": start + F.col("refunded") - excess}
    )


def _allocate_refunds_to_payments(
    payments: DataFrame, refunds: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the `amount` of each `refund` that is allocated to each `payment`.

    Payments and refunds each form contiguous intervals over the account's cumulative amount. At each interval start, the
    allocation is the overlap of the latest payment and refund starting at or before it, which avoids a range join.
    """
    paid_before = F.zeroifnull("paid_before")
    sides = ["payment", "refund"]
    payment_intervals = payments.withColumns(
        {"start": paid_before, "end": paid_before + F.col("paid")}
    )
    intervals = union_by_name(
        df.select(
            *_ACCOUNT_KEY,
            "start",
            F.struct("end", _transaction_ref().alias("of")).alias(side),
        )
        for side, df in zip(
            sides,
            (payment_intervals, refunds.filter(F.col("start") < F.col("end"))),
            strict=True,
        )
    )
    interval_starts = intervals.groupBy(*_ACCOUNT_KEY, "start").agg(
        *(F.max(side).alias(side) for side in sides)
    )
    payment, refund = (F.coalesce(side, f"{side}_before") for side in sides)
    amount = (F.least(payment["end"], refund["end"]) - F.col("start")).cast("double")
    return (
        aggregate_preceding(
            interval_starts, _ACCOUNT_KEY, ["start"], F.max, sides, scratch
        )
        .filter((payment["end"] > F.col("start")) & (refund["end"] > F.col("start")))
        .select(
            *_ACCOUNT_KEY,
            refund["of"].alias("refund"),
            payment["of"].alias("payment"),
            amount.alias("amount"),
        )
    )
