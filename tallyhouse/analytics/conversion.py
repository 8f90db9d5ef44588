"""Conversion analytics: free-to-paid conversion and revenue attribution for free challenges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_free_enrolments, read_payments
from tallyhouse.functions.commerce import month_start, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.timelines import as_of_join
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Source


def free_to_paid_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversion rate, mean days to first payment and revenue per monthly cohort.

    A learner's cohort is the month of their first free enrolment. Learners who had already paid by the time they
    enrolled are excluded.
    """
    first_enrolments = (
        read_free_enrolments(spark, source)
        .groupBy("learnerobjectid")
        .agg(F.min("joined_date").alias("started_at"))
        .filter(all_not_null("started_at"))
    )
    payers = (
        read_payments(spark, source)
        .filter(all_not_null("transactioncreatedat"))
        .groupBy("learnerobjectid")
        .agg(
            F.min("transactioncreatedat").alias("first_paid_at"),
            F.sum("amount_paid").alias("paid"),
        )
    )
    first_paid_at = F.col("first_paid_at")
    return (
        first_enrolments.join(payers, "learnerobjectid", "left")
        .filter(first_paid_at.isNull() | (first_paid_at > F.col("started_at")))
        .groupBy(month_start("started_at").alias("cohort_month"))
        .agg(
            F.count("*").alias("starters"),
            F.count(first_paid_at).alias("converted"),
            (F.count(first_paid_at) / F.count("*")).alias("conversion_rate"),
            F.avg(F.datediff(first_paid_at, "started_at")).alias("mean_days_to_pay"),
            sum_or_zero("paid").alias("revenue"),
        )
    )


def free_challenge_revenue_attribution(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Aggregate revenue per free challenge using last-touch attribution.

    Each payment is attributed to the last free challenge the learner joined before paying. Payments with no match in
    the `within` lookback window get a null `challenge_id`, so the result sums to total revenue.
    """
    payments = (
        read_payments(spark, source)
        .groupBy("learnerobjectid", "transactioncreatedat")
        .agg(F.count("*").alias("payments"), F.sum("amount_paid").alias("revenue"))
    )
    enrolments = (
        read_free_enrolments(spark, source)
        .groupBy("learnerobjectid", "joined_date")
        .agg(F.min("programobjectid").alias("challenge_id"))
    )
    with ScratchSpace(spark, "attribution") as scratch:
        attributed_payments = as_of_join(
            payments,
            enrolments,
            ["learnerobjectid"],
            "transactioncreatedat",
            "joined_date",
            scratch,
            within=within,
        )
        totals = attributed_payments.groupBy("challenge_id").agg(
            F.sum("payments").alias("payments"),
            F.count_distinct("learnerobjectid").alias("payers"),
            F.sum("revenue").alias("revenue"),
        )
        return materialize(totals, "attribution")
