"""Monthly churn and cohort retention. Rows are aggregated to one per learner and month before any window function."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_payments
from tallyhouse.functions.commerce import is_success, month_start, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.warehouse import Source

_MOVEMENTS = ("new_subscribers", "retained", "returned", "churned")


def subscription_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count each community's new, retained, returning and churned subscribers by month.

    The series ends at the platform's last month with subscription payments, after which everyone would appear churned.
    """
    subscriber_key = ["communityobjectid", "learnerobjectid"]
    month = F.col("month_start")
    paid_months = (
        read_payments(spark, source)
        .filter(
            (F.col("purchasetype") == "SUBSCRIPTION")
            & all_not_null(*subscriber_key, "transactioncreatedat")
        )
        .select(
            *subscriber_key, month_start("transactioncreatedat").alias("month_start")
        )
        .distinct()
    )

    def build_movement(movement_month: Column, movement_type: Column) -> Column:
        return F.struct(
            movement_month.alias("month_start"), movement_type.alias("movement")
        )

    subscriber_window = Window.partitionBy(*subscriber_key).orderBy(month)
    active_movement = (
        F.when(F.col("before").isNull(), "new_subscribers")
        .when(F.col("before") == F.add_months(month, -1), "retained")
        .otherwise("returned")
    )
    churn_movement = F.when(
        ~F.col("after").eqNullSafe(F.add_months(month, 1)), "churned"
    )
    movements = F.array(
        build_movement(month, active_movement),
        build_movement(F.add_months(month, 1), churn_movement),
    )
    monthly_counts = (
        paid_months.withColumns(
            {
                "before": F.lag(month).over(subscriber_window),
                "after": F.lead(month).over(subscriber_window),
            }
        )
        .select("communityobjectid", F.inline(movements))
        .filter(all_not_null("movement"))
        .groupBy("communityobjectid", month)
        .agg(
            F.count_if(F.col("movement") != "churned").alias("subscribers"),
            *(
                F.count_if(F.col("movement") == movement_type).alias(movement_type)
                for movement_type in _MOVEMENTS
            ),
        )
    )
    return monthly_counts.filter(
        month
        <= monthly_counts.filter(F.col("subscribers") > 0).select(F.max(month)).scalar()
    )


def learner_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention and cumulative value per learner, by cohort (month of first successful transaction).

    Free checkouts count as activity, and refunds reduce the value.
    """
    active_months = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_success() & all_not_null("learnerobjectid", "transactioncreatedat"))
        .groupBy("learnerobjectid", month_start("transactioncreatedat").alias("month"))
        .agg(F.sum("amount_paid").alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("learnerobjectid"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_learners"), sum_or_zero("net").alias("net")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_learners").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_learners",
        (F.col("active_learners") / cohort_size).alias("retention"),
        (F.sum("net").over(cohort_window) / cohort_size).alias("value_per_learner"),
    )
