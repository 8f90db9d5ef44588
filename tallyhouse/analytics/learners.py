"""Learner analytics: profiles, RFM scores, rolling activity and product mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import (
    read_free_enrolments,
    read_payments,
    read_product_access,
)
from tallyhouse.functions.commerce import is_payment, sum_or_zero
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.ranks import compute_value_ranks
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Source

_SCORE_LEVELS = 5
_ACTIVITY_WINDOWS = (1, 7, 30)
_AUDIENCE_PRODUCT_TYPES = {
    "in_challenges": "CHALLENGE",
    "in_events": "EVENT",
    "in_folders": "FOLDER",
}


def member_insights(spark: SparkSession, source: Source) -> DataFrame:
    """Build one profile per learner from transactions of any status and free challenge enrolments."""
    spending = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(all_not_null("learnerobjectid"))
        .groupBy("learnerobjectid")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(F.col("amount_paid") > 0).alias("paid_transactions"),
            F.sum("amount_paid").alias("total_amount_spent"),
            F.sort_array(F.collect_set("purchasetype")).alias("product_types"),
            F.max("transactioncreatedat").alias("last_transaction"),
        )
    )
    free_activity = (
        read_free_enrolments(spark, source)
        .groupBy("learnerobjectid")
        .agg(
            F.count_distinct("programobjectid").alias("free_challenges_joined"),
            F.min("joined_date").alias("first_joined_date"),
        )
    )
    return (
        spending.join(free_activity, "learnerobjectid", "full")
        .fillna(
            0, ["total_transactions", "paid_transactions", "free_challenges_joined"]
        )
        .withColumn(
            "product_types",
            F.coalesce("product_types", F.array().cast("array<string>")),
        )
    )


def compute_learner_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per paying learner, materializing the aggregates for reuse.

    Recency is measured in days relative to the latest payment in the dataset, so the result doesn't depend on when
    the job runs.
    """
    learners = materialize(
        read_payments(spark, source)
        .filter(all_not_null("learnerobjectid", "transactioncreatedat"))
        .groupBy("learnerobjectid")
        .agg(
            F.to_date(F.max("transactioncreatedat")).alias("last_day"),
            F.count("*").alias("frequency"),
            F.round(F.sum("amount_paid"), 2).alias("monetary"),
        ),
        "paying-learners",
    )
    recency = F.datediff(learners.select(F.max("last_day")).scalar(), "last_day")
    return learners.select(
        "learnerobjectid", recency.alias("recency_days"), "frequency", "monetary"
    )


def learner_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each paying learner from 1 to 5 on each RFM metric, based on the fraction of learners ranked below them.

    Ties get the same score. To avoid a global sort, exact ranks are used to derive the minimum value for each score
    (at most 15 thresholds), and each learner is compared against those thresholds.
    """
    learners = compute_learner_rfm(spark, source)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    values = learners.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    with ScratchSpace(spark, "rfm") as scratch:
        thresholds = (
            compute_value_ranks(
                values.unpivot([], list(metrics), "name", "merit"),
                ["name"],
                "merit",
                keep_in=scratch,
            )
            .groupBy(
                "name",
                F.expr(f"int(1 + {_SCORE_LEVELS} * below div total)").alias("score"),
            )
            .agg(F.min("merit").alias("lowest"))
            .collect()
        )

    def score_metric(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= row.lowest, row.score)
            for row in thresholds
            if row.name == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return learners.withColumns({name: score_metric(name) for name in metrics})


def rolling_active_learners(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct active learner counts over trailing 1-, 7- and 30-day windows for each day with activity.

    Each learner contributes to a date only through their most recent active day. Active days are first aggregated by
    date and by how long they remain the most recent one. Only that aggregate, whose size is bounded by the date
    range, is exploded across the windows.
    """
    purchases = read_staged(spark, source, TRANSACTIONS).select(
        "learnerobjectid", F.to_date("transactioncreatedat")
    )
    access = read_product_access(spark, source).select(
        "learnerobjectid", F.to_date("placed_at")
    )
    active_days = (
        purchases.union(access)
        .toDF("learner", "day")
        .filter(all_not_null("learner", "day"))
        .distinct()
    )

    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy("learner").orderBy("day")), "day"
    )
    window_counts = {
        f"active_{days}d": F.when(F.col("age") < days, F.col("count"))
        for days in _ACTIVITY_WINDOWS
    }
    return (
        active_days.withColumn(
            "lasts", F.least(days_to_next, F.lit(max(_ACTIVITY_WINDOWS)))
        )
        .groupBy("day", "lasts")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("day", F.col("age")).alias("activity_date"))
        .agg(
            *(
                F.sum(learner_count).alias(name)
                for name, learner_count in window_counts.items()
            )
        )
        .filter(all_not_null("active_1d"))
    )


def learner_product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate learners and revenue by the exact combination of product types used (challenges, events, folders)."""
    purchases = read_staged(spark, source, TRANSACTIONS).select(
        "learnerobjectid", F.when(is_payment(), F.col("amount_paid")).alias("paid")
    )
    usage_flags = [
        F.bool_or(F.col("product_type").eqNullSafe(product_type)).alias(name)
        for name, product_type in _AUDIENCE_PRODUCT_TYPES.items()
    ]
    return (
        union_by_name([purchases, read_product_access(spark, source)])
        .filter(all_not_null("learnerobjectid"))
        .groupBy("learnerobjectid")
        .agg(*usage_flags, F.sum("paid").alias("paid"))
        .groupBy(*_AUDIENCE_PRODUCT_TYPES)
        .agg(
            F.count("*").alias("learners"),
            F.count("paid").alias("paying_learners"),
            sum_or_zero("paid").alias("revenue"),
        )
    )
