"""Classifiers for challenge completion, payment failure and free-to-paid conversion, trained on pre-cutoff data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.challenges import PARTICIPANT_KEY, read_challenge_participants
from tallyhouse.functions.commerce import (
    is_resolved_payment_attempt,
    is_failure,
    is_success,
)
from tallyhouse.functions.values import timestamp_literal
from tallyhouse.models.training import fit_and_predict, publish_scores
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import max_row_per_key
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import CHALLENGES, TRANSACTIONS
from tallyhouse.sources.warehouse import Source, Target, open_target

_CONVERSION_MONTHS = 3


def _log_ratio(value: Column, typical: float) -> Column:
    """Log-scale a count or amount so that `typical` maps to 0, which has the same effect as a missing value."""
    return F.log((F.abs(value.cast("double")) + 1) / (typical + 1))


def challenge_completion_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Predict the probability of challenge completion for each participant who joined on or after `cutoff`.

    The features cover only the challenge's configuration: its duration, price and rules. The model predicts eventual
    completion, so its probabilities exceed the completion rate observed so far among recent participants.
    """
    features = {
        "pricetype": F.col("pricetype"),
        "price": _log_ratio(F.col("amount"), typical=0),
        "length": _log_ratio(F.col("durationindays"), typical=14),
        "checkpoint_length": _log_ratio(F.col("checkpointdurationindays"), typical=3),
        "step_by_step": F.col("stepbystepunlocking"),
        "fully_prepared": F.col("areallcheckpointsnotempty"),
        "accepts_late_work": F.col("enablecheckpointsubmissionafterdeadline"),
    }
    versions = (
        read_staged(spark, source, CHALLENGES)
        .withColumns(features)
        .withColumnRenamed("_id", "challenge_id")
    )
    challenges = max_row_per_key(
        versions, ["challenge_id"], ["updated_date", *features]
    )
    participants = (
        read_challenge_participants(spark, source)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("joined_date").alias("joined_date"),
            (F.count("completed_date") > 0).alias("completed"),
        )
    )
    examples = skew_aware_join(
        participants, challenges.select("challenge_id", *features), ["challenge_id"]
    )
    is_before_cutoff = F.col("joined_date") < timestamp_literal(cutoff)
    scores = fit_and_predict(
        examples.filter(is_before_cutoff),
        examples.filter(~is_before_cutoff),
        "completed",
        list(features),
    )
    scores = scores.select(
        "learnerobjectid", "challenge_id", "joined_date", "completed", "probability"
    )
    return publish_scores(
        open_target(spark, target), "challenge_completion", scores, "completed"
    )


def payment_failure_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Predict the probability of failure for each payment attempt made on or after `cutoff`.

    The settled amount is excluded to avoid target leakage: it is often zero only because the attempt failed.
    """

    def build_category(*columns: str) -> Column:
        return F.lower(F.concat_ws("/", *map(F.trim, columns)))

    features = {
        "provider": build_category("paymentprovider"),
        "method": build_category("paymentmethod"),
        "channel": build_category("paymentprovider", "paymentmethod"),
        "brand": build_category("paymentbrand"),
        "payer_currency": build_category("originalcurrency"),
        "is_converted": build_category("originalcurrency")
        != build_category("currency"),
        "product_type": build_category("purchasetype"),
        "is_retry": F.col("retrycount") > 0,
        "is_renewal": F.col("isrenewalpayment"),
        "size": F.round(_log_ratio(F.col("originalamount"), typical=100) / 4, 1),
    }
    examples = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_resolved_payment_attempt())
        .withColumns({**features, "failed": is_failure()})
    )
    is_before_cutoff = F.col("transactioncreatedat") < timestamp_literal(cutoff)
    scores = fit_and_predict(
        examples.filter(is_before_cutoff),
        examples.filter(~is_before_cutoff),
        "failed",
        list(features),
    )
    scores = scores.select(
        F.col("_id").alias("transaction_id"),
        "transactioncreatedat",
        "failed",
        "probability",
    )
    return publish_scores(
        open_target(spark, target), "payment_failure", scores, "failed"
    )


def free_to_paid_propensity(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: str = "2025-04-01",
) -> DataFrame:
    """Predict the probability that each learner with only free products at `cutoff` converts within three months.

    The model is trained on a snapshot from three months earlier, whose labels are fully observed by `cutoff`.
    """
    successful_transactions = read_staged(spark, source, TRANSACTIONS).filter(
        is_success() & all_not_null("learnerobjectid")
    )
    features = {
        "idleness": _log_ratio(F.col("days_idle"), typical=30),
        "tenure": _log_ratio(F.col("days_known"), typical=30),
        "activity": _log_ratio(F.col("free_transactions"), typical=1),
    }
    history = successful_transactions.filter(
        F.col("transactioncreatedat") < timestamp_literal(cutoff)
    )
    training_df = _label_free_learners(
        history, F.add_months(timestamp_literal(cutoff), -_CONVERSION_MONTHS)
    ).withColumns(features)
    scoring_df = _label_free_learners(
        successful_transactions, timestamp_literal(cutoff)
    ).withColumns(features)
    scores = fit_and_predict(training_df, scoring_df, "converted", list(features))
    scores = scores.select(
        "learnerobjectid", "free_transactions", "converted", "probability"
    )
    return publish_scores(
        open_target(spark, target), "free_to_paid_propensity", scores, "converted"
    )


def _label_free_learners(
    successful_transactions: DataFrame, cutoff: Column
) -> DataFrame:
    """Return learners with only free transactions before `cutoff`, labelled by payment within the conversion window."""
    created_at = F.col("transactioncreatedat")
    first_paid_at = F.col("first_paid_at")
    return (
        successful_transactions.groupBy("learnerobjectid")
        .agg(
            F.count_if(created_at < cutoff).alias("free_transactions"),
            F.datediff(cutoff, F.min(created_at)).alias("days_known"),
            F.datediff(cutoff, F.max(F.when(created_at < cutoff, created_at))).alias(
                "days_idle"
            ),
            F.min(F.when(F.col("amount_paid") > 0, created_at)).alias("first_paid_at"),
        )
        .filter(
            (F.col("free_transactions") > 0)
            & (first_paid_at.isNull() | (first_paid_at >= cutoff))
        )
        .withColumn(
            "converted",
            F.coalesce(
                first_paid_at < F.add_months(cutoff, _CONVERSION_MONTHS), F.lit(False)
            ),
        )
    )
