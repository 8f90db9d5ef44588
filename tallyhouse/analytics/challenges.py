"""Challenge analytics: outcomes, checkpoint funnels, leaderboards and active participants.

A learner can enrol in a challenge multiple times and each enrolment can be exported multiple times, so every analysis
first aggregates to one row per challenge and learner. This also mitigates skew by distributing a very popular
challenge across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.json_lists import parse_checkpoint_items
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.ranks import (
    median_from_ranks,
    top_n_per_group,
    compute_value_ranks,
)
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import CHECKPOINT_ITEM, ENROLMENTS
from tallyhouse.sources.warehouse import Source

PARTICIPANT_KEY = ["challenge_id", "learnerobjectid"]


def read_challenge_participants(spark: SparkSession, source: Source) -> DataFrame:
    """Read staged enrolments with non-null learner and challenge IDs, renaming `programobjectid` to `challenge_id`."""
    enrolments = read_staged(spark, source, ENROLMENTS).withColumnRenamed(
        "programobjectid", "challenge_id"
    )
    return enrolments.filter(all_not_null(*PARTICIPANT_KEY))


def challenge_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute participant counts by outcome, completion rate and median days to completion per challenge."""
    is_completed = F.min("completed_date").isNotNull()
    is_removed = F.count("kicked_out_date") > 0
    outcomes = {
        "completed": is_completed,
        "kicked_out": ~is_completed & is_removed,
        "ongoing": ~is_completed & ~is_removed,
        "winners": F.count("declared_winner_date") > 0,
    }
    participants = (
        read_challenge_participants(spark, source)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.datediff(F.min("completed_date"), F.min("joined_date")).alias("days"),
            *(
                condition.cast("int").alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    return (
        compute_value_ranks(
            participants, ["challenge_id"], "days", sums=list(outcomes), few_values=True
        )
        .groupBy("challenge_id")
        .agg(
            F.sum("ties").alias("participants"),
            *(F.sum(name).alias(name) for name in outcomes),
            (F.sum("completed") / F.sum("ties")).alias("completion_rate"),
            median_from_ranks("days").alias("median_days"),
        )
    )


def challenge_checkpoint_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the learners who reached and completed each challenge checkpoint.

    `completed_share` is relative to all participants in the challenge.
    """
    # Append a null sentinel to every enrolment, so the null-index group counts all of the challenge's participants.
    sentinel = F.array(F.lit(None).cast(CHECKPOINT_ITEM))
    items = F.coalesce(
        F.concat(parse_checkpoint_items(F.col("items")), sentinel), sentinel
    )
    total_participants = F.max("learners_reached").over(
        Window.partitionBy("challenge_id")
    )
    return (
        read_challenge_participants(spark, source)
        .select(*PARTICIPANT_KEY, F.explode(items).alias("item"))
        .groupBy(*PARTICIPANT_KEY, F.col("item.index").alias("checkpoint_index"))
        .agg(
            F.bool_or(F.col("item.completionStatus") == "COMPLETED").alias("completed")
        )
        .groupBy("challenge_id", "checkpoint_index")
        .agg(
            F.count("*").alias("learners_reached"),
            F.count_if("completed").alias("learners_completed"),
        )
        .withColumn("completed_share", F.col("learners_completed") / total_participants)
        .filter(all_not_null("checkpoint_index"))
    )


def challenge_leaderboard(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top `count` learners by points in each challenge, breaking ties by earliest completion."""
    scores = (
        read_challenge_participants(spark, source)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.max("totalpoints").alias("points"),
            F.min("completed_date").alias("completed_date"),
        )
        .filter(all_not_null("points"))
    )
    sort_order = [
        F.desc("points"),
        F.asc_nulls_last("completed_date"),
        F.asc("learnerobjectid"),
    ]
    top_learners = top_n_per_group(scores, ["challenge_id"], sort_order, count)
    return top_learners.select(
        "challenge_id", "place", "learnerobjectid", "points", "completed_date"
    )


def challenge_active_participants(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily entries, departures and end-of-day active participants per challenge.

    Only days with an entry or departure are returned. A learner's departure date is their earliest completion or
    removal date, clamped to be no earlier than their entry date.
    """

    def build_event(activity_date: Column, is_entry: bool) -> Column:
        return F.struct(
            activity_date.alias("activity_date"), F.lit(is_entry).alias("is_entry")
        )

    entry_date = F.to_date("joined")
    end_date = F.to_date("ended")
    departure_date = F.when(end_date < entry_date, entry_date).otherwise(end_date)
    cumulative_window = Window.partitionBy("challenge_id").orderBy("activity_date")
    return (
        read_challenge_participants(spark, source)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("joined_date").alias("joined"),
            F.min(F.least("completed_date", "kicked_out_date")).alias("ended"),
        )
        .filter(all_not_null("joined"))
        .select(
            "challenge_id",
            F.inline(
                F.array(
                    build_event(entry_date, True), build_event(departure_date, False)
                )
            ),
        )
        .filter(all_not_null("activity_date"))
        .groupBy("challenge_id", "activity_date")
        .agg(
            F.count_if("is_entry").alias("entered"),
            F.count_if(~F.col("is_entry")).alias("departed"),
        )
        .withColumn(
            "active_at_close",
            F.sum(F.col("entered") - F.col("departed")).over(cumulative_window),
        )
    )
