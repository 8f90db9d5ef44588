"""Sessionize each learner's transactions into checkout sessions, with a default inactivity gap of 30 minutes.

Spark's session windows either drop late rows or re-emit all sessions in every batch. This job uses the sessions table
as state instead. Each batch is merged with adjacent sessions, so an arbitrarily late row can extend one or merge two.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.commerce import is_failure, is_success
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.timelines import floor_to, to_micros
from tallyhouse.plans.staging import clean_transactions
from tallyhouse.sources.keyed_table import KeyedTable, period_partition_expr
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import Layer
from tallyhouse.streaming.runner import StreamRunner

# The report table of sessions and its primary key.
CHECKOUT_SESSIONS = "checkout_sessions"
SESSION_KEY = ["learnerobjectid", "session_start"]

# The staging table used for partition pruning: the latest session end date for each session start date.
SESSION_PARTITION_BOUNDS = "checkout_session_reach"

_LEARNER_KEY = ["learnerobjectid"]
_INTERVAL_COLUMNS = ("session_start", "session_end")
_SUM_COLUMNS = ("transactions", "failures", "net_paid")


def start_checkout_sessions(
    runner: StreamRunner,
    raw_transactions: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    period: str = "day",
) -> StreamingQuery:
    """Maintain a table of checkout sessions, including open sessions.

    The table is partitioned by the `period` in which sessions start.
    """
    sessions = runner.warehouse.keyed(
        Layer.REPORT,
        CHECKOUT_SESSIONS,
        SESSION_KEY,
        period_partition_expr("session_start", period),
    )
    partition_bounds = runner.warehouse.keyed(
        Layer.STAGING, SESSION_PARTITION_BOUNDS, ["first_day"]
    )
    staged = clean_transactions(raw_transactions)
    transactions = staged.select(
        *_LEARNER_KEY, "transactioncreatedat", "status", "amount_paid"
    )
    return runner.for_each_batch(
        transactions,
        CHECKOUT_SESSIONS,
        partial(add_to_sessions, sessions, partition_bounds, gap=gap),
    )


def add_to_sessions(
    sessions: KeyedTable,
    reaches: KeyedTable,
    transactions: DataFrame,
    batch_id: int,
    gap: timedelta,
) -> None:
    """Merge a batch of staged transactions into the sessions table, skipping it if it was already applied."""
    label = f"batch {batch_id}"
    if sessions.has_applied(label):
        return
    events = transactions.filter(
        all_not_null(*_LEARNER_KEY, "transactioncreatedat")
    ).select(
        *_LEARNER_KEY,
        *(F.col("transactioncreatedat").alias(name) for name in _INTERVAL_COLUMNS),
        F.lit(1).alias("transactions"),
        F.when(is_failure(), 1).otherwise(0).alias("failures"),
        F.coalesce(F.when(is_success(), F.col("amount_paid")), F.lit(0.0)).alias(
            "net_paid"
        ),
    )
    with ScratchSpace(transactions.sparkSession, "sessions") as scratch:
        events = scratch.keep(events)
        changes = scratch.keep(
            _compute_session_changes(
                _read_candidate_sessions(sessions, reaches, events, gap), events, gap
            )
        )
        date_ranges = changes.select(*map(F.to_date, _INTERVAL_COLUMNS)).toDF(
            "first_day", "last_day"
        )
        reaches.upsert(
            date_ranges.filter(all_not_null("last_day")).distinct(), prefer=["last_day"]
        )
        sessions.upsert(changes, delete_if=~all_not_null("session_end"), label=label)


def _read_candidate_sessions(
    sessions: KeyedTable, reaches: KeyedTable, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Read sessions for the batch's learners, scanning only partitions whose date bounds are within `gap` of an event."""
    if not reaches.exists():
        return events.limit(0)
    event_time = F.col("session_start")
    batch_days = events.select(
        F.explode(
            F.sequence(F.to_date(event_time - gap), F.to_date(event_time + gap))
        ).alias("day")
    ).distinct()
    covered_days = reaches.read().withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    start_days = covered_days.join(batch_days, "day").select(
        F.col("first_day").alias("session_start")
    )
    learners = events.select(*_LEARNER_KEY).distinct()
    return skew_aware_join(
        sessions.read_around(start_days, events), learners, _LEARNER_KEY, "left_semi"
    )


def _compute_session_changes(
    existing_sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus a tombstone (null `session_end`) for each superseded session key.

    Intervals that start in the same time bucket of width `gap` always merge, so they are pre-aggregated. Even for a
    hot learner key, the window then processes at most one row per bucket, with at most one existing session start.
    """
    start, end = map(F.col, _INTERVAL_COLUMNS)
    agg_exprs = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.max("is_new").alias("is_new"),
    ]
    agg_exprs += [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    learner_window = Window.partitionBy(*_LEARNER_KEY).orderBy(start)
    session_cutoff = F.max(F.unix_micros(end)).over(
        learner_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + to_micros(gap)
    changed_sessions = (
        union_by_name(
            [
                existing_sessions.withColumn("stored_start", start),
                events.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*_LEARNER_KEY, floor_to(F.unix_micros(start), gap))
        .agg(*agg_exprs, F.max("stored_start").alias("stored_start"))
        .withColumn("after_gap", F.unix_micros(start) > session_cutoff)
        .withColumn("gaps", F.count_if("after_gap").over(learner_window))
        .groupBy(*_LEARNER_KEY, "gaps")
        .agg(*agg_exprs, F.collect_list("stored_start").alias("stored_starts"))
        .filter("is_new")
    )
    key = F.col("key")
    return changed_sessions.withColumn(
        "key", F.explode(F.array_union(F.array(start), "stored_starts"))
    ).select(
        *_LEARNER_KEY,
        key.alias("session_start"),
        F.when(key == start, end).alias("session_end"),
        *_SUM_COLUMNS,
    )
