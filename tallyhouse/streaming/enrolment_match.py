"""Match challenge payments to subsequent enrolments to find learners who paid but were not enrolled.

An outer stream-stream join requires a watermark and would drop late rows. Instead, each payment is written immediately,
even if unmatched, and re-evaluated whenever a candidate enrolment arrives.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.commerce import is_payment
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.timelines import as_of_join
from tallyhouse.plans.staging import clean_enrolments, clean_transactions
from tallyhouse.sources.keyed_table import period_partition_expr
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import FileWarehouse, Layer
from tallyhouse.streaming.batches import rows_near
from tallyhouse.streaming.runner import StreamRunner

# The report table of matched and unmatched payments, and the staging table of enrolment timestamps seen so far.
PAYMENT_ENROLMENTS = "payment_enrolments"
ENROLMENT_TIMES = "joining_times"

_PARTICIPANT_KEY = ["learnerobjectid", "challenge_id"]
_PAYMENT_COLUMNS = ["transaction_id", *_PARTICIPANT_KEY, "paid_at"]
_ENROLMENT_COLUMNS = [*_PARTICIPANT_KEY, "joined_at"]


def start_purchase_enrolment_match(
    runner: StreamRunner,
    raw_transactions: DataFrame,
    raw_enrolments: DataFrame,
    within: timedelta = timedelta(hours=1),
    period: str = "day",
) -> StreamingQuery:
    """Maintain a table of challenge payments, each matched to the first subsequent enrolment `within` the time limit.

    The tables are partitioned by `period`, and each micro-batch reads only the partitions near its event times.
    """
    payments = (
        clean_transactions(raw_transactions)
        .filter(
            is_payment() & (F.col("purchasetype") == "CHALLENGE") & all_not_null("_id")
        )
        .select("_id", "learnerobjectid", "entityobjectid", "transactioncreatedat")
        .toDF("transaction_id", *_PARTICIPANT_KEY, "time")
    )
    enrolments = clean_enrolments(raw_enrolments).select(
        "learnerobjectid", "programobjectid", "joined_date"
    )
    arrivals = union_by_name(
        [payments, enrolments.toDF(*_PARTICIPANT_KEY, "time")]
    ).filter(all_not_null(*_PARTICIPANT_KEY, "time"))
    return runner.for_each_batch(
        arrivals,
        PAYMENT_ENROLMENTS,
        partial(_match_batch, runner.warehouse, within, period),
    )


def _match_batch(
    warehouse: FileWarehouse,
    within: timedelta,
    period: str,
    arrivals: DataFrame,
    _: int,
) -> None:
    """Upsert a batch's enrolments, then match its payments and any stored payments those enrolments could affect.

    Both writes depend only on the full set of events received so far, so replaying a batch is idempotent.
    """
    enrolment_table = warehouse.keyed(
        Layer.STAGING,
        ENROLMENT_TIMES,
        _ENROLMENT_COLUMNS,
        period_partition_expr("joined_at", period),
    )
    match_table = warehouse.keyed(
        Layer.REPORT,
        PAYMENT_ENROLMENTS,
        _PAYMENT_COLUMNS,
        period_partition_expr("paid_at", period),
    )
    read_candidates = partial(rows_near, keys=_PARTICIPANT_KEY, margin=within)

    with ScratchSpace(arrivals.sparkSession, "enrolment-match") as scratch:
        arrivals = scratch.keep(arrivals.distinct())
        new_enrolments = (
            arrivals.filter(~all_not_null("transaction_id"))
            .withColumnRenamed("time", "joined_at")
            .select(*_ENROLMENT_COLUMNS)
        )
        new_payments = arrivals.filter(
            all_not_null("transaction_id")
        ).withColumnRenamed("time", "paid_at")
        enrolment_table.upsert(new_enrolments)

        affected_payments = read_candidates(
            match_table, new_payments, "paid_at", new_enrolments, "joined_at"
        )
        payments = scratch.keep(
            union_by_name([new_payments, affected_payments]).distinct()
        )
        candidate_enrolments = read_candidates(
            enrolment_table, new_enrolments, "joined_at", payments, "paid_at"
        )
        join_next_enrolment = partial(
            as_of_join, within=within, forward=True, same_instant=True
        )
        matched = join_next_enrolment(
            payments,
            candidate_enrolments,
            _PARTICIPANT_KEY,
            "paid_at",
            "joined_at",
            scratch,
        )
        match_table.upsert(
            matched.select(
                *_PAYMENT_COLUMNS,
                "joined_at",
                all_not_null("joined_at").alias("enrolled"),
            )
        )
