"""Audit well-formed rows for inconsistent labels, business rule violations and late-arriving transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_distinct_transactions
from tallyhouse.functions.commerce import is_success, month_start, sum_or_zero
from tallyhouse.operators.columns import all_not_null, cast_columns, union_by_name
from tallyhouse.operators.ranks import compute_value_ranks
from tallyhouse.plans.staging import SCHEDULE_COLUMN_RENAMES, read_staged
from tallyhouse.schemas import (
    CHALLENGES,
    ENROLMENTS,
    EVENTS,
    FOLDERS,
    GRANTS,
    REGISTRATIONS,
    TRANSACTIONS,
    RawTable,
)
from tallyhouse.sources.warehouse import Source, read_raw

_CHANNEL_COLUMNS = ("paymentprovider", "paymentmethod", "paymentbrand")

# Low-cardinality categorical columns that jobs filter and group by.
_LABEL_COLUMNS = (
    (CHALLENGES, ["pricetype", "currency"]),
    (ENROLMENTS, ["status"]),
    (EVENTS, ["status", "type", "access", "pricetype", "currency"]),
    (REGISTRATIONS, ["status", "currency"]),
    (FOLDERS, ["pricetype", "currency"]),
    (GRANTS, ["status"]),
    (
        TRANSACTIONS,
        [
            "purchasetype",
            "transactiontype",
            "status",
            "currency",
            "originalcurrency",
            *_CHANNEL_COLUMNS,
        ],
    ),
)

# Row-level validation rules for each staging table, mapping rule name to SQL predicate.
_RULES = (
    (
        CHALLENGES,
        {
            "ends_after_start": "end_time >= start_time",
            "minimum_within_list_price": "minamount <= amount",
        },
    ),
    (
        ENROLMENTS,
        {
            "completed_after_joining": "completed_date >= joined_date",
            "not_both_completed_and_removed": "completed_date IS NULL OR kicked_out_date IS NULL",
            "total_includes_checkpoint_points": "totalpoints >= completionpoint",
        },
    ),
    (EVENTS, {"ends_after_start": "end_time >= start_time"}),
    (REGISTRATIONS, {"has_tickets": "quantity > 0"}),
    (
        TRANSACTIONS,
        {
            "time_is_no_placeholder": "transactioncreatedat >= TIMESTAMP '1971-01-01'",
            "recorded_after_it_happened": "createdat >= transactioncreatedat",
            "failure_settles_nothing": "CASE status WHEN 'Failed' THEN amount_paid = 0 END",
            "charge_is_not_negative": "CASE transactiontype WHEN 'CHARGE' THEN amount_paid >= 0 END",
            "refund_is_not_positive": "CASE transactiontype WHEN 'REFUND' THEN amount_paid <= 0 END",
        },
    ),
)


def label_variant_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the labels that differ from a more common label only in case or leading and trailing spaces.

    All jobs compare strings exactly, so a payment with the status ``success`` is silently excluded from revenue.
    """
    labels = union_by_name(
        read_raw(spark, source, table)
        .unpivot([], columns, "column_name", "label")
        .withColumn("table_name", F.lit(table.source_name))
        for table, columns in _LABEL_COLUMNS
    )
    variant_window = Window.partitionBy(
        "table_name", "column_name", F.lower(F.trim("label"))
    )
    return (
        labels.filter(all_not_null("label"))
        .groupBy("table_name", "column_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "usual_label",
            F.first("label").over(variant_window.orderBy(F.desc("row_count"), "label")),
        )
        .filter(F.col("label") != F.col("usual_label"))
    )


def business_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each business rule, count the rows it can be evaluated on and the violations, with an example violating id.

    All rules for a table are evaluated in a single scan. Events are checked as exported, since staging clamps their
    timestamps, which can hide an end time that precedes the start time.
    """

    def read_typed(table: RawTable) -> DataFrame:
        if table is EVENTS:
            return cast_columns(
                read_raw(spark, source, table), table.typed_columns
            ).withColumnsRenamed(SCHEDULE_COLUMN_RENAMES)
        return read_staged(spark, source, table)

    return union_by_name(
        _check_rules(read_typed(table), table, rules) for table, rules in _RULES
    )


def _check_rules(df: DataFrame, table: RawTable, rules: Mapping[str, str]) -> DataFrame:
    rule_metrics = [
        F.struct(
            F.lit(table.source_name).alias("table_name"),
            F.lit(name).alias("rule"),
            F.count(F.expr(predicate)).alias("checked_rows"),
            F.count_if(~F.expr(predicate)).alias("broken_rows"),
            F.min(F.when(~F.expr(predicate), F.col("_id"))).alias("example_id"),
        )
        for name, predicate in rules.items()
    ]
    return df.agg(F.array(*rule_metrics).alias("findings")).select(F.inline("findings"))


def late_recording_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report recording delays and transactions recorded after month end, to show how long to wait before closing a month.

    Transactions are deduplicated to their latest version. `p99_delay_days` is the exact 99th percentile of the
    recording delay, in calendar days, across the month's transactions.
    """
    occurred_at = F.col("transactioncreatedat")
    recorded_at = F.col("createdat")
    is_late = month_start(recorded_at) > month_start(occurred_at)
    delays = (
        read_distinct_transactions(spark, source)
        .filter(all_not_null("transactioncreatedat", "createdat"))
        .select(
            month_start(occurred_at).alias("month_start"),
            F.datediff(recorded_at, occurred_at).alias("days"),
            is_late.cast("int").alias("late_rows"),
            F.when(is_late & is_success(), F.col("amount_paid")).alias("late_revenue"),
        )
    )
    reaches_p99 = 100 * (F.col("below") + F.col("ties")) >= 99 * F.col("total")
    return (
        compute_value_ranks(
            delays,
            ["month_start"],
            "days",
            sums=["late_rows", "late_revenue"],
            few_values=True,
        )
        .groupBy("month_start")
        .agg(
            F.sum("ties").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            sum_or_zero("late_revenue").alias("late_revenue"),
            F.min(F.when(reaches_p99, F.col("days"))).alias("p99_delay_days"),
            F.max("days").alias("longest_delay_days"),
        )
    )
