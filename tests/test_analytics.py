"""Edge case tests for the analytics jobs, using inputs small enough to verify by hand."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from tallyhouse.analytics import (
    challenges,
    conversion,
    learners,
    payments,
    retention,
    revenue,
)
from tests.support import (
    assert_same_rows,
    write_payments_snapshot,
    make_records,
    select_rows,
    write_snapshot,
)


def test_double_charge_requires_different_id_within_ten_minutes(spark, tmp_path):
    ids_by_time = {
        "10:55:00": "first",
        "11:05:00": "suspect",
        "11:15:00.001": "too late",
        "11:16:00": "too late",
    }
    folder = write_payments_snapshot(
        tmp_path,
        "_id",
        *((f"2024-01-01 {time}", txn_id) for time, txn_id in ids_by_time.items()),
    )
    suspects = payments.double_charge_suspects(spark, folder).select(
        "transaction_id", "previous_id"
    )
    assert_same_rows(suspects, [("suspect", "first")])


def test_payment_recovery_must_be_strictly_after_failure_and_within_one_week(
    spark, tmp_path
):
    failures = [
        (time, "Failed", None)
        for time in ("2023-12-31 23:59:59", "2024-01-01", "2024-01-08")
    ]
    recoveries = [("2024-01-08", "Success", amount) for amount in ("5", "9")]
    assert_same_rows(
        payments.failed_payment_recovery(
            spark,
            write_payments_snapshot(
                tmp_path, "status amount_paid", *failures, *recoveries
            ),
        ),
        [
            ("ann", "p1", datetime(2023, 12, 31, 23, 59, 59), None, None),
            ("ann", "p1", datetime(2024, 1, 1), datetime(2024, 1, 8), 9.0),
            ("ann", "p1", datetime(2024, 1, 8), None, None),
        ],
    )


def test_refund_matches_latest_payment_with_same_amount(spark, tmp_path):
    amounts = {"old": "5", "last": "5", "other": "7", "full": "-5", "partial": "-2"}
    rows = [
        (f"2024-01-0{day}", txn_id, amount)
        for day, (txn_id, amount) in enumerate(amounts.items(), 1)
    ]
    matches = payments.refund_matches(
        spark, write_payments_snapshot(tmp_path, "_id amount_paid", *rows)
    )
    assert_same_rows(
        matches.select("refund_id", "payment_id"), [("full", "last"), ("partial", None)]
    )


def test_refund_matching_uses_each_payment_once_and_keeps_all_refunds(spark, tmp_path):
    transactions = [
        ("a", "5"),
        ("b", "5"),
        ("first", "-5"),
        (None, "-5"),
        ("surplus", "-5"),
    ]
    rows = [
        (f"2024-01-0{day}", *transaction)
        for day, transaction in enumerate(transactions, 1)
    ]
    matches = payments.refund_matches(
        spark, write_payments_snapshot(tmp_path, "_id amount_paid", *rows, *rows)
    )
    assert_same_rows(
        matches.select("refund_id", "payment_id"),
        [("first", "b"), (None, "a"), ("surplus", None)],
    )


def test_refund_matching_agrees_with_lifo_reference_implementation(spark, messy):
    columns = "transactioncreatedat, amount_paid < 0, _id, learnerobjectid, entityobjectid, abs(amount_paid)"
    settled_clause = "status = 'Success' AND amount_paid <> 0 ORDER BY ALL NULLS FIRST"
    unmatched_payments = defaultdict(list)
    expected = []
    for time, is_refund, txn_id, *match_key in select_rows(
        messy, columns, "distinct_transactions", settled_clause
    ):
        stack = unmatched_payments[tuple(match_key)]
        if is_refund:
            has_match = stack and time and time - stack[-1][1] <= timedelta(days=180)
            expected.append(
                (
                    txn_id,
                    *match_key,
                    time,
                    *(stack.pop() if has_match else (None, None)),
                )
            )
        elif time and None not in match_key:
            stack.append((txn_id, time))
    assert any(row[-1] for row in expected)
    assert_same_rows(payments.refund_matches(spark, messy), expected)


def test_statements_include_transactions_missing_timestamp_id_or_community(
    spark, tmp_path
):
    rows = [
        ("soon", "t1", "c1", "1"),
        *[("2024-01-05", None, "c1", "10")] * 2,
        ("2024-01-05", "t2", None, "100"),
    ]
    statements = revenue.community_statements(
        spark,
        write_payments_snapshot(tmp_path, "_id communityobjectid amount_paid", *rows),
    )
    assert_same_rows(
        statements.select(
            "communityobjectid", "month_start", "earned", "earned_to_date"
        ),
        [
            ("c1", None, 1.0, 1.0),
            ("c1", date(2024, 1, 1), 10.0, 11.0),
            (None, date(2024, 1, 1), 100.0, 100.0),
        ],
    )


def test_statements_deduplicate_transactions_to_latest_version(spark, tmp_path):
    folder = write_payments_snapshot(
        tmp_path,
        "_id updatedat amount_paid ischargeback",
        ("2024-01-05", "twice", None, "0.1", None),
        ("2024-01-05", "twice", None, "0.1", None),
        ("2024-01-06", "disputed", "2024-01-06", "0.2", "false"),
        ("2024-01-06", "disputed", "2024-03-01", "0.2", "true"),
        ("2024-02-01", "refund", None, "-0.1", None),
    )
    assert sorted(revenue.community_statements(spark, folder).collect()) == [
        ("c1", "USD", date(2024, 1, 1), 0.3, 0.0, 0.2, 0.1, 0.1),
        ("c1", "USD", date(2024, 2, 1), 0.0, 0.1, 0.0, -0.1, 0.0),
    ]


def test_subscription_churn_counts_churn_and_returns_only_through_last_month(
    spark, tmp_path
):
    churn = retention.subscription_churn(
        spark,
        write_payments_snapshot(
            tmp_path, "", ["2024-01-31"], ["2024-02-01"], ["2024-05-15"]
        ),
    )
    assert_same_rows(
        churn.selectExpr(
            "month(month_start)",
            "subscribers",
            "new_subscribers",
            "retained",
            "returned",
            "churned",
        ),
        [
            (1, 1, 1, 0, 0, 0),
            (2, 1, 0, 1, 0, 0),
            (3, 0, 0, 0, 0, 1),
            (5, 1, 0, 0, 1, 0),
        ],
    )


def test_rfm_scores_are_equal_for_tied_learners(spark, tmp_path):
    rows = [("2024-01-01", f"l{index}", amount) for index, amount in enumerate("11123")]
    scores = learners.learner_rfm_scores(
        spark, write_payments_snapshot(tmp_path, "learnerobjectid amount_paid", *rows)
    )
    expected = [(1.0, 1, 1)] * 3 + [(2.0, 4, 1), (3.0, 5, 1)]
    assert_same_rows(
        scores.select("monetary", "monetary_score", "recency_score"), expected
    )


def test_rolling_activity_windows_span_exactly_seven_and_thirty_days(spark, tmp_path):
    activity = {
        "2024-01-01": "ann",
        "2024-01-07": "bo",
        "2024-01-08": "bo",
        "2024-01-30": "cy",
        "2024-01-31": "cy",
    }
    active = learners.rolling_active_learners(
        spark, write_payments_snapshot(tmp_path, "learnerobjectid", *activity.items())
    )
    assert_same_rows(
        active.selectExpr("day(activity_date)", "active_1d", "active_7d", "active_30d"),
        [(1, 1, 1, 1), (7, 1, 2, 2), (8, 1, 1, 2), (30, 1, 1, 3), (31, 1, 1, 2)],
    )


def test_payment_is_attributed_to_latest_free_challenge_in_thirty_day_lookback(
    spark, tmp_path
):
    join_dates = {
        "old": "2023-12-31",
        "b": "2024-01-01",
        "a": "2024-01-01",
        "dear": "2024-01-02",
    }
    folder = write_payments_snapshot(
        tmp_path,
        "amount_paid",
        ("2024-01-01", "1"),
        ("2024-01-31", "10"),
        ("2024-01-31 00:00:01", "100"),
        challenge=[
            {"_id": name, "minamount": "5" if name == "dear" else "0"}
            for name in join_dates
        ],
        challenge_participants=[
            {"learnerobjectid": "ann", "programobjectid": name, "joineddate": time}
            for name, time in join_dates.items()
        ],
    )
    attribution = conversion.free_challenge_revenue_attribution(spark, folder).select(
        "challenge_id", "revenue"
    )
    assert_same_rows(attribution, [("old", 1.0), ("a", 10.0), (None, 100.0)])


def test_challenge_departure_never_precedes_entry(spark, tmp_path):
    enrolments = make_records(
        "programobjectid learnerobjectid joineddate completeddate kickedoutdate",
        ("p1", "stays", "2024-01-01", None, None),
        ("p1", "backdated", "2024-01-03", "2024-01-02", None),
        ("p1", "removed", "2024-01-01", "2024-01-09", None),
        ("p1", "removed", None, None, "2024-01-05"),
    )
    active = challenges.challenge_active_participants(
        spark, write_snapshot(tmp_path, challenge_participants=enrolments)
    )
    assert_same_rows(
        active.selectExpr(
            "day(activity_date)", "entered", "departed", "active_at_close"
        ),
        [(1, 2, 0, 2), (3, 1, 1, 2), (5, 0, 1, 1)],
    )
