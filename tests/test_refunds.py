"""Tests for refund allocation against hand-computed results and a FIFO reference implementation."""

import random
from collections import defaultdict, deque

from tallyhouse.analytics.refunds import refund_allocations
from tallyhouse.session import session_settings
from tests.support import assert_same_rows, make_records, write_snapshot

_DEFAULT_TRANSACTION = {
    "learnerobjectid": "ann",
    "entityobjectid": "p1",
    "currency": "USD",
    "status": "Success",
}


def make_transactions(extra_columns, *rows):
    return [
        _DEFAULT_TRANSACTION | row
        for row in make_records(
            f"transactioncreatedat _id amount_paid {extra_columns}", *rows
        )
    ]


def test_refunds_are_allocated_to_remaining_balance_of_prior_payments(spark, tmp_path):
    transactions = make_transactions(
        "",
        ("2024-01-02", "a", "0.3"),
        ("2024-01-03", "b", "5"),
        ("2024-01-04", "own", "-1.2"),
    )
    support_refunds = make_transactions(
        "currency status",
        ("2024-01-01", "early", "-2", "USD", "Success"),
        ("2024-01-02", "at once", "-0.1", "USD", "Success"),
        ("2024-01-03", "failed", "-3", "USD", "Failed"),
        ("2024-01-03", "foreign", "-1", "EUR", "Success"),
        ("2024-01-03", "no currency", "-1", None, "Success"),
        ("soon", "no time", "-1", "USD", "Success"),
        ("2024-01-05", None, "-4.5", "USD", "Success"),
    )
    allocations = refund_allocations(
        spark,
        write_snapshot(
            tmp_path,
            raw_transaction=transactions * 2,
            support_refunds=support_refunds * 2,
        ),
    )
    assert_same_rows(
        allocations.select(
            "refund_id", "by_staff", "payment_id", "amount", "is_excess"
        ),
        [
            ("early", True, None, 2.0, True),
            ("at once", True, "a", 0.1, False),
            *(
                (refund_id, True, None, 1.0, True)
                for refund_id in ("foreign", "no currency", "no time")
            ),
            ("own", False, "a", 0.2, False),
            ("own", False, "b", 1.0, False),
            (None, True, "b", 4.0, False),
            (None, True, None, 0.5, True),
        ],
    )


def test_allocations_match_fifo_reference_across_range_partitions(spark, tmp_path):
    rng = random.Random(1)
    learners = ["shared"] * 6 + ["ann", "bo", "zoe"]
    rows = sorted(
        (
            f"2024-01-0{rng.randint(1, 9)}",
            rng.random() < 0.55,
            f"t{n}",
            rng.randint(1, 9),
            rng.choice(learners),
        )
        for n in range(400)
    )
    unrefunded = defaultdict(deque)
    expected = defaultdict(float)
    for _, is_refund, tx_id, cents, learner in rows:
        queue = unrefunded[learner]
        if is_refund:
            for _ in range(cents):
                expected[tx_id, queue.popleft() if queue else None] += 0.01
        else:
            queue.extend([tx_id] * cents)

    def build_records(for_refunds):
        sign = "-" if for_refunds else ""
        selected_rows = [
            (day, tx_id, f"{sign}0.0{cents}", learner)
            for day, is_refund, tx_id, cents, learner in rows
            if is_refund == for_refunds
        ]
        return make_transactions("learnerobjectid", *selected_rows)

    snapshot_dir = write_snapshot(
        tmp_path,
        raw_transaction=build_records(False),
        support_refunds=build_records(True),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        allocations = refund_allocations(spark, snapshot_dir).select(
            "refund_id", "payment_id", "amount"
        )
    assert_same_rows(
        allocations, [(*pair, amount) for pair, amount in expected.items()]
    )


def test_allocations_are_empty_without_refunds(spark, empty):
    assert refund_allocations(spark, empty).isEmpty()
