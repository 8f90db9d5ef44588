"""Tests for incrementally maintained tables."""

from datetime import datetime

import pytest

from tallyhouse.incremental.monthly_revenue import add_revenue_increment
from tallyhouse.incremental.status_history import (
    STATUS_HISTORY,
    participant_status_history,
)
from tallyhouse.sources.warehouse import Layer
from tests.support import assert_same_rows, make_records, write_snapshot


def test_revenue_increment_restates_months_and_is_idempotent(
    spark, tmp_path, warehouse
):
    columns = "transactioncreatedat amount_paid"
    first_batch = write_snapshot(
        tmp_path / "first",
        raw_transaction=make_records(
            columns, ("2024-01-05", "10"), ("2024-02-05", None)
        ),
    )
    late_batch = write_snapshot(
        tmp_path / "late",
        raw_transaction=make_records(columns, ("2024-01-31", "20"), (None, "10")),
    )

    for label, increment in [
        ("first", first_batch),
        ("late", late_batch),
        ("late", late_batch),
        ("first", first_batch),
    ]:
        summary = add_revenue_increment(spark, increment, warehouse, label)

    assert_same_rows(
        summary.select(
            "month",
            "total_transactions",
            "revenue_percent",
            "previous_transactions",
            "change_kind",
        ),
        [
            (1, 2, 75.0, 1, "RESTATED"),
            (2, 1, None, 1, "UNCHANGED"),
            (None, 1, 25.0, 0, "NEW"),
        ],
    )


def test_status_history_merges_unchanged_versions_into_contiguous_periods(
    spark, tmp_path, warehouse
):
    versions = [
        (5, "ACTIVE"),
        (1, "ACTIVE"),
        (2, "ACTIVE"),
        (3, None),
        (4, None),
        (4, "ACTIVE"),
        (4, "LEFT"),
    ]
    enrolments = make_records(
        "_id updatedat status",
        *(("e1", f"2024-01-0{day}", status) for day, status in versions),
    )
    participant_status_history(
        spark, write_snapshot(tmp_path, challenge_participants=enrolments), warehouse
    )

    day = {number: datetime(2024, 1, number) for number in range(1, 6)}
    assert_same_rows(
        warehouse.read(Layer.REPORT, STATUS_HISTORY),
        [
            ("e1", day[1], day[3], "ACTIVE", False),
            ("e1", day[3], day[4], None, False),
            ("e1", day[4], day[5], "LEFT", False),
            ("e1", day[5], None, "ACTIVE", True),
        ],
    )
