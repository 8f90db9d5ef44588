"""Tests for the transaction and participant reports, using small hand-computed cases."""

from tallyhouse.plans import reports
from tallyhouse.sources.warehouse import FileWarehouse, Layer
from tests.support import assert_same_rows, make_records, write_snapshot

SALES = {
    "challenge": make_records(
        "_id title", ("p1", "Run"), ("p1", "Run again"), (None, "No id")
    ),
    "folder": make_records("_id title amount", ("p1", "Notes", " 7.5 ")),
    "raw_transaction": make_records(
        "_id learnerobjectid purchasetype entityobjectid status amount_paid",
        ("doubled", "ann", "CHALLENGE", "p1", "Success", "10"),
        ("failed", "ann", "FOLDER", "p1", "Failed", "1"),
        (None, "ann", "CHALLENGE", None, None, None),
        ("left out", "ann", "EVENT", "p1", "Success", "100"),
        ("anonymous", None, "FOLDER", "gone", "Success", "3"),
    ),
}


def test_transaction_report_fans_out_on_duplicate_products_and_keeps_unmatched_transactions(
    spark, tmp_path
):
    report = reports.report_transaction_details(
        spark, write_snapshot(tmp_path, **SALES)
    )
    totals, null_totals = (21.0, 3, 2, 1), (None,) * 4
    detail_columns = [
        "transaction_id",
        "entity_type",
        "entity_title",
        "entity_amount",
        "is_success",
    ]
    assert_same_rows(
        report.select(
            *detail_columns,
            "total_paid",
            "transaction_count",
            "successful_tx_count",
            "failed_tx_count"
        ),
        [
            ("doubled", "CHALLENGE", "Run", None, True, *totals),
            ("doubled", "CHALLENGE", "Run again", None, True, *totals),
            ("failed", "FOLDER", "Notes", 7.5, False, *totals),
            (None, "CHALLENGE", None, None, False, *totals),
            ("anonymous", "FOLDER", None, None, True, *null_totals),
        ],
    )


def test_learner_summary_includes_null_learner_group(spark, tmp_path):
    summary = reports.learner_revenue_summary(spark, write_snapshot(tmp_path, **SALES))
    assert_same_rows(summary, [("ann", 21.0, 3, 2, 1), (None, 3.0, 1, 1, 0)])


def test_participant_report_counts_calendar_days_and_prioritizes_completed_status(
    spark, tmp_path, warehouse
):
    enrolments = make_records(
        "learnerobjectid programobjectid joineddate completeddate kickedoutdate",
        (
            "overnight",
            "p1",
            "2024-01-01T23:59:00Z",
            "2024-01-02T00:01:00Z",
            "2024-01-03",
        ),
        ("backdated", "p1", "2024-01-05", "2024-01-02", None),
        ("removed", "gone", "2024-01-05", "unreadable", "2024-01-06"),
        ("still in", None, None, None, None),
    )
    snapshot_dir = write_snapshot(
        tmp_path,
        challenge=[{"_id": "p1", "title": "Run"}, {}],
        challenge_participants=enrolments,
    )
    reports.report_challenge_participants(spark, snapshot_dir, warehouse)
    other_warehouse = FileWarehouse(spark, str(tmp_path / "elsewhere"))
    reports.report_challenge_participants(spark, warehouse, other_warehouse)

    for target in (warehouse, other_warehouse):
        report = target.read(Layer.REPORT, "report_challenge_participants")
        assert_same_rows(
            report.select(
                "learnerobjectid",
                "challenge_title",
                "participation_days",
                "completion_status",
            ),
            [
                ("overnight", "Run", 1, "COMPLETED"),
                ("backdated", "Run", -3, "COMPLETED"),
                ("removed", None, None, "KICKED_OUT"),
                ("still in", None, None, "ONGOING"),
            ],
        )
