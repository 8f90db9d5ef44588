"""Audit tests for nulls, duplicates and boundary values, using inputs small enough to verify by hand."""

from datetime import date, datetime

from tallyhouse.audits import deliveries, integrity, plausibility, values
from tallyhouse.schemas import FOLDERS
from tests.support import (
    assert_same_rows,
    make_delivery,
    write_payments_snapshot,
    make_records,
    write_snapshot,
)


def test_schema_drift_counts_only_loadable_files_and_lists_missing_columns(
    spark, tmp_path
):
    files = [
        make_delivery(FOLDERS, content, day)
        for day, content in enumerate(["_ID, title", "_id\nf1", "title,Title"], 1)
    ]
    drift = deliveries.export_schema_drift(spark, write_snapshot(tmp_path, files))
    day1 = datetime(2025, 7, 1)
    day2 = datetime(2025, 7, 2)
    assert_same_rows(
        drift.filter(
            "table_name = 'folder' AND trim(column_name) IN ('_id', 'title')"
        ).drop("table_name"),
        [
            ("_id", True, 2, 0, day1, day2),
            (" title", False, 1, 1, day1, day1),
            ("title", True, 0, 2, None, None),
        ],
    )


def test_raw_value_audit_counts_null_unparseable_out_of_range_and_truncated_values(
    spark, tmp_path
):
    rows = [
        (None, None),
        ("", "3000000000"),
        ("2100-01-01", "2.0"),
        *[("2100-01-01 00:00:01", "2.5")] * 2,
    ]
    audit = values.raw_value_audit(
        spark,
        write_snapshot(
            tmp_path, event_attendees=make_records("createdat amount", *rows)
        ),
    )
    assert_same_rows(
        audit.filter(
            "table_name = 'event_attendees' AND column_name IN ('createdat', 'amount')"
        ).drop("table_name"),
        [("createdat", "time", 5, 1, 1, 2, 0), ("amount", "whole", 5, 1, 1, 0, 2)],
    )


def test_json_shape_audit_flags_misalignment_only_for_partially_populated_entries(
    spark, tmp_path
):
    json_values = [
        None,
        "[]",
        '[{"country":"IN"},{"country":"IN"}]',
        "[3,4]",
        "{broken}",
        " []",
    ]
    audit = values.json_shape_audit(
        spark,
        write_snapshot(
            tmp_path, folder=make_records("countrywiseprice", *zip(json_values))
        ),
    )
    assert_same_rows(
        audit.drop("table_name", "column_name"),
        [
            ("MISSING", 1, 0, 0, 0),
            ("ARRAY", 3, 2, 2, 1),
            ("OBJECT", 1, 1, 1, 0),
            ("OTHER", 1, 0, 0, 0),
        ],
    )


def test_duplicate_key_audit_is_per_table_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rows = make_records(
        "_id title",
        ("a", None),
        ("a", None),
        ("a", ""),
        ("b", "x"),
        (None, "x"),
        (None, "x"),
    )
    audit = integrity.duplicate_key_audit(
        spark, write_snapshot(tmp_path, folder=rows, challenge=[{"_id": "b"}])
    )
    assert_same_rows(audit, [("folder", "a", 3, 2)])


def test_orphan_reference_audit_selects_parent_table_by_purchase_type(spark, tmp_path):
    purchases = [
        ("FOLDER", "p1"),
        ("EVENT", "p1"),
        ("EVENT", "p1"),
        ("FOLDER", None),
        ("folder", "gone"),
    ]
    rows = [(None, *row) for row in purchases]
    folder = write_payments_snapshot(
        tmp_path,
        "purchasetype entityobjectid",
        *rows,
        folder=[{"_id": "p1"}, {"_id": "p1"}, {}]
    )
    assert_same_rows(
        integrity.orphan_reference_audit(spark, folder),
        [
            ("raw_transaction", "community_events", "p1", 2, 1),
            ("raw_transaction", "folder", None, 1, 1),
        ],
    )


def test_revenue_reconciliation_detects_join_fanout_and_excluded_purchase_types(
    spark, tmp_path
):
    rows = [(None, "FOLDER", "p1"), (None, "FOLDER", "gone"), (None, None, "p1")]
    folder = write_payments_snapshot(
        tmp_path, "purchasetype entityobjectid", *rows, folder=[{"_id": "p1"}] * 2
    )
    assert_same_rows(
        integrity.report_revenue_reconciliation(spark, folder),
        [("FOLDER", 2, 10.0, 3, 15.0, 1, 1), (None, 1, 5.0, 0, 0.0, 0, 0)],
    )


def test_label_variant_audit_covers_original_currency_and_payment_brand(
    spark, tmp_path
):
    rows = make_records(
        "originalcurrency paymentbrand",
        ("INR", "visa"),
        ("INR", "visa"),
        ("inr", "visa "),
        (None, None),
    )
    assert_same_rows(
        plausibility.label_variant_audit(
            spark, write_snapshot(tmp_path, raw_transaction=rows)
        ).drop("table_name"),
        [("originalcurrency", "inr", 1, "INR"), ("paymentbrand", "visa ", 1, "visa")],
    )


def test_business_rule_audit_detects_end_before_start_outside_clamped_range(
    spark, tmp_path
):
    rows = make_records(
        "_id starttime endtime",
        ("far", "2150", "2120"),
        ("equal", "2024", "2024"),
        ("open", "2024", None),
    )
    audit = plausibility.business_rule_audit(
        spark, write_snapshot(tmp_path, community_events=rows)
    )
    assert_same_rows(
        audit.filter("checked_rows > 0"),
        [("community_events", "ends_after_start", 2, 1, "far")],
    )


def test_late_recording_audit_deduplicates_transactions(spark, tmp_path):
    late_rows = [
        ("2024-01-30", "late", "2024-02-02", updated_at)
        for updated_at in ("2024-02-02", "2024-02-02", "2024-02-03")
    ]
    folder = write_payments_snapshot(
        tmp_path,
        "_id createdat updatedat",
        *late_rows,
        ("2024-01-30", "in time", "2024-01-31", None)
    )
    assert_same_rows(
        plausibility.late_recording_audit(spark, folder),
        [(date(2024, 1, 1), 2, 1, 5.0, 3, 3)],
    )


def test_duplicate_key_audit_respects_column_boundaries_when_comparing_versions(
    spark, tmp_path
):
    versions = [("ab", None), (None, "ab"), ("a", "b"), ("ab", ""), ("ab", None)]
    folder = write_snapshot(
        tmp_path,
        challenge=make_records(
            "_id title currency", *(("c1", *row) for row in versions)
        ),
    )
    assert_same_rows(
        integrity.duplicate_key_audit(spark, folder), [("challenge", "c1", 5, 4)]
    )
