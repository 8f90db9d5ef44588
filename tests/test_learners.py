"""Learner analytics tests for nulls, ties and duplicates, using inputs small enough to verify by hand."""

from datetime import date, datetime

from tallyhouse.analytics import access, challenges, conversion, learners, retention
from tests.support import (
    assert_same_rows,
    write_payments_snapshot,
    make_records,
    write_snapshot,
)

JANUARY = date(2024, 1, 1)
FREE_CHALLENGE = [{"_id": "p1", "minamount": "0"}] * 2


def make_enrolments(columns, *rows):
    return [
        {"programobjectid": "p1", **row}
        for row in make_records(f"learnerobjectid {columns}", *rows)
    ]


def test_challenge_outcomes_deduplicate_learners_and_prioritize_completion_over_removal(
    spark, tmp_path
):
    enrolments = make_enrolments(
        "joineddate completeddate kickedoutdate",
        ("ann", "2024-01-01 23:00:00", None, "2024-01-02"),
        ("ann", "2024-01-03", "2024-01-05", None),
        ("bo", "2024-01-02", "2024-01-01", None),
        ("cy", None, None, "2024-01-02"),
        ("di", None, "never", None),
        (None, None, "2024-01-01", None),
    )
    outcomes = challenges.challenge_outcomes(
        spark, write_snapshot(tmp_path, challenge_participants=enrolments)
    )
    assert_same_rows(outcomes, [("p1", 4, 2, 1, 1, 0, 0.5, 1.5)])


def test_checkpoint_funnel_denominator_includes_learners_without_items(spark, tmp_path):
    completed_item = '{"index":0,"completionStatus":"COMPLETED"}'
    items = [
        ("ann", completed_item),
        ("ann", f"[{completed_item},{completed_item}]"),
        ("bo", '[{"index":0},{"Index":1}]'),
        ("cy", None),
        ("di", "?"),
    ]
    folder = write_snapshot(
        tmp_path,
        challenge_participants=make_enrolments("items", *items, (None, completed_item)),
    )
    assert_same_rows(
        challenges.challenge_checkpoint_funnel(spark, folder), [("p1", 0, 2, 1, 0.25)]
    )


def test_attendance_totals_exclude_registrations_with_any_cancelled_version(
    spark, tmp_path
):
    versions = [
        ("r1", "GOING", "2", "9.9"),
        ("r1", "CHECKED_IN", "1", None),
        ("r2", "CHECKED_IN", "5", "50"),
        ("r2", "CANCELLED", "5", "50"),
        (None, "GOING", "7", "70"),
    ]
    folder = write_snapshot(
        tmp_path,
        community_events=make_records(
            "_id starttime", ("e1", "1800"), ("e1", "2024"), ("e2", None)
        ),
        event_attendees=make_records(
            "eventobjectid _id status quantity amount",
            *(("e1", *row) for row in versions),
        ),
    )
    assert_same_rows(
        access.event_attendance_summary(spark, folder),
        [("e1", datetime(1900, 1, 1), 2, 1, 1, 2, 9), ("e2", None, 0, 0, 0, 0, 0)],
    )


def test_returning_visitor_requires_multiple_distinct_events_of_same_host(
    spark, tmp_path
):
    check_ins = [("e1", "ann"), ("e1", "ann"), ("e2", "ann"), ("e2", None)]
    folder = write_snapshot(
        tmp_path,
        community_events=make_records(
            "_id communities", ("e1", '["a","b","b"]'), ("e2", '["a"]'), ("e3", '["c"]')
        ),
        event_attendees=make_records(
            "status eventobjectid learnerobjectid",
            *(("CHECKED_IN", *row) for row in check_ins),
        ),
    )
    hosts = access.event_host_summary(spark, folder)
    assert_same_rows(hosts, [("a", 2, 2, 1, 1), ("b", 1, 1, 1, 0), ("c", 1, 0, 0, 0)])


def test_folder_access_uses_latest_grant_and_prefers_revoked_on_ties(spark, tmp_path):
    grants = [
        ("ann", "ACTIVE", "2024"),
        ("ann", "REVOKED", "2024"),
        ("bo", "ACTIVE", "2023"),
        ("bo", "REVOKED", None),
    ]
    rows = make_records(
        "folderobjectid learnerobjectid status updatedat",
        *(("p1", *row) for row in grants),
    )
    folder = write_payments_snapshot(
        tmp_path,
        "purchasetype",
        *[(None, "FOLDER")] * 2,
        folder=[{"_id": "p1"}] * 2,
        folder_access=rows,
    )
    assert_same_rows(
        access.folder_access_summary(spark, folder), [("p1", 2, 1, 1, None)]
    )


def test_purchase_reconciliation_includes_free_checkouts_and_excludes_refunds(
    spark, tmp_path
):
    rows = [
        (None, "CHALLENGE", *row)
        for row in [("ann", None), ("bo", "-5"), ("cy", "5"), ("cy", "5"), (None, "5")]
    ]
    enrolments = make_enrolments("", ["ann"], ["bo"])
    folder = write_payments_snapshot(
        tmp_path,
        "purchasetype learnerobjectid amount_paid",
        *rows,
        challenge_participants=enrolments,
    )
    assert_same_rows(
        access.purchase_access_reconciliation(spark, folder).drop(
            "product_type", "product_id"
        ),
        [("bo", "ACCESS_WITHOUT_PURCHASE", 1), ("cy", "PURCHASE_WITHOUT_ACCESS", 2)],
    )


def test_member_insights_counts_default_to_zero_for_missing_activity_type(
    spark, tmp_path
):
    enrolments = make_enrolments(
        "joineddate", ("bo", "2024"), ("bo", "2025"), (None, "2024")
    )
    folder = write_payments_snapshot(
        tmp_path,
        "",
        [None],
        [None],
        challenge=FREE_CHALLENGE,
        challenge_participants=enrolments,
    )
    assert_same_rows(
        learners.member_insights(spark, folder),
        [
            ("ann", 2, 2, 10.0, ["SUBSCRIPTION"], None, 0, None),
            ("bo", 0, 0, None, [], None, 1, datetime(2024, 1, 1)),
        ],
    )


def test_free_to_paid_conversion_excludes_learners_who_paid_at_join_time(
    spark, tmp_path
):
    enrolments = make_enrolments(
        "joineddate", *((name, "2024-01-31 23:00:00") for name in ("ann", "bo", "cy"))
    )
    rows = [
        ("2024-01-31 23:00:00", "ann"),
        ("2024-02-01", "bo"),
        ("2024-02-01", "bo"),
        (None, "cy"),
    ]
    folder = write_payments_snapshot(
        tmp_path,
        "learnerobjectid",
        *rows,
        challenge=FREE_CHALLENGE,
        challenge_participants=enrolments,
    )
    assert_same_rows(
        conversion.free_to_paid_conversion(spark, folder),
        [(JANUARY, 2, 1, 0.5, 1.0, 10.0)],
    )


def test_cumulative_cohort_revenue_is_net_of_refunds(spark, tmp_path):
    rows = [
        ("2024-01-31", "ann", "8"),
        ("2024-01-01", "bo", None),
        ("2024-03-01", "ann", "-2"),
        ("2024", None, "9"),
    ]
    cohorts = retention.learner_cohort_retention(
        spark, write_payments_snapshot(tmp_path, "learnerobjectid amount_paid", *rows)
    )
    assert_same_rows(
        cohorts, [(JANUARY, 0, 2, 2, 1.0, 4.0), (JANUARY, 2, 2, 1, 0.5, 3.0)]
    )


def test_product_mix_assigns_each_learner_to_exactly_one_segment(spark, tmp_path):
    learner_rows = make_records("learnerobjectid", ["bo"], ["bo"], [None])
    folder = write_payments_snapshot(
        tmp_path,
        "",
        [None],
        [None],
        challenge_participants=learner_rows,
        folder_access=learner_rows,
    )
    assert_same_rows(
        learners.learner_product_mix(spark, folder),
        [(False, False, False, 1, 1, 10.0), (True, False, True, 1, 0, 0.0)],
    )
