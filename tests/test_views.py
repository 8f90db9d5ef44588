"""Tests for dashboard view definitions and their paid/free classification."""

from tallyhouse.plans import staging, views
from tests.support import assert_same_rows, make_records, collect_rows, write_snapshot


def write_sales_snapshot(folder, *rows):
    return write_snapshot(
        folder,
        raw_transaction=make_records(
            "transactioncreatedat purchasetype amount_paid status", *rows
        ),
    )


def test_null_amount_is_unpaid_but_not_free_and_refund_is_neither(spark, tmp_path):
    status_by_amount = {"8": "Success", "0": "Failed", None: None, "-2": "Success"}
    folder = write_sales_snapshot(
        tmp_path,
        *(
            (None, "EVENT", amount, status)
            for amount, status in status_by_amount.items()
        ),
    )
    assert_same_rows(
        views.learner_transaction_summary(spark, folder),
        [(None, "EVENT", 4, 1, 2, 6.0, ["Failed", "Success"], None, None)],
    )
    group_key = (None, None, "EVENT")
    assert_same_rows(
        views.product_type_contribution_monthly(spark, folder),
        [(*group_key, 4, 1, 2, 25.0, 50.0)],
    )
    assert_same_rows(
        views.product_contribution_summary(spark, folder),
        [(*group_key, 4, 1, 1, 6.0, 100.0)],
    )


def test_monthly_actions_sort_nulls_first_and_round_half_up(spark, tmp_path):
    # 23 of 160 is exactly 14.375%, but floating-point division would give slightly less and round down.
    february_rows = [
        ("2024-02-01", "EVENT", "5" if index < 23 else "0", None)
        for index in range(160)
    ]
    other_rows = [
        ("2024-10-01", "EVENT", "5", None),
        ("2024-02-01", None, "5", None),
        (None, "FOLDER", "5", None),
    ]
    monthly_rows = collect_rows(
        views.product_type_contribution_monthly(
            spark, write_sales_snapshot(tmp_path, *other_rows, *february_rows)
        )
    )
    assert [(*row[:3], row[-2]) for row in monthly_rows] == [
        (None, None, "FOLDER", 100.0),
        (2024, 2, None, 100.0),
        (2024, 2, "EVENT", 14.38),
        (2024, 10, "EVENT", 100.0),
    ]


def test_revenue_shares_use_grand_total_and_redefinition_replaces_view(spark, tmp_path):
    def compute_revenue_shares(folder, *amounts):
        monthly_rows = (
            (f"2024-0{month}-01", "EVENT", amount, None)
            for month, amount in enumerate(amounts, 1)
        )
        views.product_contribution_summary(
            spark, write_sales_snapshot(folder, *monthly_rows)
        )
        return spark.sql(
            "SELECT month, revenue_percent FROM product_contribution_summary"
        )

    assert_same_rows(
        compute_revenue_shares(tmp_path / "plain", "30", "10", None),
        [(1, 75.0), (2, 25.0), (3, None)],
    )
    assert_same_rows(
        compute_revenue_shares(tmp_path / "cancelling", "0.1", "0.2", "-0.3"),
        [(1, None), (2, None), (3, None)],
    )


def test_only_challenge_rows_with_zero_min_amount_are_free(spark, tmp_path):
    challenges = make_records(
        "_id title minamount",
        ("p1", "b", "0.00"),
        ("p1", "B", "0"),
        ("p1", "dear", "5"),
        ("p2", "unknown", None),
    )
    enrolments = make_records(
        "learnerobjectid programobjectid",
        ("ann", "p1"),
        ("ann", "p1"),
        ("ann", "p2"),
        ("bo", "p2"),
    )
    folder = write_snapshot(
        tmp_path, challenge=challenges, challenge_participants=enrolments
    )
    assert_same_rows(
        views.learner_free_product_actions(spark, folder),
        [("ann", 1, ["B", "b"], None, None)],
    )


def test_file_backed_views_reflect_staging_table_updates(spark, tmp_path, warehouse):
    def stage_snapshot(*learners):
        folder = write_snapshot(
            tmp_path / str(len(learners)),
            raw_transaction=[
                {"learnerobjectid": name, "amount_paid": "5"} for name in learners
            ],
            challenge=[{"_id": "p1", "minamount": "0"}],
            challenge_participants=[
                {"learnerobjectid": name, "programobjectid": "p1"} for name in learners
            ],
        )
        for job in (
            staging.stage_transactions,
            staging.stage_challenges,
            staging.stage_challenge_participants,
        ):
            job(spark, folder, warehouse.root)

    stage_snapshot("ann")
    views.define_views(warehouse)
    assert spark.sql(
        "SELECT total_revenue FROM product_contribution_summary"
    ).collect() == [(5.0,)]
    stage_snapshot("bo", "cy")
    assert spark.sql(
        "SELECT total_revenue FROM product_contribution_summary"
    ).collect() == [(10.0,)]
    expected_totals = [(2, 2, 10.0), (2, 2, None), (1, 2, None), (1, 2, 10.0)]
    assert_same_rows(
        views.compute_view_totals(spark),
        [
            (name, *view_totals)
            for name, view_totals in zip(views.VIEWS, expected_totals, strict=True)
        ],
    )
