"""Tests for null, tie and duplicate handling in the product and revenue analytics, using small hand-computed cases."""

from datetime import date, datetime

from tallyhouse.analytics import estimates, payments, prices, products, revenue
from tallyhouse.plans.event_exports import conform_event_exports
from tallyhouse.schemas import EVENTS
from tests.support import (
    assert_same_rows,
    make_delivery,
    write_payments_snapshot,
    make_records,
    write_snapshot,
)

JANUARY = date(2024, 1, 1)
PRICE_LISTS = make_records(
    "_id countrywiseprice",
    (None, '{"localiseBasePrice": true, "tax": 1, "country": "IN"}'),
    ("twice", "[{},{}]"),
    ("empty", "[]"),
    ("prose", "none"),
)


def test_missing_list_column_is_null_and_blank_value_is_empty_string(spark, tmp_path):
    files = [
        make_delivery(EVENTS, "StartTime,_id\n2150,a\n"),
        make_delivery(EVENTS, "_id,paymentMethods\nb,\nb,\n", 2),
    ]
    conformed = conform_event_exports(spark, write_snapshot(tmp_path, files))
    assert_same_rows(
        conformed.select("export_id", "_id", "start_time", "paymentmethod_values"),
        [(1, "a", datetime(2100, 1, 1), None), (2, "b", None, ""), (2, "b", None, "")],
    )


def test_price_lists_are_normalized_to_arrays_of_known_fields(spark, tmp_path):
    assert_same_rows(
        products.country_price_json_normalize(
            spark, write_snapshot(tmp_path, folder=PRICE_LISTS)
        ).drop("product_type"),
        [
            (None, 1, '[{"country":"IN","localiseBasePrice":true}]'),
            ("twice", 2, "[{},{}]"),
            ("empty", 0, "[]"),
            ("prose", None, None),
        ],
    )


def test_price_lists_explode_to_one_row_per_entry_including_empty_objects(
    spark, tmp_path
):
    assert_same_rows(
        products.product_country_prices(
            spark, write_snapshot(tmp_path, community_events=PRICE_LISTS)
        ),
        [
            ("EVENT", None, 1, "IN", None, True),
            *(("EVENT", "twice", position, None, None, None) for position in (1, 2)),
        ],
    )


def test_transaction_joins_to_one_product_row_without_mixing_versions(spark, tmp_path):
    versions = make_records(
        "_id title pricetype minamount",
        ("p1", "A", "FIXED", "9"),
        ("p1", "B", None, "1"),
    )
    rows = [
        (None, product_type) for product_type in ("FOLDER", "FOLDER", "EVENT", None)
    ]
    details = products.transaction_details_all_products(
        spark, write_payments_snapshot(tmp_path, "purchasetype", *rows, folder=versions)
    )
    assert_same_rows(
        details.select(
            "entity_title", "entity_pricetype", "entity_minamount", "match_state"
        ),
        [
            *[("B", None, 1.0, "MATCHED")] * 2,
            (None, None, None, "MISSING_PRODUCT"),
            (None, None, None, "NO_CATALOGUE"),
        ],
    )


def test_offered_payment_methods_are_deduplicated_and_empty_for_unknown_events(
    spark, tmp_path
):
    events = [
        {
            "_id": "p1",
            "paymentmethods": '[{"value":"card"},{"value":"card"},{"value":"cash"}]',
        }
    ] * 2
    rows = [
        (None, "EVENT", *row)
        for row in [("p1", "card"), ("p1", "card"), (None, "card"), ("p1", None)]
    ]
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "purchasetype entityobjectid paymentmethod",
        *rows,
        community_events=events,
    )
    usage = products.event_payment_method_usage(spark, snapshot_dir)
    assert_same_rows(usage, [("card", 1, 3, 15.0, 1), ("cash", 1, 0, 0.0, 0)])


def test_flexible_price_uplift_uses_max_suggested_amount(spark, tmp_path):
    versions = [
        ("p1", "FLEXIBLE", "4"),
        ("p1", "FLEXIBLE", "10"),
        ("p1", "FIXED", "99"),
    ]
    rows = [
        (None, "FOLDER", amount) for amount in ("0", "5", "10", "10", "25", None, "-10")
    ]
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "purchasetype amount_paid",
        *rows,
        folder=make_records("_id pricetype suggestedamount", *versions),
    )
    assert_same_rows(
        products.flexible_price_uplift(spark, snapshot_dir),
        [("FOLDER", "p1", 10.0, 5, 1, 1, 2, 1, 1.0)],
    )


def test_top_products_breaks_ties_by_id_and_computes_share_of_total_revenue(
    spark, tmp_path
):
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "entityobjectid",
        *((None, product) for product in [*"gfedcbag", None]),
    )
    top_products = products.top_products_by_community(spark, snapshot_dir).select(
        "place", "product_id", "payments", "revenue_share"
    )
    assert_same_rows(
        top_products,
        [
            (1, "g", 2, 0.25),
            *((rank, product, 1, 0.125) for rank, product in enumerate("abcd", 2)),
        ],
    )


def test_rollup_distinguishes_subtotals_from_null_groups_and_counts_distinct_learners(
    spark, tmp_path
):
    rows = [("2024-01-05", "ann", "5"), (None, "ann", "-2"), (None, None, None)]
    assert_same_rows(
        revenue.revenue_rollup(
            spark,
            write_payments_snapshot(tmp_path, "learnerobjectid amount_paid", *rows),
        ),
        [
            (1, "USD", None, None, None, 3, 1, 3.0),
            (2, "USD", "c1", None, None, 3, 1, 3.0),
            (3, "USD", "c1", "SUBSCRIPTION", None, 3, 1, 3.0),
            (4, "USD", "c1", "SUBSCRIPTION", None, 2, 1, -2.0),
            (4, "USD", "c1", "SUBSCRIPTION", JANUARY, 1, 1, 5.0),
        ],
    )


def test_growth_is_null_after_month_without_payments(spark, tmp_path):
    rows = [
        ("2024-01-31", None),
        ("2024-01-31", "EVENT"),
        *[("2024-02-01", None)] * 2,
        ("2024-04-01", None),
    ]
    growth = revenue.product_revenue_growth(
        spark, write_payments_snapshot(tmp_path, "purchasetype", *rows, (None, None))
    )
    assert_same_rows(
        growth.filter("product_type IS NULL").drop("month_start", "product_type"),
        [(5.0, 0.5, None, 5.0), (10.0, 1.0, 2.0, 15.0), (5.0, 1.0, None, 20.0)],
    )


def test_pending_then_successful_charge_counts_as_one_successful_attempt(
    spark, tmp_path
):
    versions = [
        ("a", "Pending", "1"),
        ("a", "Success", "0"),
        ("b", "Failed", "0.9"),
        (None, "Success", "1"),
    ]
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "originalamount _id status retrycount",
        *(("2024-01-05", "5", *row) for row in versions),
    )
    assert_same_rows(
        payments.payment_channel_health(spark, snapshot_dir),
        [(JANUARY, None, None, 2, 1, 1, 0, 0.5)],
    )


def test_median_exchange_rate_averages_middle_values_for_even_count(spark, tmp_path):
    amounts = [
        ("INR", "10", "1"),
        ("INR", "10", "1"),
        ("INR", "20", "1"),
        ("INR", "560", "7"),
        ("USD", "5", "5"),
    ]
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "originalcurrency originalamount amount_paid",
        *(("2024-01-05", *row) for row in amounts),
    )
    rates = payments.implied_exchange_rates(spark, snapshot_dir)
    assert_same_rows(rates, [(JANUARY, "INR", "USD", 4, 60.0, 15.0, 10.0, 80.0)])


def test_approx_heavy_keys_detects_one_percent_key_and_ignores_nulls(spark, tmp_path):
    learners = (
        ["heavy"] * 10 + ["light"] * 4 + [f"l{i}" for i in range(986)] + [None] * 500
    )
    snapshot_dir = write_snapshot(
        tmp_path, raw_transaction=make_records("learnerobjectid", *zip(learners))
    )
    (row,) = estimates.approx_heavy_keys(spark, snapshot_dir).collect()
    assert (
        row[:3] == ("learnerobjectid", "heavy", 1_000)
        and abs(row.rows_estimate - 10) <= 5
    )


def test_purchase_joins_to_price_as_of_purchase_time(spark, tmp_path):
    version_columns = "_id updatedat amount currency"
    history = [
        ("2024-02-01", "4", "USD"),
        ("2024-02-01", None, "USD"),
        ("2024-03-01", "4", "EUR"),
        (None, "9", "USD"),
    ]
    purchases = [
        ("2023-12-31", "early", "5"),
        ("2024-01-31", "free", None),
        *[("2024-02-01", "tie", "5")] * 2,
        *[("2024-03-02", None, "5")] * 2,
        ("2024-03-02", "refund", "-5"),
        (None, "undated", "5"),
    ]
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "_id amount_paid purchasetype",
        *((*row, "CHALLENGE") for row in purchases),
        challenge=make_records(version_columns, ("p1", "2024-01-01", "1.1", "USD")),
        challenge_versions=make_records(
            version_columns, *(("p1", *row) for row in history)
        ),
    )
    result = prices.challenge_price_at_purchase(spark, snapshot_dir)
    assert_same_rows(
        result.selectExpr(
            "transaction_id",
            "amount_paid",
            "month(version_at)",
            "list_price",
            "price_difference",
        ),
        [
            ("early", 5.0, None, None, None),
            ("free", 0.0, 1, 1.1, -1.1),
            ("tie", 5.0, 2, 4.0, 1.0),
            (None, 5.0, 3, 4.0, None),
            ("undated", 5.0, None, None, None),
        ],
    )


def test_currency_conversion_uses_latest_rate_as_of_transaction_date(spark, tmp_path):
    snapshot_dir = write_payments_snapshot(
        tmp_path,
        "originalamount originalcurrency amount_paid currency",
        ("2023-12-31", None, None, "7", "EUR"),
        ("2024-01-01", "1", "EUR", "1", "USD"),
        ("2024-01-01", "5", "USD", "2", "EUR"),
        *[("2024-02-01", "-10", "EUR", "-10", "EUR")] * 2,
        (None, None, None, "3", "USD"),
        (None, "4", "USD", "3", "EUR"),
    )
    assert_same_rows(
        prices.revenue_in_one_currency(spark, snapshot_dir).drop("communityobjectid"),
        [
            (date(2023, 12, 1), 1, 1, 0.0),
            (JANUARY, 2, 0, 5.0),
            (date(2024, 2, 1), 2, 0, -40.0),
            (None, 2, 1, 3.0),
        ],
    )
