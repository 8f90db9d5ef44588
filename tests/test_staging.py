"""Tests for staging table names and types, and for sources with missing or extra columns."""

from datetime import datetime

from tallyhouse.plans import staging
from tallyhouse.schemas import GRANTS, TRANSACTIONS
from tallyhouse.session import session_settings
from tallyhouse.sources.warehouse import Layer
from tests.support import (
    assert_same_rows,
    make_df,
    make_raw_df,
    collect_rows,
    write_snapshot,
)


def get_non_null_cells(df):
    (row,) = collect_rows(df)
    return {
        name: value
        for name, value in zip(df.columns, row, strict=True)
        if value is not None
    }


def test_stage_challenges_casts_types_and_renames_timestamp_columns(spark, tmp_path):
    raw = {
        "title": " As is ",
        "starttime": "2124-01-01",
        "amount": "19.99",
        "durationindays": "7.5",
        "minamount": "?",
    }
    staged = staging.stage_challenges(
        spark, write_snapshot(tmp_path, challenge=[{**raw, "stepbystepunlocking": "Y"}])
    )
    assert get_non_null_cells(staged) == {
        "title": " As is ",
        "amount": 19.99,
        "start_time": datetime(2124, 1, 1),
        "durationindays": 7,
        "stepbystepunlocking": True,
    }


def test_clean_events_adds_missing_columns_and_preserves_extra_columns(spark):
    raw = make_df(
        spark,
        "`extra.note` string, endtime string, paymentmethods string",
        [("kept", "9999-12-31", '{"value":"card","label":"A, B"}')],
    )
    staged = staging.clean_events(raw)
    assert staged.dtypes == [*staging.EVENT_COLUMNS.items(), ("extra.note", "string")]
    assert get_non_null_cells(staged) == {
        "end_time": datetime(2100, 1, 1),
        "paymentmethod_values": "card",
        "paymentmethod_labels": "A, B",
        "paymentmethod_icons": "",
        "extra.note": "kept",
    }


def test_registration_and_folder_staging_tolerates_missing_columns(spark):
    raw = make_df(spark, "_id string, quantity string", [("r1", "2.9")])
    assert get_non_null_cells(staging.clean_registrations(raw)) == {
        "_id": "r1",
        "quantity": 2,
    }
    assert staging.clean_folders(raw).dtypes == raw.dtypes


def test_rerun_overwrites_staging_table_from_warehouse_raw_layer(spark, warehouse):
    for ids in (["old"], ["new", "new", None]):
        warehouse.replace(
            Layer.RAW,
            GRANTS.name,
            make_raw_df(spark, GRANTS, [{"_id": value} for value in ids]),
        )
        staging.stage_folder_access(spark, warehouse, warehouse)
    assert_same_rows(
        warehouse.read(Layer.STAGING, GRANTS.name).select("_id"),
        [("new",), ("new",), (None,)],
    )


def test_naive_timestamps_are_parsed_as_utc_regardless_of_session_timezone(
    spark, tmp_path
):
    snapshot_dir = write_snapshot(
        tmp_path, raw_transaction=[{"createdat": "2024-03-05 10:00:00"}]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert get_non_null_cells(
            staging.read_staged(spark, snapshot_dir, TRANSACTIONS)
        ) == {"createdat": datetime(2024, 3, 5, 10)}
