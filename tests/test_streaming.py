"""Tests that streaming jobs match batch results despite out-of-order rows and a mid-run crash."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallyhouse.crosscheck import build_crosscheck_sql
from tallyhouse.operators.columns import union_by_name
from tallyhouse.plans.ingest import REJECTED_FILES, unpivot_table
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import FOLDERS, RAW_TABLES, SOURCE_SCHEMAS, TRANSACTIONS
from tallyhouse.sources.warehouse import Layer
from tallyhouse.streaming import loads, sessions
from tallyhouse.streaming.runner import StreamRunner, read_parquet_stream
from tests.messy import generate_messy_deliveries, generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_records,
    select_rows,
    write_source,
)

HOUR = timedelta(hours=1)


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def transactions():
    return split_into_thirds(generate_messy_tables()[TRANSACTIONS.source_name])


@pytest.fixture
def run_with_crash(spark, tmp_path, warehouse):
    """Run a job over three micro-batches, simulating a crash between the second batch's write and checkpoint commit."""

    def run(start_query, **sources):
        def write_and_process(*batch_indices):
            for name, batches in sources.items():
                for index in batch_indices:
                    write_source(
                        tmp_path / name / f"{index}.parquet", name, batches[index]
                    )
            streams = [
                read_parquet_stream(
                    spark, str(tmp_path / name), SOURCE_SCHEMAS[name], 1
                )
                for name in sources
            ]
            query = start_query(StreamRunner(warehouse, state_partitions=2), *streams)
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        assert write_and_process(0, 1) == [0, 1]
        for commit_file in Path(warehouse.root).glob("_streams/*/commits/*1*"):
            commit_file.unlink()
        assert write_and_process(2) == [1, 2]

    return run


def test_delivered_files_are_loaded_exactly_once(warehouse, run_with_crash, messy):
    run_with_crash(
        loads.start_export_ingest,
        export_files=split_into_thirds(generate_messy_deliveries()),
    )

    cells_df = union_by_name(
        unpivot_table(name, warehouse.read(Layer.RAW, name).drop("export_id"))
        for name in RAW_TABLES
    )
    assert_matches_sql(cells_df, messy, build_crosscheck_sql("ingest_csv_exports"))
    select_list = "export_id, table_name, count(*), count(DISTINCT record_id), sum(filled_cells)::BIGINT"
    assert_same_rows(
        loads.summarize_loaded_exports(warehouse),
        select_rows(messy, select_list, "loaded_records", "true GROUP BY ALL"),
    )
    assert warehouse.read(Layer.AUDIT, REJECTED_FILES).count() == 3


def test_wide_header_does_not_stop_the_stream(warehouse, run_with_crash):
    line = ",".join(map(str, range(6_000)))
    files = [
        [make_delivery(FOLDERS, content)]
        for content in (f"{line}\n{line}", "_id\nf1", "_id\nf2")
    ]
    run_with_crash(loads.start_export_ingest, export_files=files)
    assert_same_rows(
        loads.summarize_loaded_exports(warehouse), [(1, "folder", 3, 2, 6_002)]
    )


def test_bulk_duplicates_are_dropped_before_shuffle(spark, tmp_path, warehouse):
    write_source(
        tmp_path / "feed" / "flood.parquet",
        TRANSACTIONS.source_name,
        [{"_id": "again"}, {}] * 20_000,
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), TRANSACTIONS.schema)
    query = loads.start_transaction_staging(
        StreamRunner(warehouse, state_partitions=2), stream_df
    )
    query.awaitTermination()

    assert_same_rows(
        warehouse.read(Layer.STAGING, TRANSACTIONS.name).select("_id"),
        [("again",), (None,)],
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_late_row_merges_two_sessions(warehouse, run_with_crash):
    def make_transactions_at(*times):
        return make_records(
            "learnerobjectid transactioncreatedat",
            *(("ann", f"2024-01-01 {time}") for time in times),
        )

    run_with_crash(
        sessions.start_checkout_sessions,
        raw_transaction=[
            make_transactions_at("10:00:00", "11:00:00"),
            [{}],
            make_transactions_at("10:30:00"),
        ],
    )
    assert_same_rows(
        warehouse.read(Layer.REPORT, sessions.CHECKOUT_SESSIONS),
        [("ann", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11), 3, 0, 0.0)],
    )


def test_batch_extends_session_started_days_earlier(warehouse, run_with_crash):
    times = [datetime(2024, 1, 1) + step * HOUR / 2 for step in range(200)]
    rows = make_records(
        "learnerobjectid transactioncreatedat", *(("ann", str(time)) for time in times)
    )
    run_with_crash(
        sessions.start_checkout_sessions,
        raw_transaction=[rows[60:-1], rows[:60], rows[-1:]],
    )
    sessions_df = warehouse.read(Layer.REPORT, sessions.CHECKOUT_SESSIONS)
    assert_same_rows(sessions_df, [("ann", times[0], times[-1], 200, 0, 0.0)])
