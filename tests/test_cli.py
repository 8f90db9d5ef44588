"""End-to-end CLI tests, from CSV files to dashboard views."""

from datetime import timedelta

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import BUILDS, QUERIES, STREAMS
from tallyhouse.schemas import CHALLENGES, ENROLMENTS, RAW_TABLES, TRANSACTIONS
from tallyhouse.sources.warehouse import Layer
from tests.support import assert_same_rows, make_records, write_source

EXPORT = {
    CHALLENGES.name: "_id,Title,minAmount\np1,Run,0\n",
    ENROLMENTS.name: "learnerObjectId,programObjectId,totalPoints\nann,p1,3\nbo,p1,8\n",
    TRANSACTIONS.name: "purchaseType,amount_paid,transactionCreatedAt\nCHALLENGE,30,2024-05-01\nEVENT,10,2024-05-02\n",
}


@pytest.fixture
def export(spark, tmp_path):
    for name, table in RAW_TABLES.items():
        (tmp_path / "export" / table.folder_name).mkdir(parents=True, exist_ok=True)
        (tmp_path / "export" / table.file_path).write_text(EXPORT.get(name, "_id\n"))
    return str(tmp_path / "export")


def test_every_job_has_help(capsys):
    parser = build_parser()
    job_names = [job.__name__ for jobs in (BUILDS, *QUERIES.values()) for job in jobs]
    for command in [[], *([name] for name in (*job_names, *STREAMS))]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: tallyhouse" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_options():
    parser = build_parser()
    assert parser.parse_args(
        "double_charge_suspects --warehouse w".split()
    ).within == timedelta(minutes=10)
    assert (
        parser.parse_args(
            "stream_checkout_sessions --input f --warehouse w --gap 2h".split()
        ).gap.seconds
        == 7_200
    )


@pytest.mark.parametrize(
    "command",
    [
        "stage_events",
        "ingest_csv_folder --warehouse w",
        "double_charge_suspects --warehouse w --within soon",
    ],
)
def test_rejects_incomplete_or_malformed_commands(command):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(command.split())


def test_builds_and_queries_file_warehouse_from_csv(export, warehouse, capsys):
    main(["refresh_from_csv_folder", "--input", export, "--warehouse", warehouse.root])
    main(["publish_views", "--warehouse", warehouse.root])
    main(
        [
            "challenge_leaderboard",
            "--warehouse",
            warehouse.root,
            "--count",
            "1",
            "--show",
            "5",
        ]
    )

    assert_same_rows(
        warehouse.read(Layer.REPORT, "challenge_leaderboard"),
        [("p1", 1, "bo", 8, None)],
    )
    assert "challenge_id" in capsys.readouterr().out
    titles = warehouse.read(Layer.REPORT, "learner_free_product_actions").select(
        "learnerobjectid", "challenge_titles"
    )
    assert_same_rows(titles, [("ann", ["Run"]), ("bo", ["Run"])])


def test_catalog_views_are_visible_across_sessions_and_reflect_staging_updates(
    spark, export
):
    query = "SELECT product_type, revenue_percent FROM shop_report.product_contribution_summary"
    main(["refresh_from_csv_folder", "--input", export, "--catalog", "shop_"])
    assert_same_rows(
        spark.newSession().sql(query), [("CHALLENGE", 75.0), ("EVENT", 25.0)]
    )

    spark.sql(
        "INSERT INTO shop_raw.raw_transaction (purchasetype, amount_paid) VALUES ('FOLDER', '60')"
    )
    main(["stage_transactions", "--catalog", "shop_"])
    assert_same_rows(
        spark.newSession().sql(query),
        [("CHALLENGE", 30.0), ("EVENT", 10.0), ("FOLDER", 60.0)],
    )


def test_stream_processes_available_data_and_terminates(tmp_path, warehouse):
    transactions = make_records(
        "learnerobjectid amount_paid", ("ann", "5"), ("ann", "7")
    )
    write_source(
        tmp_path / "feeds" / "raw_transaction" / "first.parquet",
        "raw_transaction",
        transactions,
    )
    main(
        [
            "stream_learner_totals",
            "--input",
            str(tmp_path / "feeds"),
            "--warehouse",
            warehouse.root,
        ]
    )
    totals = warehouse.read(Layer.REPORT, "learner_totals").select(
        "learnerobjectid", "total_amount_spent"
    )
    assert_same_rows(totals, [("ann", 12.0)])
