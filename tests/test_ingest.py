"""Tests for raw layer ingestion from a table of delivered files and from a folder of CSV files."""

from itertools import batched

import pytest

from tallyhouse.audits.deliveries import (
    RAGGED_RECORDS,
    csv_ragged_record_quarantine,
    export_delivery_audit,
)
from tallyhouse.functions.csv_text import EXTRA_CELLS
from tallyhouse.plans.csv_folders import export_csv_folder, ingest_csv_folder
from tallyhouse.plans.ingest import REJECTED_FILES, ingest_csv_exports
from tallyhouse.schemas import CHALLENGES, EVENTS, FOLDERS, GRANTS, RAW_TABLES
from tallyhouse.sources.csv_files import InvalidCsvError
from tallyhouse.sources.deliveries import pack_deliveries
from tallyhouse.sources.warehouse import Layer
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, make_delivery, make_df, write_snapshot


def test_ingest_uses_per_file_headers_and_overwrites_existing_data(
    spark, tmp_path, warehouse, caplog
):
    warehouse.replace(
        Layer.RAW, GRANTS.name, make_df(spark, "_id string", [("stale",)])
    )
    files = [
        make_delivery(CHALLENGES, '_id,Title\nc1,"One, two"\nc2\n'),
        make_delivery(
            CHALLENGES,
            "TITLE,odd.`name`,_ID,\r\nThree,x,c3,y,surplus\r\n,,\r\n",
            export_id=2,
        ),
        make_delivery(FOLDERS, "_id,title,Title\nf1,a,b\n"),
        make_delivery(EVENTS, "\n"),
        make_delivery(GRANTS, "_id\ng1\n", folder_name="Elsewhere"),
    ]
    cells = ingest_csv_exports(spark, write_snapshot(tmp_path, files), warehouse)

    assert_same_rows(
        cells,
        [
            ("challenge", "c1", "_id", "c1"),
            ("challenge", "c1", "title", "One, two"),
            ("challenge", "c2", "_id", "c2"),
            ("challenge", "c3", "_id", "c3"),
            ("challenge", "c3", "title", "Three"),
            ("challenge", "c3", "odd.`name`", "x"),
            ("challenge", "c3", "", "y"),
            ("challenge", None, "_id", None),
        ],
    )
    assert warehouse.read(Layer.RAW, GRANTS.name).columns == [
        *GRANTS.columns,
        EXTRA_CELLS,
    ]
    rejected_files = warehouse.read(Layer.AUDIT, REJECTED_FILES).select(
        "file_id", "file_state"
    )
    assert_same_rows(
        rejected_files, [(3, "BAD_HEADER"), (4, "EMPTY"), (5, "UNEXPECTED")]
    )
    assert "refused 1 BAD_HEADER file(s)" in caplog.text


def test_ingest_preserves_all_cells_across_many_headerless_files(spark, tmp_path):
    cells = [
        (f"first {file_idx} {col_idx}", f"second {file_idx} {col_idx}")
        for file_idx in range(300)
        for col_idx in range(20)
    ]
    files = [
        make_delivery(FOLDERS, "\n".join(map(",".join, zip(*file_cells, strict=True))))
        for file_cells in batched(cells, 20)
    ]
    loaded_cells = ingest_csv_exports(spark, write_snapshot(tmp_path, files))
    assert_same_rows(
        loaded_cells.select("column_name", "cell_value"), cells + [("_id", None)] * 300
    )


def test_ragged_records_are_quarantined_with_all_their_cells(
    spark, tmp_path, warehouse
):
    files = [make_delivery(FOLDERS, 'title,_ID\n"a,\nb",f1\n\nshort\nlong,f3,,more\n')]
    ragged_df = csv_ragged_record_quarantine(
        spark, write_snapshot(tmp_path, files), warehouse
    )
    assert_same_rows(
        ragged_df, [(1, 2, "folder", 2, 1, None), (1, 3, "folder", 2, 4, "f3")]
    )
    quarantined_df = warehouse.read(Layer.AUDIT, RAGGED_RECORDS).select("cells")
    assert_same_rows(quarantined_df, [(["short"],), (["long", "f3", None, "more"],)])


def test_large_file_is_fully_loaded_across_multiple_tasks(spark, tmp_path, warehouse):
    lines = [
        f"f{number},{'title ' * 100}{',surplus' if number % 10 == 0 else ''}"
        for number in range(1, 10_001)
    ]
    files = [
        make_delivery(FOLDERS, "\n".join(["_id,title", *lines])),
        make_delivery(FOLDERS, "_id\nf0", export_id=2),
    ]
    folder = write_snapshot(tmp_path, files)
    ingest_csv_exports(spark, folder, warehouse)

    raw_df = warehouse.read(Layer.RAW, FOLDERS.name)
    assert_same_rows(
        raw_df.select("_id"), [(f"f{number}",) for number in range(10_001)]
    )
    assert (
        max(
            row["count"]
            for row in raw_df.groupBy("_metadata.file_name").count().collect()
        )
        < 2_000
    )
    ragged_df = csv_ragged_record_quarantine(spark, folder)
    assert_same_rows(
        ragged_df,
        [(1, number, "folder", 2, 3, f"f{number}") for number in range(10, 10_001, 10)],
    )
    assert (
        max(
            row["count"]
            for row in ragged_df.groupBy("_metadata.file_name").count().collect()
        )
        < 200
    )


def test_landing_files_are_packed_into_deliveries_table(spark, tmp_path):
    landing_files = {
        f"7/{GRANTS.file_path}": "_id\ng1\ng2\n",
        "12/Event/notes 100%.txt": "é",
        f"7/{EVENTS.file_path}": "",
    }
    for path, content in landing_files.items():
        (tmp_path / "drops" / path).parent.mkdir(parents=True)
        (tmp_path / "drops" / path).write_text(content, encoding="utf-8")
    pack_deliveries(spark, str(tmp_path / "drops"), str(tmp_path))

    assert_same_rows(
        export_delivery_audit(spark, str(tmp_path)).filter("file_state <> 'MISSING'"),
        [
            (7, GRANTS.folder_name, GRANTS.file_name, GRANTS.name, "OK", 2),
            (7, EVENTS.folder_name, EVENTS.file_name, EVENTS.name, "EMPTY", None),
            (12, "Event", "notes 100%.txt", None, "UNEXPECTED", None),
        ],
    )


def test_csv_folder_export_ingest_round_trip(spark, tmp_path, warehouse, messy):
    export_csv_folder(spark, messy, str(tmp_path / "export"))
    summary = ingest_csv_folder(spark, str(tmp_path / "export"), warehouse)

    sources = {
        name: generate_messy_tables()[table.source_name]
        for name, table in RAW_TABLES.items()
    }
    assert_same_rows(
        summary.select("table_name", "record_count"),
        [(name, len(rows)) for name, rows in sources.items()],
    )
    for name, rows in sources.items():
        raw_df = warehouse.read(Layer.RAW, name).drop(EXTRA_CELLS)
        assert raw_df.columns == list(rows[0])
        assert_same_rows(
            raw_df, [[cell or None for cell in row.values()] for row in rows]
        )


@pytest.mark.parametrize(
    ("parts", "complaint"),
    [([], "Access.csv is missing"), (["_id", "_id,_ID"], "repeats _id")],
)
def test_invalid_folder_leaves_existing_tables_unchanged(
    spark, tmp_path, warehouse, parts, complaint
):
    warehouse.replace(
        Layer.RAW, CHALLENGES.name, make_df(spark, "_id string", [("earlier",)])
    )
    for table in RAW_TABLES.values():
        if table is not GRANTS:
            (tmp_path / table.folder_name).mkdir(exist_ok=True)
            (tmp_path / table.file_path).write_text("_id\nnew\n")
    for index, header in enumerate(parts):
        (tmp_path / GRANTS.file_path).mkdir(exist_ok=True)
        (tmp_path / GRANTS.file_path / f"part-{index}.csv").write_text(header)

    with pytest.raises(InvalidCsvError, match=complaint):
        ingest_csv_folder(spark, str(tmp_path), warehouse)
    assert_same_rows(warehouse.read(Layer.RAW, CHALLENGES.name), [("earlier",)])
