"""Tests for CSV handling in string columns and files. The edge case and malformed files are synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    EXTRA_CELLS,
    cell_values,
    column_names,
    data_records,
    header_record,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.csv_files import InvalidCsvError, read_csv, write_csv
from tallyhouse.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, evaluate_column_function, make_df

EDGE_CASE_CSV = '\n_id,Title,amount\n1,"a ""q"" b",5\n2,"two\n\nlines",\n\n3,short\n4, x\\ ,6,more\n"",,""\n#5,"[1,2]",7'
EDGE_CASE_ROWS = [
    ("1", 'a "q" b', "5"),
    ("2", "two\n\nlines", None),
    ("3", "short", None),
    ("4", " x\\ ", "6"),
    (None, None, None),
    ("#5", "[1,2]", "7"),
]

# Read the whole file as one block, or split it every few bytes.
BLOCK_SIZES = ["128m", "7"]


def generate_fuzz_rows(seed, num_rows, alphabet='ab,,""\n\\ #é\U0001f600'):
    rng = Random(seed)
    return [
        [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 40]))) or None
            for _ in range(3)
        ]
        for _ in range(num_rows)
    ]


def to_csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([["a", "b", "c"], *rows])
    return buffer.getvalue()


def cells_of(content):
    return F.transform(data_records(content), cell_values)


def write_csv_file(folder, content, name="table.csv"):
    (folder / name).write_bytes(content.encode())
    return str(folder / name)


def test_csv_text_parses_to_original_cells(spark):
    dialects = [
        {"lineterminator": "\n"},
        {"lineterminator": "\r\n"},
        {"quoting": csv.QUOTE_ALL},
    ]
    tables = [generate_fuzz_rows(seed, 8, 'ab,""\r\n\\ ') for seed in range(60)]
    cases = {
        to_csv_text(rows, **dialects[index % 3]): rows
        for index, rows in enumerate(tables)
    }
    assert evaluate_column_function(spark, cells_of, cases) == cases


def test_large_cells_and_records_do_not_cause_stack_overflow(spark):
    rows = [['say "hi",\n' * 100_000, "x"], ["y"] * 50_000]
    assert list(
        evaluate_column_function(spark, cells_of, [to_csv_text(rows)]).values()
    ) == [rows]


def test_header_names_are_lower_case_and_untrimmed(spark):
    cases = {
        '\ufeff_ID,"Ti,tle", x\r\n1,2,3': ["_id", "ti,tle", " x"],
        "\n\r\na,,b": ["a", "", "b"],
    }
    assert (
        evaluate_column_function(
            spark, lambda content: column_names(header_record(content)), cases
        )
        == cases
    )


def read(spark, path, columns="abc", block_size="128m"):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        return read_csv(spark, str(path), list(columns), ScratchSpace(spark, "test"))


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_read_pads_short_rows_truncates_long_rows_and_preserves_values(
    spark, tmp_path, block_size
):
    df = read(
        spark,
        write_csv_file(tmp_path, "\n" * 20 + EDGE_CASE_CSV),
        ["_id", "title", "amount"],
        block_size,
    )
    assert df.dtypes == [
        (name, "string") for name in ("_id", "title", "amount", EXTRA_CELLS)
    ]
    assert_same_rows(df, [(*row, None) for row in EDGE_CASE_ROWS])


def test_write_read_round_trip(spark, tmp_path):
    rows = generate_fuzz_rows(1, 300)
    write_csv(
        make_df(spark, "a string, b string, c string", rows),
        str(tmp_path / "table"),
        100,
    )
    assert_same_rows(read(spark, tmp_path / "table").drop(EXTRA_CELLS), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_spanning_block_boundaries(spark, tmp_path, line_end):
    rows = [
        *generate_fuzz_rows(2, 150),
        ["spans", "many\n" * 600, "blocks"],
        *generate_fuzz_rows(3, 150),
    ]
    path = write_csv_file(
        tmp_path, "\ufeff" + to_csv_text(rows, lineterminator=line_end)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = read(spark, path, block_size="700").drop(EXTRA_CELLS)
        assert_same_rows(df, rows)
        assert df.select(F.spark_partition_id()).distinct().count() >= 8


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_reads_mixed_line_endings_and_unescaped_quotes_at_any_block_size(
    spark, tmp_path, block_size
):
    cases = {
        "a,b\r\n1,2\n3,4\r\n": [("1", "2"), ("3", "4")],
        "a,b\n5,6\r\n7,8\n": [("5", "6"), ("7", "8")],
        'a,b\r\n"x\r\ny",9\r\n': [("x\r\ny", "9")],
        'a,b\n1,5" disk\n2,x\n3,8" disk\n': [
            ("1", '5" disk'),
            ("2", "x"),
            ("3", '8" disk'),
        ],
        'a,b\n3" nail,"one\n4,two\n"\n"\n",2" pin\nz': [
            ('3" nail', "one\n4,two\n"),
            ("\n", '2" pin'),
            ("z", None),
        ],
    }
    for index, content in enumerate(cases):
        write_csv_file(tmp_path, content, f"{index}.csv")
    df = read(spark, tmp_path, "ab", block_size)
    assert_same_rows(df, [(*row, None) for rows in cases.values() for row in rows])


def test_read_uses_per_file_headers_and_preserves_extra_cells(spark, tmp_path):
    for name, content in {
        "one": "a,b\n1,2\n",
        "two": "B,a\n4,3\n",
        "three": ',a,"x\ny",,\n0,5,z,,\n',
    }.items():
        write_csv_file(tmp_path, content, f"{name}.csv")
    extra_cells = '[{"name":"_c0","value":"0"},{"name":"x\\ny","value":"z"}]'
    assert_same_rows(
        read(spark, tmp_path, "ab"),
        [("1", "2", None), ("3", "4", None), ("5", None, extra_cells)],
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("a,A,b\n1,2,3\n", "repeats a"),
        ('a,b\n1,"open\n2,x\n', "unbalanced"),
        ("\n\n", "is empty"),
        ("", "is empty"),
    ],
)
def test_read_fails_fast_on_invalid_files(spark, tmp_path, content, complaint):
    with pytest.raises(InvalidCsvError, match=complaint):
        read(spark, write_csv_file(tmp_path, content))
