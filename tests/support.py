"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.crosscheck import build_crosscheck_sql
from tallyhouse.schemas import DELIVERIES, SOURCE_SCHEMAS, RawTable
from tallyhouse.session import build_session

_DELIVERY_FIELDS = pa.schema(
    [
        ("file_id", pa.int64()),
        ("export_id", pa.int64()),
        ("folder_name", pa.string()),
        ("file_name", pa.string()),
        ("delivered_at", pa.timestamp("us", "UTC")),
        ("content", pa.string()),
    ]
)

# On a few rows, compiling a query takes longer than interpreting it.
_NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

_DEFAULT_PAYMENT = {
    "learnerobjectid": "ann",
    "entityobjectid": "p1",
    "communityobjectid": "c1",
    "purchasetype": "SUBSCRIPTION",
    "currency": "USD",
    "status": "Success",
    "amount_paid": "5",
}

type Record = Mapping[str, Any]


def start_session(folder: Path) -> SparkSession:
    """Start a local session that stores its files in `folder`. Codegen is disabled, but not in its `newSession`."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
    }
    spark = build_session("tallyhouse-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    for key, value in _NO_CODEGEN_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def data_dir(name: str) -> str:
    """Return the path of a shared test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_records(columns: str, *rows: Sequence[str | None]) -> list[Record]:
    """Build raw records from space-separated column names and rows of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows. Naive timestamps are UTC regardless of the system time zone."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            make_records(" ".join(arrow_schema.names), *rows), arrow_schema
        )
    )


def make_raw_df(
    spark: SparkSession, table: RawTable, rows: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame with the source schema of a raw table."""
    return spark.createDataFrame(_to_arrow_table(table.source_name, rows))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable[str | None],
) -> dict:
    """Apply a column function to each input string and return the results keyed by input."""
    return dict(
        collect_rows(
            make_df(spark, "text string", zip(inputs)).withColumn(
                "result", function(F.col("text"))
            )
        )
    )


def write_source(path: Path, name: str, rows: Iterable[Record]) -> None:
    """Write rows of the source table `name` as one Parquet file. Columns omitted from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def _to_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    if name == DELIVERIES:
        return pa.Table.from_pylist(
            [{"file_id": n, **file} for n, file in enumerate(rows, 1)], _DELIVERY_FIELDS
        )
    rows, schema = list(rows), SOURCE_SCHEMAS[name]
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_snapshot(
    folder: Path, /, export_files: Iterable[Record] = (), **tables: Iterable[Record]
) -> str:
    """Write a snapshot folder. Tables that are not given are empty."""
    for name, rows in {
        **dict.fromkeys(SOURCE_SCHEMAS, ()),
        DELIVERIES: export_files,
        **tables,
    }.items():
        write_source(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_payments_snapshot(
    folder: Path,
    /,
    columns: str,
    *rows: Sequence[str | None],
    **tables: Iterable[Record],
) -> str:
    """Write a snapshot of default payments, where each row sets the transaction time followed by `columns`."""
    transactions = [
        _DEFAULT_PAYMENT | row
        for row in make_records(f"transactioncreatedat {columns}", *rows)
    ]
    return write_snapshot(folder, raw_transaction=transactions, **tables)


def make_delivery(
    table: RawTable, content: str, export_id: int = 1, **overrides: Any
) -> Record:
    """Build a file delivery record for a known raw table."""
    return {
        "export_id": export_id,
        "folder_name": table.folder_name,
        "file_name": table.file_name,
        "delivered_at": datetime(2025, 7, export_id, tzinfo=UTC),
        "content": content,
        **overrides,
    }


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a snapshot folder."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def select_rows(
    folder: str, columns: str, statement: str, where: str = "true"
) -> list[tuple]:
    """Select rows from one of the package's cross-check SQL statements using DuckDB."""
    return collect_rows(
        run_sql(
            folder,
            f"SELECT {columns} FROM ({build_crosscheck_sql(statement)}) WHERE {where}",
        )
    )


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(folder, query)
    assert df.columns == expected.column_names
    assert_same_rows(df, collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
