"""Load the seven raw tables from many small deliveries, given as a table of CSV files that each have their own header."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import parse_extra_cells
from tallyhouse.operators.columns import union_by_name
from tallyhouse.schemas import RAW_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import (
    inspect_files,
    is_loadable,
    read_columns,
    read_deliveries,
)
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import Layer, Target, open_target

log = logging.getLogger(__name__)

# Audit table listing each rejected file and the reason for its rejection.
REJECTED_FILES = "refused_files"

type TableWriter = Callable[[Layer, str, DataFrame], DataFrame]


def load_raw_tables(
    files_df: DataFrame, write: TableWriter, tags: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write the records of all loadable files to the seven raw tables, and return the stored tables.

    Each table gets the columns in its schema, with any others stored in `EXTRA_CELLS`. `tags` lists the columns of
    `files_df` to copy to each record. Files that can't be loaded are recorded in the `REJECTED_FILES` audit table.

    The files are first written to scratch storage partitioned by table, without a shuffle, to avoid scanning their
    contents once for each of the seven tables.
    """
    spark = files_df.sparkSession
    with ScratchSpace(spark, "ingest") as scratch:
        inspected = scratch.keep(inspect_files(files_df), "table_name", "is_large")

        def load_table(table: str) -> DataFrame:
            table_files_df = inspected.filter(
                is_loadable() & (F.col("table_name") == table)
            )
            records_df = read_columns(
                table_files_df, list(RAW_TABLES[table].columns), tags
            )
            log.info("schema of raw.%s: %s", table, records_df.schema.simpleString())
            return write(Layer.RAW, table, records_df)

        load_jobs = {table: partial(load_table, table) for table in RAW_TABLES}
        stored_tables = run_concurrently(
            spark,
            {
                **load_jobs,
                REJECTED_FILES: partial(_write_rejected_files, inspected, write),
            },
        )
    return {table: stored_tables[table] for table in RAW_TABLES}


def _write_rejected_files(inspected: DataFrame, write: TableWriter) -> DataFrame:
    rejected_df = inspected.filter(~is_loadable()).select(
        "file_id", "export_id", "folder_name", "file_name", "file_state"
    )
    stored_df = write(Layer.AUDIT, REJECTED_FILES, rejected_df.distinct())
    for state, count in stored_df.groupBy("file_state").count().collect():
        log.warning("refused %d %s file(s); see audit.%s", count, state, REJECTED_FILES)
    return stored_df


def unpivot_table(table: str, df: DataFrame) -> DataFrame:
    """Unpivot a raw table to one row per cell, so that tables with different schemas can be unioned.

    Null cells are dropped, except for `_id`, which represents the record itself.
    """
    columns = list(RAW_TABLES[table].columns)
    schema_cells = F.arrays_zip(
        F.lit(columns).alias("name"), F.array(*columns).alias("value")
    )
    cells = F.inline(F.concat(schema_cells, parse_extra_cells()))
    unpivoted_df = df.select(F.lit(table), "_id", cells).toDF(
        "table_name", "record_id", "column_name", "cell_value"
    )
    return unpivoted_df.filter(
        F.col("cell_value").isNotNull() | (F.col("column_name") == "_id")
    )


def compute_table_stats(tables: Mapping[str, DataFrame], *group_by: str) -> DataFrame:
    """Count the records, distinct IDs and non-null cells in each non-empty raw table, grouped by `group_by`."""

    def compute_record_stats(table: str) -> DataFrame:
        non_null_count = F.size(
            F.array_compact(F.array(*RAW_TABLES[table].columns))
        ) + F.size(parse_extra_cells())
        return tables[table].select(
            *group_by,
            F.lit(table).alias("table_name"),
            "_id",
            non_null_count.alias("filled"),
        )

    return (
        union_by_name(map(compute_record_stats, tables))
        .groupBy(*group_by, "table_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("_id").alias("distinct_ids"),
            F.sum("filled").alias("filled_cells"),
        )
    )


def ingest_csv_exports(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Overwrite the seven raw tables with the records of all delivered files, and return the stored data unpivoted."""
    stored_tables = load_raw_tables(
        read_deliveries(spark, source), open_target(spark, target).replace
    )
    return union_by_name(
        unpivot_table(table, df) for table, df in stored_tables.items()
    )
