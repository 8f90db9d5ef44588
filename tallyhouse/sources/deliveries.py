"""Load delivered CSV files as rows, match them to tables, validate them and parse their records."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    parse_header_layout,
    cell_values,
    column_names,
    data_records,
    header_record,
    map_cells_to_columns,
)
from tallyhouse.operators.columns import union_by_name
from tallyhouse.schemas import DELIVERIES, DELIVERY_SCHEMA, RAW_TABLES, RawTable
from tallyhouse.session import apply_time_settings

# File size in bytes above which records are repartitioned across all tasks.
_LARGE_FILE_THRESHOLD = 4 * 2**20


class FileState(StrEnum):
    """A file's validation status at ingestion. Only OK files are loaded."""

    MISSING = "MISSING"
    UNEXPECTED = "UNEXPECTED"
    EMPTY = "EMPTY"
    BAD_HEADER = "BAD_HEADER"
    OK = "OK"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deliveries table, ``export_files.parquet``, from a snapshot directory."""
    apply_time_settings(spark)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/{DELIVERIES}.parquet")


def pack_deliveries(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Overwrite the deliveries table in `folder` with the files at ``<source>/<export id>/<folder>/<file>``.

    Each file becomes one row, so this only suits moderately sized files. Spark lists zero-byte files but doesn't read
    them, so they are added from the listing with the current timestamp as their delivery time.
    """
    binary_df = spark.read.load(f"{source}/[0-9]*/*/*", "binaryFile")
    path = F.url_decode(
        F.replace(F.substring_index("uri", "/", -3), F.lit("+"), F.lit("%2B"))
    ).alias("path")
    non_empty_df = binary_df.withColumn("uri", F.col("_metadata.file_path")).select(
        path, "modificationTime", "content"
    )
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_df.inputFiles(), pa.string())})
    ).select(path)
    export_id, folder_name, file_name = (
        F.split_part("path", F.lit("/"), F.lit(position)) for position in (1, 2, 3)
    )
    files = union_by_name(
        [
            non_empty_df,
            listing_df.join(non_empty_df.select("path"), "path", "left_anti"),
        ]
    ).select(
        F.monotonically_increasing_id().alias("file_id"),
        export_id.cast("bigint").alias("export_id"),
        folder_name.alias("folder_name"),
        file_name.alias("file_name"),
        F.coalesce("modificationTime", F.current_timestamp()).alias("delivered_at"),
        F.coalesce(F.make_valid_utf8(F.col("content").cast("string")), F.lit("")).alias(
            "content"
        ),
    )
    files.write.parquet(f"{folder}/{DELIVERIES}.parquet", mode="overwrite")
    return read_deliveries(spark, folder)


def matches_table(table: RawTable) -> Column:
    """Return a predicate for files whose folder and file name exactly match the table's catalogue entry."""
    return (F.col("folder_name") == table.folder_name) & (
        F.col("file_name") == table.file_name
    )


def is_loadable() -> Column:
    """Return a predicate for inspected files that are catalogued and have a header with no duplicate names."""
    return F.col("file_state") == FileState.OK


def inspect_files(files: DataFrame) -> DataFrame:
    """Add `table_name`, `header` (an array of lowercase column names), `file_state` and `is_large` to each file."""
    table_name = F.coalesce(
        *(F.when(matches_table(table), name) for name, table in RAW_TABLES.items())
    )
    state = (
        F.when(F.col("table_name").isNull(), FileState.UNEXPECTED)
        .when(F.col("_header_record") == "", FileState.EMPTY)
        .when(
            F.size(F.array_distinct("header")) < F.size("header"), FileState.BAD_HEADER
        )
        .otherwise(FileState.OK)
    )
    # Explode a single-element array so downstream filters don't re-extract the header from the content per predicate.
    return (
        files.withColumn(
            "_header_record", F.explode(F.array(header_record(F.col("content"))))
        )
        .withColumns(
            {"table_name": table_name, "header": column_names(F.col("_header_record"))}
        )
        .withColumns(
            {
                "file_state": state,
                "is_large": F.octet_length("content") > _LARGE_FILE_THRESHOLD,
            }
        )
        .drop("_header_record")
    )


def split_records(files: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode inspected files into one row per record, with `passthrough_cols`, a 1-based `record_number` and `cells`.

    Only records from large files are repartitioned across all tasks before being split into cells.
    """
    contents_df = files.select(*passthrough_cols, "is_large", "content")
    file_cols = contents_df.columns[:-2]
    exploded_record = F.posexplode(data_records(F.col("content"))).alias(
        "_index", "_record"
    )
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_df = (
        contents_df.filter("is_large")
        .select(*file_cols, exploded_record)
        .repartition(num_partitions, "_index")
    )
    records = (
        contents_df.filter("NOT is_large")
        .select(*file_cols, exploded_record)
        .unionByName(large_df)
    )
    # Using a generator keeps cell parsing after the shuffle, even if a downstream filter references the cells.
    cells = F.explode(F.array(cell_values(F.col("_record")))).alias("cells")
    return records.select(
        *file_cols, (F.col("_index").cast("bigint") + 1).alias("record_number"), cells
    )


def cell_index(column: Column) -> Column:
    """Return a column's 0-based index in the inspected file's header, or -1 if missing (`get` then returns null)."""
    return (F.array_position("header", column) - 1).cast("int")


def read_columns(
    files: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse inspected files into named columns via `map_cells_to_columns`, using each file's own header."""
    records = split_records(
        files,
        *passthrough_cols,
        parse_header_layout(F.col("header"), columns).alias("layout"),
    )
    return records.select(*passthrough_cols, *map_cells_to_columns(columns))
