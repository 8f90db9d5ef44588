"""Audit deliveries before loading for missing files, schema drift and malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.functions.csv_text import record_count
from tallyhouse.operators.columns import union_by_name
from tallyhouse.schemas import RAW_TABLES
from tallyhouse.sources.deliveries import (
    FileState,
    cell_index,
    inspect_files,
    is_loadable,
    read_deliveries,
    split_records,
)
from tallyhouse.sources.warehouse import Layer, Target, open_target

# Audit table that stores the full contents of quarantined ragged records.
RAGGED_RECORDS = "ragged_records"


def export_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each delivery against the catalogue, returning one row per expected or delivered file with its `FileState`.

    Records are counted only in loadable files.
    """
    files = read_deliveries(spark, source)
    join_keys = ["export_id", "folder_name", "file_name", "table_name"]
    delivered = inspect_files(files).select(
        *join_keys,
        "file_state",
        F.when(is_loadable(), record_count(F.col("content")))
        .cast("bigint")
        .alias("record_count"),
    )
    catalogue = [
        F.struct(F.lit(table.folder_name), F.lit(table.file_name), F.lit(name))
        for name, table in RAW_TABLES.items()
    ]
    expected = (
        files.select("export_id")
        .distinct()
        .select("export_id", F.inline(F.array(*catalogue)))
        .toDF(*join_keys)
    )
    return delivered.join(expected, join_keys, "full").fillna(
        {"file_state": str(FileState.MISSING)}
    )


def export_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Count each table's loadable files with and without each expected or observed column, and report when it was seen."""
    # Append a null sentinel to each header so that the same aggregation also counts each table's files.
    column_names = F.explode(
        F.array_append("header", F.lit(None).cast("string"))
    ).alias("column_name")
    loadable_files = inspect_files(read_deliveries(spark, source)).filter(is_loadable())
    observed = loadable_files.select(
        "table_name", column_names, "delivered_at", F.lit(1).alias("files")
    )
    catalogue = [
        F.struct(F.lit(name), F.lit(column))
        for name, table in RAW_TABLES.items()
        for column in table.columns
    ]
    expected = (
        spark.tvf.inline(F.array(*catalogue))
        .toDF("table_name", "column_name")
        .withColumn("listed", F.lit(True))
    )
    return (
        union_by_name([observed, expected])
        .groupBy("table_name", "column_name")
        .agg(
            (F.count("listed") > 0).alias("expected"),
            sum_or_zero("files").alias("files_with"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
        .withColumn(
            "files_without",
            F.max("files_with").over(Window.partitionBy("table_name"))
            - F.col("files_with"),
        )
        .filter(F.col("column_name").isNotNull())
        .select(
            "table_name",
            "column_name",
            "expected",
            "files_with",
            "files_without",
            "first_seen",
            "last_seen",
        )
    )


def csv_ragged_record_quarantine(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """List the records that ingestion pads or truncates because their field count differs from the file's header.

    Overwrites the `RAGGED_RECORDS` audit table with these records, including all their fields and their header.
    """
    loadable_files = inspect_files(read_deliveries(spark, source)).filter(is_loadable())
    ragged_records = (
        split_records(loadable_files, "file_id", "table_name", "header")
        .filter(F.size("cells") != F.size("header"))
        .select(
            "file_id",
            "record_number",
            "table_name",
            F.size("header").alias("header_cells"),
            F.size("cells").alias("record_cells"),
            F.get("cells", cell_index(F.lit("_id"))).alias("record_id"),
            "header",
            "cells",
        )
    )
    return (
        open_target(spark, target)
        .replace(Layer.AUDIT, RAGGED_RECORDS, ragged_records)
        .drop("header", "cells")
    )
