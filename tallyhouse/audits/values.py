"""Measure the data lost when staging casts strings and flattens JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.functions.json_lists import classify_json_shape, parse_entries
from tallyhouse.functions.values import has_fraction, is_out_of_range, parse_as
from tallyhouse.operators.columns import union_by_name
from tallyhouse.schemas import (
    COUNTRY_PRICE,
    EVENTS,
    FOLDERS,
    PAYMENT_METHOD,
    RAW_TABLES,
    ColumnKind,
    RawTable,
)
from tallyhouse.sources.warehouse import Source, read_raw

_JSON_LIST_COLUMNS = (
    (EVENTS, "paymentmethods", PAYMENT_METHOD),
    (EVENTS, "countrywiseprice", COUNTRY_PRICE),
    (FOLDERS, "countrywiseprice", COUNTRY_PRICE),
)


def raw_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each typed raw column, count nulls, unparseable values, out-of-range timestamps and truncated numbers.

    All columns of a table are profiled in a single scan.
    """
    return union_by_name(
        _audit_values(read_raw(spark, source, table), table)
        for table in RAW_TABLES.values()
    )


def _audit_values(raw_df: DataFrame, table: RawTable) -> DataFrame:
    def build_column_metrics(name: str, kind: ColumnKind) -> Column:
        raw_value = F.col(name)
        parsed_value = F.col(f"_{name}")
        zero = F.lit(0).cast("bigint")
        out_of_range_count = (
            F.count_if(is_out_of_range(parsed_value))
            if kind is ColumnKind.TIME
            else zero
        )
        truncated_count = (
            F.count_if(parsed_value.isNotNull() & has_fraction(raw_value))
            if kind is ColumnKind.WHOLE
            else zero
        )
        return F.struct(
            F.lit(table.source_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(kind.value).alias("value_kind"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(raw_value)).alias("null_count"),
            (F.count(raw_value) - F.count(parsed_value)).alias("unreadable_count"),
            out_of_range_count.alias("out_of_range_count"),
            truncated_count.alias("truncated_count"),
        )

    column_kinds = table.typed_columns
    parsed_df = raw_df.select(
        *column_kinds,
        *(
            parse_as(kind, F.col(name)).alias(f"_{name}")
            for name, kind in column_kinds.items()
        ),
    )
    column_metrics = F.array(
        *(build_column_metrics(name, kind) for name, kind in column_kinds.items())
    )
    return parsed_df.agg(column_metrics.alias("findings")).select(F.inline("findings"))


def json_shape_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each JSON list column and shape, count the rows, parseable values, list entries and misaligned values.

    A value is misaligned if any entry has both null and non-null fields, so positions differ across the flattened columns.
    """
    profiles = union_by_name(
        _profile_json_column(
            read_raw(spark, source, table), table, column, entry_schema
        )
        for table, column, entry_schema in _JSON_LIST_COLUMNS
    )
    return profiles.groupBy("table_name", "column_name", "shape").agg(
        F.count("*").alias("row_count"),
        F.count("entries").alias("readable_count"),
        sum_or_zero("entries").alias("entry_count"),
        F.count_if("misaligned").alias("misaligned_count"),
    )


def _profile_json_column(
    raw_df: DataFrame, table: RawTable, column: str, entry_schema: StructType
) -> DataFrame:
    def is_partially_null(entry: Column) -> Column:
        null_flags = F.array(
            *(entry.getField(field).isNull() for field in entry_schema.names)
        )
        return F.array_min(null_flags) != F.array_max(null_flags)

    return raw_df.withColumn(
        "_entries", parse_entries(F.col(column), entry_schema)
    ).select(
        F.lit(table.source_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        classify_json_shape(F.col(column)).alias("shape"),
        F.array_size("_entries").alias("entries"),
        F.exists("_entries", is_partially_null).alias("misaligned"),
    )
