"""Audit duplicate keys and orphaned references, and measure their impact on reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.operators.columns import all_not_null, row_hash, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.reports import (
    TRANSACTION_REPORT,
    union_reported_products,
    with_report_row_counts,
)
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import (
    ACCESS_TABLES,
    PRODUCT_TABLES,
    RAW_TABLES,
    TRANSACTIONS,
    RawTable,
)
from tallyhouse.sources.warehouse import Source, read_raw


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the duplicate ids in each raw table, with their row count and distinct version count.

    A single version means exact duplicates; more mean conflicting rows. Rows are reduced to a 128-bit hash for the shuffle.
    """

    def read_row_hashes(table: RawTable) -> DataFrame:
        raw_df = read_raw(spark, source, table).filter(all_not_null("_id"))
        return raw_df.select(
            F.lit(table.source_name).alias("table_name"),
            F.col("_id").alias("record_id"),
            row_hash(raw_df, seed=1).alias("high"),
            row_hash(raw_df, seed=2).alias("low"),
        )

    return (
        union_by_name(read_row_hashes(table) for table in RAW_TABLES.values())
        .groupBy("table_name", "record_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("high", "low").alias("version_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List product ids in transactions, enrolments, registrations and grants that are missing from their product table.

    Rows with a null foreign key are listed under a null id.
    """
    transaction_target_table = F.coalesce(
        *(
            F.when(F.col("purchasetype") == product_type, table.source_name)
            for product_type, table in PRODUCT_TABLES.items()
        )
    )
    foreign_keys = [(TRANSACTIONS, "entityobjectid", transaction_target_table)] + [
        (table, column, F.lit(PRODUCT_TABLES[product_type].source_name))
        for product_type, (table, column) in ACCESS_TABLES.items()
    ]
    references = union_by_name(
        read_raw(spark, source, table).select(
            F.lit(table.source_name).alias("source_table"),
            target_table.alias("target_table"),
            F.col(column).alias("product_id"),
            "learnerobjectid",
        )
        for table, column, target_table in foreign_keys
    )
    products = union_by_name(
        read_raw(spark, source, table).select(
            F.lit(table.source_name).alias("target_table"),
            F.col("_id").alias("product_id"),
        )
        for table in PRODUCT_TABLES.values()
    )
    return (
        skew_aware_join(
            references.filter(all_not_null("target_table")),
            products.distinct(),
            products.columns,
            "left_anti",
        )
        .groupBy(
            "source_table", "target_table", F.col("product_id").alias("missing_id")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("learnerobjectid").alias("learners"),
        )
    )


def report_revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the transaction report with the dashboard views, by product type.

    The report includes only challenges and folders, and its join duplicates a transaction for each matching product row.
    """
    transactions, challenges, folders = (
        read_staged(spark, source, table) for table in TRANSACTION_REPORT.inputs
    )
    report_row_count = F.col("report_rows")
    return (
        with_report_row_counts(
            transactions, union_reported_products(challenges, folders)
        )
        .groupBy(F.col("purchasetype").alias("product_type"))
        .agg(
            F.count("*").alias("staged_rows"),
            sum_or_zero("amount_paid").alias("staged_amount"),
            F.sum(report_row_count).alias("report_rows"),
            sum_or_zero(F.col("amount_paid") * report_row_count).alias("report_amount"),
            F.count_if(report_row_count > F.col("product_rows")).alias(
                "unmatched_rows"
            ),
            F.count_if(report_row_count > 1).alias("multiplied_rows"),
        )
    )
