"""Maintain the latest version of each transaction by upserting exported increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import VERSION_ORDER
from tallyhouse.operators.columns import all_not_null
from tallyhouse.plans.staging import clean_transactions
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.keyed_table import hash_partition_expr
from tallyhouse.sources.warehouse import (
    FileWarehouse,
    Layer,
    Target,
    open_file_target,
    read_raw,
)

# Staging table with one row per transaction, and audit table for raw rows with no merge key.
LATEST_TRANSACTIONS = "latest_transactions"
TRANSACTIONS_WITHOUT_ID = "transactions_without_id"


def merge_transactions(
    warehouse: FileWarehouse, increment_df: DataFrame, increment_id: int
) -> DataFrame:
    """Upsert an increment of raw transactions into `LATEST_TRANSACTIONS` and return the updated table.

    Only partitions containing the increment's IDs are read and written. Rows without an ID are quarantined in
    `TRANSACTIONS_WITHOUT_ID`. Increments can arrive in any order, and writes to both tables are idempotent.
    """
    warehouse.add_batch(
        Layer.AUDIT,
        TRANSACTIONS_WITHOUT_ID,
        increment_df.filter(~all_not_null("_id")),
        increment_id,
    )

    merge_keys = ["transaction_id"]
    table = warehouse.keyed(
        Layer.STAGING,
        LATEST_TRANSACTIONS,
        merge_keys,
        hash_partition_expr(warehouse.spark, *merge_keys),
    )
    updates_df = clean_transactions(increment_df.filter(all_not_null("_id"))).select(
        F.col("_id").alias(*merge_keys), *VERSION_ORDER
    )
    table.upsert(updates_df, prefer=VERSION_ORDER)
    return table.read()


def merge_transaction_increment(
    spark: SparkSession, source: str, target: Target, increment_id: int
) -> DataFrame:
    """Upsert transactions from the snapshot folder `source` into the latest transactions table."""
    return merge_transactions(
        open_file_target(spark, target),
        read_raw(spark, source, TRANSACTIONS),
        increment_id,
    )
