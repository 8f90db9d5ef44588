"""Base datasets shared by multiple analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import VERSION_ORDER, is_payment
from tallyhouse.functions.values import read_time
from tallyhouse.operators.columns import all_not_null, cast_columns, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import max_row_per_key
from tallyhouse.plans.staging import clean_transactions, read_staged
from tallyhouse.schemas import (
    ACCESS_TABLES,
    CHALLENGES,
    ENROLMENTS,
    FOLDERS,
    PRODUCT_TABLES,
    TRANSACTIONS,
    RawTable,
)
from tallyhouse.sources.warehouse import Source, read_raw


def read_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Read successful staged transactions with a positive amount paid."""
    return read_staged(spark, source, TRANSACTIONS).filter(is_payment())


def read_distinct_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw transactions export and apply `distinct_transactions`."""
    return distinct_transactions(read_raw(spark, source, TRANSACTIONS))


def distinct_transactions(raw_df: DataFrame) -> DataFrame:
    """Cast and deduplicate transactions, keeping the latest version per ID and each distinct raw row with a null ID."""
    version_cols = [
        *VERSION_ORDER,
        "currency",
        "communityobjectid",
        "ischargeback",
        "createdat",
    ]
    with_id = clean_transactions(raw_df.filter(all_not_null("_id"))).select(
        "_id", *version_cols
    )
    without_id = clean_transactions(
        raw_df.filter(~all_not_null("_id")).select(*TRANSACTIONS.columns).distinct()
    )
    return max_row_per_key(with_id, ["_id"], version_cols).unionByName(
        without_id.select(*with_id.columns)
    )


def read_products(spark: SparkSession, source: Source) -> DataFrame:
    """Read all exported versions of challenges, folders and events, with the product key used by transactions."""

    def read_versions(purchase_type: str, table: RawTable) -> DataFrame:
        df = read_staged(spark, source, table).filter(all_not_null("_id"))
        if table is FOLDERS:
            df = cast_columns(df, FOLDERS.kinds_of("minamount", "suggestedamount"))
        return df.select(
            F.lit(purchase_type).alias("purchasetype"),
            F.col("_id").alias("entityobjectid"),
            "title",
            "pricetype",
            "minamount",
            "suggestedamount",
        )

    return union_by_name(
        read_versions(purchase_type, table)
        for purchase_type, table in PRODUCT_TABLES.items()
    )


def read_product_access(spark: SparkSession, source: Source) -> DataFrame:
    """Union enrolments, grants and registrations into access records with a product, learner and timestamp."""
    return union_by_name(
        read_staged(spark, source, table).select(
            F.lit(purchase_type).alias("product_type"),
            F.col(product_column).alias("product_id"),
            "learnerobjectid",
            (
                F.col("joined_date")
                if table is ENROLMENTS
                else read_time(F.col("createdat"))
            ).alias("placed_at"),
        )
        for purchase_type, (table, product_column) in ACCESS_TABLES.items()
    )


def read_free_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Read enrolments with a non-null learner ID in challenges whose minimum price is zero in any exported version."""
    challenges = read_staged(spark, source, CHALLENGES)
    free_ids = (
        challenges.filter(F.col("minamount") == 0)
        .select(F.col("_id").alias("programobjectid"))
        .distinct()
    )
    enrolments = read_staged(spark, source, ENROLMENTS).filter(
        all_not_null("learnerobjectid")
    )
    return skew_aware_join(enrolments, free_ids, ["programobjectid"], "left_semi")
