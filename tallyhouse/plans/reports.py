"""The report layer: denormalized tables that dashboards can query without joins.

Exports contain duplicate IDs, and these reports do not deduplicate the staging tables. A product exported twice causes
join fan-out, doubling the rows that reference it. `report_revenue_reconciliation` measures the effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import SUCCESS, is_success, sum_or_zero
from tallyhouse.operators.columns import cast_columns, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.staging import read_staged, stage_table
from tallyhouse.schemas import CHALLENGES, ENROLMENTS, FOLDERS, TRANSACTIONS, RawTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import (
    Layer,
    Source,
    TableSource,
    Target,
    Warehouse,
    open_target,
)

PRICE_COLUMNS = ("minamount", "suggestedamount", "amount")

# The purchase types that the transaction report covers.
REPORTED_TYPES = ("CHALLENGE", "FOLDER")

# Composite join key between transactions and products.
PRODUCT_KEY = ("purchasetype", "entityobjectid")


def participant_details(enrolments: DataFrame, challenges: DataFrame) -> DataFrame:
    """Enrich staged enrolments with challenge title and prices, participation days and completion status."""
    participants = enrolments.withColumnsRenamed(
        {"programobjectid": "challenge_id", "status": "participant_status"}
    )
    challenge_lookup = challenges.select(
        F.col("_id").alias("challenge_id"),
        F.struct(
            F.col("title").alias("challenge_title"), "currency", *PRICE_COLUMNS
        ).alias("_challenge"),
    )
    date_col_by_status = {
        "COMPLETED": "completed_date",
        "KICKED_OUT": "kicked_out_date",
    }
    status_exprs = [
        F.when(F.col(date_col).isNotNull(), status)
        for status, date_col in date_col_by_status.items()
    ]
    return skew_aware_join(participants, challenge_lookup, ["challenge_id"]).select(
        "learnerobjectid",
        "challenge_id",
        "_challenge.*",
        "joined_date",
        "completed_date",
        "participant_status",
        "completionpoint",
        "totalpoints",
        "num_items_completed",
        F.datediff("completed_date", "joined_date").alias("participation_days"),
        F.coalesce(*status_exprs, F.lit("ONGOING")).alias("completion_status"),
    )


def union_reported_products(challenges: DataFrame, folders: DataFrame) -> DataFrame:
    """Union staged challenges and folders into a product table keyed by `PRODUCT_KEY`, so one join covers both types."""
    products_by_type = {
        "CHALLENGE": challenges,
        "FOLDER": cast_columns(folders, FOLDERS.kinds_of(*PRICE_COLUMNS)),
    }
    return union_by_name(
        products.select(
            F.lit(purchase_type).alias("purchasetype"),
            F.col("_id").alias("entityobjectid"),
            F.col("communityobjectid").alias("entity_community"),
            *(
                F.col(name).alias(f"entity_{name}")
                for name in ("title", "currency", "pricetype", *PRICE_COLUMNS)
            ),
        )
        for purchase_type, products in products_by_type.items()
    )


def enrich_transactions(
    transactions: DataFrame, products: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return challenge and folder transactions enriched with product details, date fields and a success flag.

    Transactions with no matching product are retained with null details. `transactions` may be a streaming DataFrame,
    and `keep` lists additional columns to pass through from it.
    """
    reported_transactions = transactions.filter(
        F.col("purchasetype").isin(*REPORTED_TYPES)
    )
    created_at = F.col("transactioncreatedat")
    return skew_aware_join(reported_transactions, products, PRODUCT_KEY).select(
        F.col("_id").alias("transaction_id"),
        created_at,
        F.to_date(created_at).cast("string").alias("transaction_date"),
        F.month(created_at).alias("transaction_month"),
        F.year(created_at).alias("transaction_year"),
        "transactiontype",
        "purchasetype",
        F.col("purchasetype").alias("entity_type"),
        "entityobjectid",
        *(
            f"entity_{name}"
            for name in ("title", "currency", "community", *PRICE_COLUMNS, "pricetype")
        ),
        F.col("communityobjectid").alias("payer_community"),
        "learnerobjectid",
        "originalcurrency",
        F.col("currency").alias("settlement_currency"),
        "originalamount",
        "amount_paid",
        "status",
        F.col("status").eqNullSafe(SUCCESS).alias("is_success"),
        "paymentprovider",
        "paymentmethod",
        "paymentbrand",
        *keep,
    )


def with_report_row_counts(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_rows`, the number of matching product rows, and `report_rows`, the transaction's row count in the report.

    Weighting by `report_rows` gives totals over the report without building it.
    """
    product_counts = products.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("product_rows")
    )
    is_reported = F.col("purchasetype").isin(*REPORTED_TYPES)
    return skew_aware_join(transactions, product_counts, PRODUCT_KEY).withColumns(
        {
            "report_rows": F.when(
                is_reported, F.coalesce("product_rows", F.lit(1))
            ).otherwise(0),
            "product_rows": F.coalesce("product_rows", F.lit(0)),
        }
    )


def learner_totals(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-learner totals over the transaction report's rows. A null status is neither success nor failure."""
    weight = F.col("report_rows")
    return (
        with_report_row_counts(
            transactions.filter(F.col("purchasetype").isin(*REPORTED_TYPES)), products
        )
        .groupBy("learnerobjectid")
        .agg(
            F.sum(F.col("amount_paid") * weight).alias("total_paid"),
            sum_or_zero(F.when(F.col("_id").isNotNull(), weight)).alias(
                "transaction_count"
            ),
            sum_or_zero(F.when(is_success(), weight)).alias("successful_tx_count"),
            sum_or_zero(F.when(~is_success(), weight)).alias("failed_tx_count"),
        )
    )


def transaction_details(
    transactions: DataFrame, challenges: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return enriched transactions with per-learner totals. Rows without a learner get null totals.

    The totals are aggregated and joined back, because a window would put all of a learner's rows in one task. That
    join runs first, so the much wider product details are never shuffled with the transactions.
    """
    products = union_reported_products(challenges, folders)
    totals = learner_totals(transactions, products)
    with_totals = skew_aware_join(
        transactions.select(*TRANSACTIONS.columns), totals, ["learnerobjectid"]
    )
    return enrich_transactions(
        with_totals, products, keep=totals.drop("learnerobjectid").columns
    )


@dataclass(frozen=True)
class Report:
    """A report table and the staging tables that it is built from."""

    name: str
    inputs: tuple[RawTable, ...]
    build: Callable[..., DataFrame]

    def refresh(self, source: TableSource, target: Warehouse) -> DataFrame:
        """Rebuild the report in `target` from the staging tables of `source`, and return the stored table."""
        report_df = self.build(
            *(source.read(Layer.STAGING, table.name) for table in self.inputs)
        )
        return target.replace(Layer.REPORT, self.name, report_df)


PARTICIPANT_REPORT = Report(
    "report_challenge_participants", (ENROLMENTS, CHALLENGES), participant_details
)
TRANSACTION_REPORT = Report(
    "report_transaction_details",
    (TRANSACTIONS, CHALLENGES, FOLDERS),
    transaction_details,
)
REPORTS = (PARTICIPANT_REPORT, TRANSACTION_REPORT)


def _refresh_report(
    spark: SparkSession, source: Source, target: Target, report: Report
) -> DataFrame:
    """Refresh a report. A snapshot folder has no staging tables, so its inputs are first staged into the target."""
    warehouse = open_target(spark, target)
    if isinstance(source, TableSource):
        return report.refresh(source, warehouse)
    run_concurrently(
        spark,
        {
            table.name: partial(stage_table, spark, source, warehouse, table)
            for table in report.inputs
        },
    )
    return report.refresh(warehouse, warehouse)


def report_challenge_participants(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the report of challenge participants and their completion status, from the staging tables."""
    return _refresh_report(spark, source, target, PARTICIPANT_REPORT)


def report_transaction_details(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the report of transactions with product details and learner totals, from the staging tables."""
    return _refresh_report(spark, source, target, TRANSACTION_REPORT)


def learner_revenue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transaction report's learner totals as a standalone table, including a row for null learner IDs."""
    transactions, challenges, folders = (
        read_staged(spark, source, table) for table in TRANSACTION_REPORT.inputs
    )
    return learner_totals(transactions, union_reported_products(challenges, folders))
