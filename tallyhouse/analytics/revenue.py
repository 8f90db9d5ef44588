"""Revenue rollups, monthly growth and community statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_distinct_transactions, read_payments
from tallyhouse.functions.commerce import is_success, month_start, sum_or_zero
from tallyhouse.operators.columns import all_not_null
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.warehouse import Source

_ROLLUP_COLUMNS = ["currency", "communityobjectid", "product_type", "month_start"]


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up successful transactions, distinct learners and net revenue by currency, community, product type and month.

    `depth` is the number of these columns a row is grouped by, which distinguishes subtotals from nulls in the data.
    There is no grand total, since it would sum across currencies.
    """
    grouping_sets = [
        _ROLLUP_COLUMNS[:depth] for depth in range(1, len(_ROLLUP_COLUMNS) + 1)
    ]
    return (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_success())
        .withColumns(
            {
                "product_type": F.col("purchasetype"),
                "month_start": month_start("transactioncreatedat"),
            }
        )
        .groupingSets(grouping_sets, *_ROLLUP_COLUMNS)
        .agg(
            (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("transactions"),
            F.count_distinct("learnerobjectid").alias("learners"),
            sum_or_zero("amount_paid").alias("net_revenue"),
        )
        .select("depth", *_ROLLUP_COLUMNS, "transactions", "learners", "net_revenue")
    )


def product_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product type's monthly revenue, revenue share, month-over-month growth and running total.

    Growth is null after a month without payments. The window input has one row per month and product type.
    """
    monthly_revenue = (
        read_payments(spark, source)
        .filter(all_not_null("transactioncreatedat"))
        .groupBy(
            month_start("transactioncreatedat").alias("month_start"),
            F.col("purchasetype").alias("product_type"),
        )
        .agg(F.sum("amount_paid").alias("revenue"))
    )
    revenue = F.col("revenue")
    product_type_window = Window.partitionBy("product_type").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(
        product_type_window
    ) == F.add_months("month_start", -1)
    return monthly_revenue.withColumns(
        {
            "month_share": revenue
            / F.sum(revenue).over(Window.partitionBy("month_start")),
            "growth_factor": F.when(
                is_consecutive_month, revenue / F.lag(revenue).over(product_type_window)
            ),
            "running_revenue": F.sum(revenue).over(product_type_window),
        }
    )


def community_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and cumulative earnings (payments less refunds and chargebacks) by community and currency.

    Unlike the dashboards, statements deduplicate transactions to their latest version and sum two-digit decimals, so
    results are deterministic. Transactions without a valid timestamp are grouped under a null month, which sorts first.
    Null communities and currencies are also kept, so the statements reconcile with the total settled amount.
    """
    account_key = ["communityobjectid", "currency"]
    amount = F.col("amount_paid").try_cast("decimal(24, 2)")
    statements = (
        read_distinct_transactions(spark, source)
        .filter(is_success() & (amount != 0))
        .groupBy(*account_key, month_start("transactioncreatedat").alias("month_start"))
        .agg(
            sum_or_zero(F.when(amount > 0, amount)).alias("paid"),
            sum_or_zero(F.when(amount < 0, -amount)).alias("refunded"),
            sum_or_zero(F.when((amount > 0) & F.col("ischargeback"), amount)).alias(
                "charged_back"
            ),
        )
        .withColumn("earned", F.col("paid") - F.col("refunded") - F.col("charged_back"))
        .withColumn(
            "earned_to_date",
            F.sum("earned").over(
                Window.partitionBy(*account_key).orderBy("month_start")
            ),
        )
    )
    amount_columns = ("paid", "refunded", "charged_back", "earned", "earned_to_date")
    return statements.withColumns(
        {name: F.col(name).cast("double") for name in amount_columns}
    )
