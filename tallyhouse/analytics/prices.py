"""Point-in-time pricing: list prices at purchase time, and revenue converted at daily exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_distinct_transactions
from tallyhouse.functions.commerce import is_success, month_start, sum_or_zero
from tallyhouse.operators.columns import all_not_null, cast_columns, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import max_row_per_key
from tallyhouse.operators.timelines import as_of_join
from tallyhouse.plans.staging import open_source, read_staged
from tallyhouse.schemas import CHALLENGE_VERSIONS, CHALLENGES, TRANSACTIONS
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Layer, Source

_BASE_CURRENCY = "USD"


def challenge_price_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the amount paid for each challenge purchase with the list price in effect at purchase time.

    A version is effective from its `updatedat`, with ties broken by highest price. Transactions are deduplicated, and
    null amounts are treated as 0. The price difference is null unless both prices are in the same currency.
    """
    purchases = (
        read_distinct_transactions(spark, source)
        .withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0.0)))
        .filter(
            is_success()
            & (F.col("purchasetype") == "CHALLENGE")
            & (F.col("amount_paid") >= 0)
        )
        .select(
            "_id",
            "learnerobjectid",
            "entityobjectid",
            "transactioncreatedat",
            "currency",
            "amount_paid",
        )
        .toDF(
            "transaction_id",
            "learnerobjectid",
            "challenge_id",
            "purchased_at",
            "currency",
            "amount_paid",
        )
    )
    column_kinds = CHALLENGES.kinds_of("_id", "updatedat", "amount", "currency")
    warehouse = open_source(spark, source)
    raw_versions = union_by_name(
        warehouse.read(Layer.RAW, name).select(*column_kinds)
        for name in (CHALLENGES.name, CHALLENGE_VERSIONS)
    )
    versions = cast_columns(raw_versions, column_kinds).toDF(
        "challenge_id", "version_at", "list_price", "list_currency"
    )
    prices = max_row_per_key(versions, versions.columns[:2], versions.columns[2:])

    difference = F.when(
        F.col("currency") == F.col("list_currency"),
        F.expr("round(amount_paid - list_price, 2)"),
    )
    with ScratchSpace(spark, "prices") as scratch:
        matched = as_of_join(
            scratch.keep(purchases),
            prices,
            ["challenge_id"],
            "purchased_at",
            "version_at",
            scratch,
            same_instant=True,
        )
        comparison = matched.select(
            *purchases.columns,
            *versions.columns[1:],
            difference.alias("price_difference"),
        )
        return materialize(comparison, "prices-at-purchase")


def revenue_in_one_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each community's monthly net revenue in USD, and count the transactions with no exchange rate.

    Daily rates are derived from that day's payments converted to or from USD, and forward-filled on days without any.
    Transactions are not deduplicated, which matches the dashboards.
    """
    transactions = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_success() & (F.col("amount_paid") != 0))
        .withColumn("day", F.to_date("transactioncreatedat"))
    )
    daily_totals = transactions.groupBy("communityobjectid", "currency", "day").agg(
        F.count("*").alias("transactions"), F.sum("amount_paid").alias("amount")
    )
    rate = F.when(F.col("currency") == _BASE_CURRENCY, 1.0).otherwise(F.col("rate"))
    return (
        skew_aware_join(
            daily_totals, _compute_daily_usd_rates(transactions), ["currency", "day"]
        )
        .groupBy("communityobjectid", month_start("day").alias("month_start"))
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_or_zero(F.when(rate.isNull(), F.col("transactions"))).alias(
                "unconverted"
            ),
            sum_or_zero(F.col("amount") * rate).alias("revenue_usd"),
        )
    )


def _compute_daily_usd_rates(transactions: DataFrame) -> DataFrame:
    """Compute the USD `rate` for each observed `currency` and `day`. The window input has one row per such pair."""
    is_to_usd = F.col("currency") == _BASE_CURRENCY
    is_from_usd = F.col("originalcurrency") == _BASE_CURRENCY
    is_conversion = (
        (is_to_usd != is_from_usd)
        & (F.col("originalamount") > 0)
        & (F.col("amount_paid") > 0)
    )

    def select_by_direction(to_usd_column: str, other_column: str) -> Column:
        return F.when(is_to_usd, F.col(to_usd_column)).otherwise(F.col(other_column))

    usd_total = F.sum(
        F.when(is_conversion, select_by_direction("amount_paid", "originalamount"))
    )
    foreign_total = F.sum(
        F.when(is_conversion, select_by_direction("originalamount", "amount_paid"))
    )
    return (
        transactions.filter(all_not_null("day"))
        .groupBy(
            select_by_direction("originalcurrency", "currency").alias("currency"), "day"
        )
        .agg((usd_total / foreign_total).alias("rate"))
        .withColumn(
            "rate",
            F.last("rate", ignorenulls=True).over(
                Window.partitionBy("currency").orderBy("day")
            ),
        )
    )
