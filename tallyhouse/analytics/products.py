"""Product analytics: price settings, payment method usage and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_payments, read_products
from tallyhouse.functions.commerce import is_success, sum_or_zero
from tallyhouse.functions.json_lists import parse_entries
from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import max_row_per_key, top_n_per_group
from tallyhouse.plans.reports import PRODUCT_KEY
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import (
    COUNTRY_PRICE,
    EVENTS,
    PAYMENT_METHOD,
    PRODUCT_TABLES,
    TRANSACTIONS,
)
from tallyhouse.sources.warehouse import Source, read_raw

_PRODUCT_COLUMN_RENAMES = {
    "purchasetype": "product_type",
    "entityobjectid": "product_id",
}


def _read_country_price_lists(spark: SparkSession, source: Source) -> DataFrame:
    return union_by_name(
        read_raw(spark, source, PRODUCT_TABLES[product_type]).select(
            F.lit(product_type).alias("product_type"),
            F.col("_id").alias("product_id"),
            parse_entries(F.col("countrywiseprice"), COUNTRY_PRICE).alias("prices"),
        )
        for product_type in ("EVENT", "FOLDER")
    )


def country_price_json_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the country prices of each event and folder row to a compact JSON array of the known fields.

    A single object is wrapped in an array. Missing or malformed JSON yields null.
    """
    return _read_country_price_lists(spark, source).select(
        "product_type",
        "product_id",
        F.array_size("prices").alias("entry_count"),
        F.to_json("prices", {"ignoreNullFields": "true"}).alias("prices_json"),
    )


def product_country_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Explode event and folder country prices to one row per entry, keeping country, currency and flag aligned."""
    entries = _read_country_price_lists(spark, source).select(
        "*", F.posexplode_outer("prices").alias("index", "price")
    )
    return entries.filter(all_not_null("index")).select(
        "product_type",
        "product_id",
        (F.col("index") + 1).alias("entry_number"),
        "price.country",
        "price.currency",
        F.col("price.localiseBasePrice").alias("localise_base_price"),
    )


def transaction_details_all_products(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each transaction with its challenge, folder or event details and a match state, without join fan-out.

    Products are deduplicated by keeping the exported version that sorts highest by title, price type and minimum amount.
    """
    detail_columns = ["title", "pricetype", "minamount"]
    products = max_row_per_key(
        read_products(spark, source), PRODUCT_KEY, detail_columns
    ).withColumn("found", F.lit(True))
    match_state = (
        F.when(F.col("found"), "MATCHED")
        .when(F.col("purchasetype").isin(*PRODUCT_TABLES), "MISSING_PRODUCT")
        .otherwise("NO_CATALOGUE")
    )
    return skew_aware_join(
        read_staged(spark, source, TRANSACTIONS), products, PRODUCT_KEY
    ).select(
        F.col("_id").alias("transaction_id"),
        "learnerobjectid",
        *PRODUCT_KEY,
        "amount_paid",
        *(F.col(name).alias(f"entity_{name}") for name in detail_columns),
        match_state.alias("match_state"),
    )


def event_payment_method_usage(spark: SparkSession, source: Source) -> DataFrame:
    """For each payment method, count the events offering it and aggregate its event payments, offered or not."""
    methods = F.explode(
        parse_entries(F.col("paymentmethods"), PAYMENT_METHOD).getField("value")
    )
    offered_methods = (
        read_raw(spark, source, EVENTS)
        .select(
            F.col("_id").alias("entityobjectid"),
            methods.alias("paymentmethod"),
            F.lit(True).alias("is_offer"),
        )
        .filter(all_not_null("entityobjectid"))
    )
    payments = (
        read_payments(spark, source)
        .filter(F.col("purchasetype") == "EVENT")
        .select(
            "entityobjectid",
            "paymentmethod",
            F.lit(False).alias("is_offer"),
            "amount_paid",
        )
    )
    usage_by_event = (
        union_by_name([offered_methods, payments])
        .filter(all_not_null("paymentmethod"))
        .groupBy("entityobjectid", "paymentmethod")
        .agg(
            F.bool_or("is_offer").alias("offered"),
            F.count("amount_paid").alias("uses"),
            F.sum("amount_paid").alias("amount_paid"),
        )
    )
    return usage_by_event.groupBy(F.col("paymentmethod").alias("payment_method")).agg(
        F.count_if("offered").alias("events_offering"),
        F.sum("uses").alias("payments"),
        sum_or_zero("amount_paid").alias("revenue"),
        sum_or_zero(F.when(~F.col("offered"), F.col("uses"))).alias(
            "payments_not_offered"
        ),
    )


def flexible_price_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """For each flexible-price product, count the purchases that were free, below, at or above the suggested price."""
    flexible_products = (
        read_products(spark, source)
        .filter((F.col("pricetype") == "FLEXIBLE") & (F.col("suggestedamount") > 0))
        .groupBy(*PRODUCT_KEY)
        .agg(F.max("suggestedamount").alias("suggested_amount"))
    )
    paid = F.col("amount_paid")
    suggested = F.col("suggested_amount")
    purchases = read_staged(spark, source, TRANSACTIONS).filter(
        is_success() & (paid >= 0)
    )
    return (
        skew_aware_join(purchases, flexible_products, PRODUCT_KEY, "inner")
        .groupBy(*PRODUCT_KEY, suggested)
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(paid == 0).alias("paid_nothing"),
            F.count_if((paid > 0) & (paid < suggested)).alias("paid_below"),
            F.count_if(paid == suggested).alias("paid_suggested"),
            F.count_if(paid > suggested).alias("paid_above"),
            (F.avg(paid) / suggested).alias("mean_paid_ratio"),
        )
        .withColumnsRenamed(_PRODUCT_COLUMN_RENAMES)
    )


def top_products_by_community(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each community's top `count` products by revenue, with their share of its total revenue.

    The community total is ranked as an extra row ahead of its products, which avoids joining it back.
    """
    community_key = "communityobjectid"
    product_revenue = (
        read_payments(spark, source)
        .filter(all_not_null(community_key, *PRODUCT_KEY))
        .groupBy(community_key, *PRODUCT_KEY)
        .agg(
            F.count("*").alias("payments"),
            F.round(F.sum("amount_paid"), 2).alias("revenue"),
        )
    )
    with_totals = product_revenue.groupingSets(
        [[community_key, *PRODUCT_KEY], [community_key]], community_key, *PRODUCT_KEY
    ).agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    sort_order = [F.desc("revenue"), *map(F.asc_nulls_first, PRODUCT_KEY)]
    return (
        top_n_per_group(with_totals, [community_key], sort_order, count + 1)
        .withColumn(
            "revenue_share",
            F.try_divide(
                "revenue", F.max("revenue").over(Window.partitionBy(community_key))
            ),
        )
        .withColumn("place", F.col("place") - 1)
        .filter(F.col("place") > 0)
        .select(
            community_key, "place", *PRODUCT_KEY, "payments", "revenue", "revenue_share"
        )
        .withColumnsRenamed(_PRODUCT_COLUMN_RENAMES)
    )
