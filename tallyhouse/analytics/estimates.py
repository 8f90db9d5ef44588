"""Approximate metrics using bounded-size sketches, where exact results would shuffle every ID or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_payments
from tallyhouse.functions.commerce import month_start
from tallyhouse.operators.columns import all_not_null
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.warehouse import Layer, Source, Target, open_target

# Report table with one learner sketch per month and product type.
LEARNER_SKETCHES = "monthly_learner_sketches"

# 2**14 registers: about 8 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_KEY_COLUMNS = ["entityobjectid", "communityobjectid", "learnerobjectid"]


def monthly_learner_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of learner IDs and count transactions per month and product type."""
    # Hash the IDs so that empty strings, which the sketch would otherwise skip, are counted too.
    learner_sketch = F.hll_sketch_agg(F.xxhash64("learnerobjectid"), _SKETCH_BITS)
    return (
        transactions.filter(all_not_null("learnerobjectid", "transactioncreatedat"))
        .groupBy(
            F.col("purchasetype").alias("product_type"),
            month_start("transactioncreatedat").alias("month_start"),
        )
        .agg(F.count("*").alias("transactions"), learner_sketch.alias("learners"))
    )


def learners_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time estimates of distinct learners."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("ALL"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("product_type", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("learners")).alias(
                "learners_estimate"
            ),
        )
    )


def approx_active_learners(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write monthly learner sketches, then use only those to estimate distinct learners by product type and period."""
    sketches = monthly_learner_sketches(read_staged(spark, source, TRANSACTIONS))
    return learners_by_period(
        open_target(spark, target).replace(Layer.REPORT, LEARNER_SKETCHES, sketches)
    )


def approx_payment_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 payment amounts by product type and currency, without interpolation."""
    estimates = F.percentile_approx(
        "amount_paid", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        read_payments(spark, source)
        .groupBy(F.col("purchasetype").alias("product_type"), "currency")
        .agg(
            F.count("*").alias("payments"),
            F.max("amount_paid").alias("max_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Find product, community and learner IDs that make up at least `min_percent` of their column's non-null values.

    A frequent-items sketch with a fixed number of counters finds all such heavy hitters, plus some false positives. A
    second pass counts only those candidates, so the returned counts are exact.
    """
    keys = read_staged(spark, source, TRANSACTIONS).select(*_KEY_COLUMNS)
    # Halve the support to double the number of counters, since null occupies one of them.
    frequent_items = keys.stat.freqItems(
        _KEY_COLUMNS, support=min_percent / 200
    ).first()
    key_structs = [
        F.struct(
            F.when(all_not_null(name), name).alias("key_name"),
            F.when(F.col(name).isin(set(candidates) - {None}), F.col(name)).alias(
                "key_value"
            ),
        )
        for name, candidates in zip(_KEY_COLUMNS, frequent_items, strict=True)
    ]
    return (
        keys.select(F.inline(F.array(*key_structs)))
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.sum("rows_estimate").over(Window.partitionBy("key_name"))
        )
        .filter(
            all_not_null("key_value")
            & (100 * F.col("rows_estimate") >= min_percent * F.col("total_rows"))
        )
        .select("key_name", "key_value", "total_rows", "rows_estimate")
    )
