"""Forecast daily revenue from its trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_payments
from tallyhouse.models.training import report_model_metrics
from tallyhouse.operators.columns import all_not_null
from tallyhouse.sources.warehouse import Layer, Source, Target, open_target

# Weights in the trend fit decay exponentially with age. With more payments there is less noise to average out and
# tracking changes in the trend matters more, so the half-life shrinks with the cube root of the payment count.
_HALF_LIFE_DAYS = 120
_HALF_LIFE_PAYMENT_COUNT = 10_000
_MIN_HALF_LIFE_DAYS = 7

# Payment count at which a product type's observed weekly seasonality is shrunk by half.
_SEASONALITY_SHRINKAGE_PAYMENTS = 500


def revenue_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    history_from: str = "2024-01-01",
    cutoff: str = "2025-06-01",
    days: int = 30,
) -> DataFrame:
    """Forecast each product type's revenue for `days` days starting at `cutoff`, using only earlier data.

    The forecast is a recency-weighted linear trend multiplied by a day-of-week factor. Its squared error is reported
    alongside that of a seasonal naive baseline, which repeats the last observed week. Payments are aggregated once to
    one row per product type and day, and all later steps operate on those rows.
    """
    cutoff_date = F.lit(cutoff).cast("date")
    day_range = (F.datediff(F.lit(history_from), cutoff_date), F.lit(days - 1))
    payments = (
        read_payments(spark, source)
        .withColumns(
            {
                "product_type": F.col("purchasetype"),
                "day": F.datediff("transactioncreatedat", cutoff_date),
            }
        )
        .filter(all_not_null("product_type") & F.col("day").between(*day_range))
    )
    forecast = forecast_series(_build_daily_series(payments, *day_range)).select(
        "product_type",
        F.date_add(cutoff_date, F.col("day")).alias("forecast_date"),
        F.col("revenue").alias("actual_revenue"),
        "forecast_revenue",
        "last_week_revenue",
    )

    warehouse = open_target(spark, target)
    report = warehouse.replace(Layer.REPORT, "revenue_forecast", forecast)
    squared_errors = [
        F.sum((F.col(f"{method}_revenue") - F.col("actual_revenue")) ** 2).alias(
            f"{method}_squared_error"
        )
        for method in ("forecast", "last_week")
    ]
    report_model_metrics(warehouse, "revenue_forecast", report.agg(*squared_errors))
    return report.drop("last_week_revenue")


def _build_daily_series(
    payments: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Build a zero-filled daily series of revenue and payment counts for each product type with payments before day 0."""
    totals = F.struct(
        F.sum("amount_paid").alias("revenue"), F.count("*").alias("payments")
    )
    return (
        payments.groupBy("product_type", "day")
        .agg(totals.alias("totals"))
        .groupBy("product_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "totals"))).alias(
                "by_day"
            ),
            F.min("day").alias("since"),
        )
        .filter(F.col("since") < 0)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("totals", F.try_element_at("by_day", "day"))
        .select("product_type", "day", "totals.*")
        .fillna(0)
    )


def forecast_series(series: DataFrame) -> DataFrame:
    """Return rows from day 0 onward with `forecast_revenue` and `last_week_revenue`, computed from negative days only.

    `series` has one row per `product_type` and `day`, with that day's `revenue` and number of `payments`.
    """
    day = F.col("day")
    revenue = F.col("revenue")
    weekday_factor = F.col("weekday_factor")
    type_window = Window.partitionBy("product_type")
    weekday_window = Window.partitionBy("product_type", F.pmod(day, F.lit(7)))

    def mask_future(value: Column) -> Column:
        return F.when(day < 0, value)

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value).over(type_window) / F.sum("weight").over(
            type_window
        )

    payment_count = F.sum(mask_future(F.col("payments"))).over(type_window)
    seasonality = (
        F.avg(mask_future(revenue)).over(weekday_window)
        / F.avg(mask_future(revenue)).over(type_window)
        - 1
    )
    half_life = _HALF_LIFE_DAYS * F.cbrt(_HALF_LIFE_PAYMENT_COUNT / payment_count)
    weighted_series = series.withColumns(
        {
            "weekday_factor": 1
            + F.coalesce(seasonality, F.lit(0))
            * payment_count
            / (payment_count + _SEASONALITY_SHRINKAGE_PAYMENTS),
            "weight": mask_future(
                F.pow(2.0, day / F.greatest(half_life, F.lit(_MIN_HALF_LIFE_DAYS)))
            ),
        }
    )

    level = revenue / weekday_factor
    slope = F.try_divide(
        weighted_mean(day * level) - weighted_mean(day) * weighted_mean(level),
        weighted_mean(day**2) - weighted_mean(day) ** 2,
    )
    trend = weighted_mean(level) + F.coalesce(slope, F.lit(0)) * (
        day - weighted_mean(day)
    )
    return weighted_series.withColumns(
        {
            "forecast_revenue": F.greatest(trend * weekday_factor, F.lit(0.0)),
            "last_week_revenue": F.max_by(revenue, mask_future(day)).over(
                weekday_window
            ),
        }
    ).filter(day >= 0)
