"""Access analytics: event attendance, folder access and purchase-to-access reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import read_payments, read_product_access
from tallyhouse.functions.commerce import is_success
from tallyhouse.operators.columns import all_not_null, cast_columns, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import (
    ACCESS_TABLES,
    EVENTS,
    FOLDERS,
    GRANTS,
    REGISTRATIONS,
    TRANSACTIONS,
)
from tallyhouse.sources.warehouse import Source


def event_attendance_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate registrations, cancellations, check-ins, tickets and revenue per event.

    Check-ins, tickets and revenue exclude cancelled registrations.
    """
    events = (
        read_staged(spark, source, EVENTS)
        .filter(all_not_null("_id"))
        .groupBy(F.col("_id").alias("event_id"))
        .agg(F.min("start_time").alias("start_time"))
    )
    registrations = (
        read_staged(spark, source, REGISTRATIONS)
        .filter(all_not_null("_id"))
        .groupBy(F.col("eventobjectid").alias("event_id"), "_id")
        .agg(
            (F.count_if(F.col("status") == "CANCELLED") == 0).alias("stands"),
            F.bool_or(F.col("status") == "CHECKED_IN").alias("came"),
            F.max("quantity").alias("quantity"),
            F.max("amount").alias("amount"),
        )
    )
    is_active = F.col("stands")
    attendance = registrations.groupBy("event_id").agg(
        F.count("*").alias("registrations"),
        F.count_if(~is_active).alias("cancelled"),
        F.count_if(is_active & F.col("came")).alias("checked_in"),
        F.sum(F.when(is_active, F.col("quantity"))).alias("tickets"),
        F.sum(F.when(is_active, F.col("amount"))).alias("amount_total"),
    )
    return events.join(attendance, "event_id", "left").fillna(0)


def event_host_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count events, check-ins, unique attendees and returning attendees per host community.

    An event with multiple hosts is counted once for each host.
    """
    host_id = F.explode_outer(F.from_json("communities", "array<string>"))
    event_hosts = (
        read_staged(spark, source, EVENTS)
        .select(F.col("_id").alias("eventobjectid"), host_id.alias("communityobjectid"))
        .filter(all_not_null("eventobjectid", "communityobjectid"))
        .distinct()
    )
    check_ins = (
        read_staged(spark, source, REGISTRATIONS)
        .filter((F.col("status") == "CHECKED_IN") & all_not_null("learnerobjectid"))
        .select("eventobjectid", "learnerobjectid")
        .distinct()
    )
    attendance = (
        skew_aware_join(check_ins, event_hosts, ["eventobjectid"], "inner")
        .groupBy("communityobjectid", "learnerobjectid")
        .agg(F.count("*").alias("visits"))
        .groupBy("communityobjectid")
        .agg(
            F.sum("visits").alias("visits"),
            F.count("*").alias("visitors"),
            F.count_if(F.col("visits") > 1).alias("returning_visitors"),
        )
    )
    event_counts = event_hosts.groupBy("communityobjectid").agg(
        F.count("*").alias("events")
    )
    return event_counts.join(attendance, "communityobjectid", "left").fillna(0)


def folder_access_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the learners granted access to each folder: in total, with an active latest grant, and with a payment."""
    grants = cast_columns(
        read_staged(spark, source, GRANTS), GRANTS.typed_columns
    ).select(
        F.col("folderobjectid").alias("folder_id"),
        "learnerobjectid",
        F.struct("updatedat", "status").alias("grant"),
        "createdat",
    )
    payments = (
        read_payments(spark, source)
        .filter(F.col("purchasetype") == "FOLDER")
        .select(
            F.col("entityobjectid").alias("folder_id"),
            "learnerobjectid",
            F.lit(True).alias("paid"),
        )
    )
    grantees = (
        union_by_name([grants, payments])
        .filter(all_not_null("folder_id", "learnerobjectid"))
        .groupBy("folder_id", "learnerobjectid")
        .agg(
            F.max("grant").alias("latest"),
            F.bool_or("paid").alias("paid"),
            F.min("createdat").alias("granted"),
        )
        .filter(all_not_null("latest"))
    )
    access_stats = grantees.groupBy("folder_id").agg(
        F.count("*").alias("holders"),
        F.count_if(F.col("latest.status") == "ACTIVE").alias("active_holders"),
        F.count_if("paid").alias("paying_holders"),
        F.min("granted").alias("first_granted"),
    )
    folders = (
        read_staged(spark, source, FOLDERS)
        .filter(all_not_null("_id"))
        .select(F.col("_id").alias("folder_id"))
        .distinct()
    )
    return folders.join(access_stats, "folder_id", "left").fillna(0)


def purchase_access_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find learner-product pairs that have a purchase but no access record, or an access record but no purchase.

    Free checkouts count as purchases; refunds don't.
    """
    access_key = ["product_type", "product_id", "learnerobjectid"]
    purchases = (
        read_staged(spark, source, TRANSACTIONS)
        .filter(
            is_success()
            & F.col("purchasetype").isin(*ACCESS_TABLES)
            & (F.coalesce("amount_paid", F.lit(0)) >= 0)
        )
        .select("purchasetype", "entityobjectid", "learnerobjectid", F.lit(True))
        .toDF(*access_key, "is_purchase")
    )
    purchase_count = F.count("is_purchase")
    issue = F.when(purchase_count == F.count("*"), "PURCHASE_WITHOUT_ACCESS").when(
        purchase_count == 0, "ACCESS_WITHOUT_PURCHASE"
    )
    return (
        union_by_name([purchases, read_product_access(spark, source)])
        .filter(all_not_null(*access_key))
        .groupBy(*access_key)
        .agg(issue.alias("issue"), F.count("*").alias("row_count"))
        .filter(all_not_null("issue"))
    )
