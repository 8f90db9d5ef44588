"""Graph analytics on products and communities linked by shared learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import is_success
from tallyhouse.operators.baskets import count_cooccurring_pairs
from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.timelines import with_previous_row
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Source


def _read_successful_transactions(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    return (
        read_staged(spark, source, TRANSACTIONS)
        .filter(is_success() & all_not_null(*columns))
        .select(*columns)
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Find bundle candidates: product pairs within a community that were co-purchased by at least two learners.

    A lift above 1 means the products co-occur more often than expected if purchases were independent.
    """
    purchases = _read_successful_transactions(
        spark, source, "communityobjectid", "learnerobjectid", "entityobjectid"
    )
    with ScratchSpace(spark, "baskets") as scratch:
        baskets = scratch.keep(purchases.distinct().toDF("group", "basket", "item"))
        basket_counts = baskets.groupBy("group").agg(
            F.count_distinct("basket").alias("audience")
        )
        pairs = skew_aware_join(
            count_cooccurring_pairs(baskets, scratch), basket_counts, ["group"], "inner"
        ).select(
            F.col("group").alias("communityobjectid"),
            F.col("item_a").alias("product_a"),
            F.col("item_b").alias("product_b"),
            F.col("both").alias("learners_both"),
            F.col("holders_a").alias("learners_a"),
            F.col("holders_b").alias("learners_b"),
            F.expr("double(`both`) * audience / (double(holders_a) * holders_b)").alias(
                "lift"
            ),
        )
        return materialize(pairs, "product-pairs")


def community_audience_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of communities linked by shared learners, with the size of each component.

    Each of a learner's communities is linked to that learner's hub, the community with the lowest ID. This yields the
    same components as linking every pair, with only one edge per membership. Each learner is counted once, at their
    hub.
    """
    memberships = _read_successful_transactions(
        spark, source, "learnerobjectid", "communityobjectid"
    ).distinct()
    hubs = memberships.groupBy("learnerobjectid").agg(
        F.min("communityobjectid").alias("home")
    )
    memberships_with_hub = skew_aware_join(
        memberships, hubs, ["learnerobjectid"], "inner"
    )
    hub_learner_count = F.when(
        F.col("communityobjectid") == F.col("home"), F.col("count")
    ).otherwise(0)
    with ScratchSpace(spark, "community-links") as scratch:
        edges = scratch.keep(
            memberships_with_hub.groupBy("communityobjectid", "home").count()
        )
        components = connected_components(
            edges.select("communityobjectid", "home").toDF("a", "b"), scratch
        )
        communities = (
            edges.groupBy("communityobjectid")
            .agg(F.sum(hub_learner_count).alias("residents"))
            .join(
                components.withColumnRenamed("node", "communityobjectid"),
                "communityobjectid",
                "left",
            )
            .withColumn("component_id", F.coalesce("component", "communityobjectid"))
        )
        component_sizes = communities.groupBy("component_id").agg(
            F.count("*").alias("communities"), F.sum("residents").alias("learners")
        )
        communities_with_sizes = skew_aware_join(
            communities, component_sizes, ["component_id"], "inner"
        )
        return materialize(
            communities_with_sizes.select(
                "communityobjectid", *component_sizes.columns
            ),
            "audiences",
        )


def product_journey_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank on the graph of learners' product-to-product transitions. Scores sum to 1."""
    first_purchases = (
        _read_successful_transactions(
            spark, source, "learnerobjectid", "entityobjectid", "transactioncreatedat"
        )
        .groupBy("learnerobjectid", F.col("entityobjectid").alias("target"))
        .agg(F.min("transactioncreatedat").alias("taken_at"))
    )
    with ScratchSpace(spark, "journeys") as scratch:
        transitions = scratch.keep(
            with_previous_row(
                first_purchases, ["learnerobjectid"], ["taken_at", "target"], scratch
            )
            .groupBy(F.col("previous.target").alias("source"), "target")
            .agg(F.count("*").alias("weight"))
        )
        products = transitions.select(F.col("target").alias("node")).distinct()
        ranks = page_rank(
            products, transitions.filter(all_not_null("source")), iterations, damping
        )
        return ranks.withColumnRenamed("node", "product_id")
