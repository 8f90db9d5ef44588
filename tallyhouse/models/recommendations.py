"""Recommend content folders based on their popularity among similar learners.

An interaction is a learner having access to a folder, and learners are similar if they have folders from the same
community. Folders are ranked by learner count within each community and across the platform. For a given learner, a
folder's score is its share of all interactions in a ranking, multiplied by the number of folders the learner has in
that ranking. The higher of its community and platform scores is used.

The order within a ranking is the same for all learners, so the top k folders for a learner who already has n of them
are among the first n + k. Limiting candidates to those gives an exact result at a cost linear in the interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import timestamp_literal
from tallyhouse.models.training import report_model_metrics
from tallyhouse.operators.columns import all_not_null, cast_columns, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import (
    explode_range,
    with_global_row_number,
    top_n_per_group,
)
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import GRANTS
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import Layer, Source, Target, open_target

# Name of the recommendations report table.
RECOMMENDATIONS = "folder_recommendations"

_LEARNER_KEY = ["learnerobjectid"]
_INTERACTION_KEY = ["learnerobjectid", "folder_id"]


def folder_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: str = "2025-04-01",
    count: int = 5,
) -> DataFrame:
    """Recommend `count` folders to each learner with a grant before `cutoff`, excluding folders they already had.

    The number of learners who later received a recommended folder is reported alongside that of a popularity baseline.
    """
    warehouse = open_target(spark, target)
    with ScratchSpace(spark, "recommendations") as scratch:
        interactions = scratch.keep(
            _build_interactions(read_staged(spark, source, GRANTS), cutoff)
        )
        candidates = scratch.keep(
            _generate_candidates(interactions.filter("is_earlier"), count, scratch)
        )
        popularity_order = [F.desc("holders"), F.asc("folder_id")]
        recommendations = top_n_per_group(
            candidates, _LEARNER_KEY, [F.desc("score"), *popularity_order], count
        )
        report = warehouse.replace(
            Layer.REPORT,
            RECOMMENDATIONS,
            recommendations.select(*_LEARNER_KEY, "place", "folder_id", "score"),
        )

        baseline = top_n_per_group(candidates, _LEARNER_KEY, popularity_order, count)
        report_model_metrics(
            warehouse,
            RECOMMENDATIONS,
            _count_hits(interactions.filter("NOT is_earlier"), report, baseline),
        )
    return report


def _build_interactions(grants: DataFrame, cutoff: str) -> DataFrame:
    """Aggregate grants to one row per learner and folder, with a pre-cutoff flag and the granting community."""
    is_before_cutoff = F.col("createdat") < timestamp_literal(cutoff)
    return (
        cast_columns(grants, GRANTS.kinds_of("createdat"))
        .filter(all_not_null("learnerobjectid", "folderobjectid", "createdat"))
        .groupBy("learnerobjectid", F.col("folderobjectid").alias("folder_id"))
        .agg(
            F.bool_or(is_before_cutoff).alias("is_earlier"),
            F.min(F.when(is_before_cutoff, F.col("communityobjectid"))).alias(
                "community"
            ),
        )
    )


def _rank_folders_by_popularity(
    interactions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Order folders by learner count (`holders`) within each ranking (`chart`) and assign a global `position`.

    If grants disagree on a folder's community, the most frequent one is used.
    """
    community_count = F.when(all_not_null("community"), F.struct("count", "community"))
    ranking_keys = F.array(
        F.lit("platform"), F.concat(F.lit("community "), "home.community")
    )
    folder_counts = (
        interactions.groupBy("folder_id", "community")
        .count()
        .groupBy("folder_id")
        .agg(F.sum("count").alias("holders"), F.max(community_count).alias("home"))
        .select(
            F.explode(F.array_compact(ranking_keys)).alias("chart"),
            "folder_id",
            "holders",
        )
    )
    return with_global_row_number(
        folder_counts,
        [F.asc("chart"), F.desc("holders"), F.asc("folder_id")],
        "position",
        scratch,
    )


def _generate_candidates(
    interactions: DataFrame, count: int, scratch: ScratchSpace
) -> DataFrame:
    """Score folders a learner doesn't have, covering at least the top `count` of each ranking where they have one."""
    rankings = _rank_folders_by_popularity(interactions, scratch)
    ranking_stats = rankings.groupBy("chart").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("holders").alias("all_holdings"),
    )
    affinities = (
        skew_aware_join(interactions, rankings, ["folder_id"], "inner")
        .groupBy(*_LEARNER_KEY, "chart")
        .count()
    )
    interaction_count = F.col("count")
    first_position = F.col("top")
    last_position = F.least("bottom", first_position + interaction_count + count - 1)
    candidate_positions = explode_range(
        skew_aware_join(affinities, ranking_stats, ["chart"], "inner"),
        first_position,
        last_position,
        "position",
    )
    score = interaction_count * (F.col("holders") / F.col("all_holdings"))
    return (
        skew_aware_join(
            candidate_positions, rankings.drop("chart"), ["position"], "inner"
        )
        .groupBy(*_INTERACTION_KEY)
        .agg(F.max(score).alias("score"), F.max("holders").alias("holders"))
        .join(interactions, _INTERACTION_KEY, "left_anti")
    )


def _count_hits(
    holdout_interactions: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> DataFrame:
    predictions_by_metric = {"hits": recommendations, "most_held_hits": baseline}
    predictions = union_by_name(
        df.select(*_INTERACTION_KEY, F.lit(name).alias("list"))
        for name, df in predictions_by_metric.items()
    )
    return predictions.join(holdout_interactions, _INTERACTION_KEY, "left_semi").agg(
        *(
            F.count_distinct(
                F.when(F.col("list") == name, F.col("learnerobjectid"))
            ).alias(name)
            for name in predictions_by_metric
        )
    )
