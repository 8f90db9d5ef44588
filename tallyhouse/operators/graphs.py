"""Graph algorithms built on iterative joins and aggregations. Adjacency lists are never collected into a single row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import all_not_null, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import ScratchSpace, coalesce_by_input_size, materialize

# Number of PageRank iterations to run in one query before materializing the result to truncate lineage.
_STEPS_PER_TABLE = 5


def connected_components(
    undirected_edges: DataFrame, output_scratch: ScratchSpace | None = None
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it, given edges between `a` and `b`.

    The smallest node of each component is omitted. This is the alternating large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and a long chain takes a
    logarithmic number of iterations. The result is materialized in `output_scratch` if given, or in its own directory.
    """
    with ScratchSpace(undirected_edges.sparkSession, "components") as scratch:
        directed_edges = undirected_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        edges = scratch.keep(
            coalesce_by_input_size(
                directed_edges.filter(F.col("high") != F.col("low")).distinct()
            )
        )
        while not _is_star_forest(edges):
            edges = scratch.keep(
                coalesce_by_input_size(_small_star(_large_star(edges)))
            )
        components = edges.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        )
        return (
            output_scratch.keep(components)
            if output_scratch
            else materialize(components, "components")
        )


def _edge_struct(high_col: str, low_col: str) -> Column:
    return F.struct(F.col(high_col).alias("high"), F.col(low_col).alias("low"))


def _add_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `smallest`, the minimum of the node in `endpoint_col` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("smallest")
    )
    return skew_aware_join(edges, min_neighbours, [endpoint_col]).withColumn(
        "smallest", F.coalesce("smallest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _add_min_neighbour(edges, "low").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    rewired_edges = F.inline(
        F.array(_edge_struct("high", "smallest"), _edge_struct("low", "smallest"))
    )
    return (
        _add_min_neighbour(edges, "high")
        .select(rewired_edges)
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    hub_edges: int = 100_000,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` after exactly `iterations` steps from uniform scores.

    `edges` has `source`, `target` and `weight`. Dangling nodes distribute their score uniformly across all nodes.
    If any node's out-degree exceeds `hub_edges`, each step uses a skew-aware join at the cost of a second shuffle.

    A direct implementation would need an action at every step to sum the dangling nodes' scores. However, a step only
    propagates scores along edges and adds a constant to every node, so the result is a weighted sum of a unit mass per
    node propagated 0, 1, 2, ... times. Propagation steps chain lazily, and the weights are derived from their totals.
    """
    with ScratchSpace(nodes.sparkSession, "page-rank") as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
        transitions = scratch.keep(
            skew_aware_join(edges, out_weights, ["source"], "inner").select(
                F.col("source").alias("node"),
                "target",
                (damping * F.col("weight") / F.col("outgoing")).alias("share"),
            )
        )
        has_hubs = (
            not transitions.groupBy("node")
            .count()
            .filter(F.col("count") > hub_edges)
            .isEmpty()
        )
        checkpoints = [
            scratch.keep(
                nodes.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("step"))
            )
        ]
        for steps in batched(range(1, iterations + 1), _STEPS_PER_TABLE):
            node_mass = checkpoints[-1].filter(F.col("step") == steps[0] - 1)
            checkpoints.append(
                scratch.keep(
                    union_by_name(
                        _propagate_mass(node_mass, transitions, steps, has_hubs)
                    )
                )
            )

        mass_by_step = union_by_name(checkpoints)
        mass_totals = dict(mass_by_step.groupBy("step").agg(F.sum("mass")).collect())
        weights = _compute_teleport_weights(
            [mass_totals.get(step, 0.0) for step in range(iterations + 1)]
        )
        score = F.sum(F.col("mass") * F.get(F.lit(weights), F.col("step")))
        return materialize(
            mass_by_step.groupBy("node").agg(score.alias("score")), "page-rank"
        )


def _propagate_mass(
    node_mass: DataFrame, transitions: DataFrame, steps: Iterable[int], has_hubs: bool
) -> Iterator[DataFrame]:
    """Yield the `mass` at each `node` after each propagation `step`."""
    # Spark infers this filter for every step but the last. Adding it explicitly makes the plans match for exchange reuse.
    transitions = transitions.filter(all_not_null("target"))
    incoming_mass = F.sum(F.col("mass") * F.col("share")).alias("mass")
    for step in steps:
        contributions = (
            skew_aware_join(transitions, node_mass, ["node"], "inner")
            if has_hubs
            else transitions.join(node_mass, "node")
        )
        node_mass = contributions.groupBy(F.col("target").alias("node")).agg(
            incoming_mass
        )
        yield node_mass.withColumn("step", F.lit(step))


def _compute_teleport_weights(mass_totals: list[float]) -> list[float]:
    """Compute the per-node teleport mass that makes the scores sum to 1 at each step, with the latest step first."""
    node_count, *propagated_totals = mass_totals
    weights: list[float] = []
    for _ in mass_totals:
        propagated_mass = sum(
            weight * total
            for weight, total in zip(weights, propagated_totals, strict=False)
        )
        weights.insert(0, (1 - propagated_mass) / max(node_count, 1))
    return weights
