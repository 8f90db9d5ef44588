"""Brute-force reference implementations for verifying the distributed algorithms on small inputs."""

from collections import Counter


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(source, {source}) | component_by_node.get(
            target, {target}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def page_rank(nodes, weights, iterations, damping=0.85):
    """Compute PageRank scores after a fixed number of iterations, given edge weights keyed by (source, target)."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def merge_intervals(intervals, gap):
    """Merge (key, start, end, *amounts) rows that share a key and are at most `gap` apart, summing their amounts."""
    merged = []
    for key, start, end, *amounts in sorted(intervals):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= gap:
            _, start, prev_end, *totals = merged.pop()
            end = max(end, prev_end)
            amounts = map(sum, zip(totals, amounts, strict=True))
        merged.append((key, start, end, *amounts))
    return merged
