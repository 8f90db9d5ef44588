"""Tests that the n-gram join finds the same links and clusters as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.bayes_pruning import (
    SimilarityConfig,
    contract_links,
    prune_candidates,
    sketch,
)
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    compute_similarity_classes,
)
from tests import brute_force
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text
from tests.support import assert_same_rows


def word_shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts_by_id):
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts_by_id.items()}
    link_counts = dict.fromkeys(texts_by_id, 0)
    clusters = {doc_id: {doc_id} for doc_id in texts_by_id}
    for left, right in combinations(texts_by_id, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            min(members),
            link_counts[doc_id],
            len(members),
            doc_id == min(members),
        )
        for doc_id, members in clusters.items()
    ]


def test_matches_brute_force_when_large_cluster_spans_tiles_and_blocks(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    pair_at_threshold = [passage[: 7 * 14 - 1], passage[: 7 * 12 - 1]]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)),
        *(generate_text(rng, rng.randint(1, 900)) for _ in range(40)),
        *[generate_text(rng, 3)] * 50,
        *edit_chain,
        *pair_at_threshold,
    ]
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    clusters_df = compute_similarity_classes(
        make_documents_df(spark, texts_by_id.items()), block_size=16
    )
    assert_same_rows(clusters_df.drop("digest"), brute_force_clusters(texts_by_id))


def test_keeps_one_document_per_cluster_and_preserves_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 200_000)
    retained_rows = [
        (1, "a b c"),
        (3, None),
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, long_text),
        (None, "no id"),
        (1, "same id"),
    ]
    duplicate_rows = [
        (1, "a b c"),
        (2, "A, b. C!"),
        (None, "a b c"),
        (8, f"{long_text} more"),
    ]
    docs_df = make_documents_df(
        spark, duplicate_rows + retained_rows, "key", "row", "digest", "keep"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["mine"] * 4) for row in retained_rows]
    )


@pytest.mark.parametrize("compared", [32, 160])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    config = SimilarityConfig()
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior(matches):
        likelihood = grid**matches * (1 - grid) ** (compared - matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    min_matches = config.least_matches(compared)
    assert posterior(min_matches - 1) < config.tolerance <= posterior(min_matches)


def test_prunes_candidate_with_only_partial_overlap():
    rng = random.Random(4)
    passage = generate_text(rng, 100)
    suffix = generate_text(rng, 100)
    texts = pa.array(
        [
            f"{passage} {suffix}",
            f"{passage} {suffix} more",
            f"{passage} {generate_text(rng, 100)}",
        ]
    )
    tile = {
        "tile": [0] * 3,
        "band": [0] * 3,
        "side": [False] * 3,
        "is_crossed": [False] * 3,
    }
    members = pa.table(
        {
            **tile,
            **sketch(texts, SimilarityConfig()),
            "node": [1, 2, 3],
            "home": [10, 20, 30],
        }
    )
    assert prune_candidates(members, SimilarityConfig()).to_pydict() == {
        "node": [1, 2],
        "block": [20, 20],
    }


def test_contraction_links_each_node_directly_to_component_minimum():
    rng = random.Random(7)
    links = [
        (rng.randrange(300) << 33, rng.randrange(300) << 33) for _ in range(200)
    ] + [(5, 5)]
    contracted_links = contract_links(
        pa.table(list(zip(*links, strict=True)), ["node", "root"])
    )
    expected = {
        node: root
        for node, root in brute_force.components(links).items()
        if node != root
    }
    assert [(link["a"], link["b"]) for link in contracted_links.to_pylist()] == sorted(
        expected.items()
    )
