"""Task-level pairwise steps of the n-gram similarity join, run on blocks of bounded size.

Pruning follows BayesLSH-Lite of Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    iter_batch_slices,
    is_run_start,
    factorize,
    mix64,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from tallyhouse.llm.corpus import Columns
from tallyhouse.llm.words import compute_minhashes, hash_shingles

N_HASHES = 160
HASH_BYTES = 2

# Output schemas of `sketch`, `prune_candidates`, `verify_block` and `contract_links`, respectively.
SKETCH_SCHEMA = "n_shingles long, signature binary"
BLOCK_ASSIGNMENT_SCHEMA = "node long, block long"
LINK_SCHEMA = "node long, n_links long, root long"
STAR_EDGE_SCHEMA = "a long, b long"

_HASHES_PER_ROUND = 32
_PAIR_BATCH_SIZE = 2**17
_COLUMN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their sets of `shingle_words`-grams is at least `threshold`.

    `tolerance` bounds the probability that such a pair shares no MinHash band. It is also the pruning cutoff: a
    candidate is dropped if its posterior probability of reaching the threshold falls below it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest number of MinHash values per band that keeps the false negative rate within `tolerance`."""
        widths = range(1, N_HASHES + 1)
        return max(
            (
                n
                for n in widths
                if (1 - self.threshold**n) ** (N_HASHES // n) <= self.tolerance
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        """The number of LSH bands per signature."""
        return N_HASHES // self.band_width

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matching hashes, out of `n_compared`, for a pair to remain a candidate.

        With a uniform prior, the posterior after `m` matches is Beta(m + 1, n_compared - m + 1). Its mass above the
        threshold equals the binomial probability of at most `m` successes in ``n_compared + 1`` trials at that rate.
        """
        trials, p = n_compared + 1, self.threshold
        posterior = accumulate(
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(probability < self.tolerance for probability in posterior)


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Compute each text's shingle count and MinHash signature, keeping 16 bits per hash."""
    hashes, counts = hash_shingles(texts, similarity.shingle_words)
    signatures = mix64(
        compute_minhashes(hashes, counts, N_HASHES).astype(np.uint64)
    ).astype(np.uint16)
    return {
        "n_shingles": counts,
        "signature": pack_binary(
            signatures.ravel(), np.arange(len(texts) + 1) * N_HASHES
        ),
    }


def prune_candidates(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Prune candidate pairs and assign each `node` of a remaining pair to the `block` that will verify the pair.

    A tile pairs rows within one side or, if `is_crossed` is set, across its two sides. A pair that collides in
    several bands is evaluated only in the first.
    """
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    tile, side, is_crossed, band = (
        tiles[name].to_numpy() for name in ("tile", "side", "is_crossed", "band")
    )
    signatures = (
        unpack_binary(tiles["signature"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(tiles), N_HASHES)
    )
    width = similarity.band_width
    band_buckets = [
        _factorize_rows(signatures[:, i * width : (i + 1) * width])
        for i in range(band.max())
    ]
    pruning_rounds = [
        (
            np.ascontiguousarray(signatures[:, end - _HASHES_PER_ROUND : end]),
            similarity.least_matches(end),
        )
        for end in range(_HASHES_PER_ROUND, N_HASHES + 1, _HASHES_PER_ROUND)
    ]
    home_blocks, home_idx = np.unique(tiles["home"].to_numpy(), return_inverse=True)

    side_key = 2 * np.cumsum(is_run_start(tile)) + side
    first_candidate = np.where(
        is_crossed,
        np.searchsorted(side_key, side_key, "right"),
        np.arange(len(tiles)) + 1,
    )
    n_candidates = np.searchsorted(tile, tile, "right") - first_candidate
    assignments = [np.empty(0, np.int64)]
    for batch in iter_batch_slices(n_candidates, _PAIR_BATCH_SIZE):
        left = batch.start + parent_indices(n_candidates[batch])
        right = concat_ranges(first_candidate[batch], n_candidates[batch])
        for band_idx, buckets in enumerate(band_buckets):
            is_new = (buckets[left] != buckets[right]) | (band[left] <= band_idx)
            left, right = left[is_new], right[is_new]
        n_matches = np.zeros(len(left), np.int64)
        for hashes, min_matches in pruning_rounds:
            n_matches += np.count_nonzero(
                hashes.take(left, axis=0) == hashes.take(right, axis=0), axis=1
            )
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        block_idx = np.maximum(home_idx[left], home_idx[right])
        assignments.append(
            factorize(
                np.concatenate([left << 32 | block_idx, right << 32 | block_idx])
            )[1].to_numpy()
        )
    row_idx, block_idx = np.divmod(np.unique(np.concatenate(assignments)), 2**32)
    return pa.table(
        {"node": tiles["node"].take(row_idx), "block": home_blocks[block_idx]}
    )


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    return factorize(
        pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )[0]


def verify_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Check the exact Jaccard similarity of each text against the block's residents (texts whose home block it is).

    Returns each linked `node` with `n_links`, the number of documents linked to it in this block, and `root`, the
    smallest node in its block-local connected component. Residents are paired with each other only in `turn` 0.
    """
    block = block.sort_by([("is_resident", "descending")])
    n_residents = int(block["is_resident"].to_numpy().sum())
    n_shared, sizes = _count_shared_shingles(
        block["text"].combine_chunks(), n_residents, similarity.shingle_words
    )
    threshold = Fraction(similarity.threshold).limit_denominator(10_000)
    is_linked = (
        n_shared * (threshold.numerator + threshold.denominator)
        >= (sizes[:, None] + sizes[:n_residents]) * threshold.numerator
    )
    is_linked[:n_residents] &= np.tri(n_residents, k=-1, dtype=bool) & (
        block["turn"][0].as_py() == 0
    )

    left, right = np.nonzero(is_linked)
    n_copies = block["n_copies"].to_numpy()
    node = block["node"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(block)) + np.bincount(
        right, n_copies[left], len(block)
    )
    sorted_nodes, rank = np.unique(node, return_inverse=True)
    root = sorted_nodes[
        _find_component_roots(rank[left], rank[right], len(sorted_nodes))[rank]
    ]
    return pa.table(
        {"node": node, "n_links": n_links.astype(np.int64), "root": root}
    ).filter(n_links > 0)


def contract_links(links: pa.Table) -> pa.Table:
    """Contract (`node`, `root`) links into star edges from each node `a` to `b`, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.append(links["node"].to_numpy(), links["root"].to_numpy()),
        return_inverse=True,
    )
    roots = nodes[_find_component_roots(*np.split(endpoints, 2), len(nodes))]
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)


def _count_shared_shingles(
    texts: pa.Array, n_residents: int, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shingles each text shares with each of the first `n_residents` texts, and its distinct shingles.

    Common shingles are counted with a matrix product, and rare ones by enumerating the few pairs that share them.
    """
    hashes, counts = hash_shingles(texts, shingle_words)
    postings = np.sort(factorize(hashes)[0] << 32 | parent_indices(counts))
    shingle_ids, doc_ids = np.divmod(postings[is_run_start(postings)], 2**32)
    doc_freq = np.bincount(shingle_ids)
    resident_freq = np.bincount(
        shingle_ids[doc_ids < n_residents], minlength=len(doc_freq)
    )
    is_common = (doc_freq > 1) & (
        doc_freq * resident_freq * 256 > len(texts) * n_residents
    )
    n_shared = np.zeros((len(texts), n_residents), np.int64)

    column = (np.cumsum(is_common) - 1)[shingle_ids[is_common[shingle_ids]]]
    row = doc_ids[is_common[shingle_ids]]
    for start in range(0, is_common.sum(), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(column, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(texts), min(_COLUMN_BATCH_SIZE, column[-1] + 1 - start)), np.float32
        )
        incidence[row[batch], column[batch] - start] = 1
        n_shared += (incidence @ incidence[:n_residents].T).astype(np.int64)

    rare_idx = np.flatnonzero((~is_common & (doc_freq > 1))[shingle_ids])
    starts = lengths_to_offsets(doc_freq)[shingle_ids[rare_idx]]
    n_pairs = resident_freq[shingle_ids[rare_idx]]
    for batch in iter_batch_slices(n_pairs, _PAIR_BATCH_SIZE):
        flat_idx = (
            np.repeat(doc_ids[rare_idx[batch]], n_pairs[batch]) * n_residents
            + doc_ids[concat_ranges(starts[batch], n_pairs[batch])]
        )
        np.add.at(n_shared.ravel(), flat_idx, 1)
    return n_shared, np.bincount(doc_ids, minlength=len(texts))


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between `src` and `dst`."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
