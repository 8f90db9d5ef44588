"""Executor-side candidate generation for the line similarity join.

When the words of every line are sorted by ascending frequency, any two lines that meet the similarity threshold share
a word in their short prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A
*posting* is one prefix word of one line. It carries the fields the other filters need, so no text is shuffled with it:

- `size`: the number of distinct words in the line, for the length filter.
- `position`: the number of rarer words, which the other line lacks if this is their first shared word.
- `low` and `high`: a 128-bit parity bitmap of the more frequent words. Each differing bit implies one more word that
  appears in only one of the two lines (Sandes et al., "Bitmap Filter", 2020).

None of the filters produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    is_run_start,
    mix64,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_start_indices,
    segment_sums,
    unpack_binary,
)
from tallyhouse.llm.rarity import max_count_for_level
from tallyhouse.llm.words import extract_normalized_words

# Search result kinds. OPEN and PARTNER mark postings that are needed in a later pass.
COPY, CANDIDATE, OPEN, PARTNER = range(4)
SEARCH_RESULT_SCHEMA = (
    "kind long, doc long, line long, match_doc long, match_line long, "
    "token long, size int, position int, low long, high long"
)

_POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "low", "high", "token", "doc", "line")]
    + [(name, "<i4") for name in ("size", "position")]
)

# Each sort key packs the line index, the word's frequency level and part of its hash, so one sort covers many lines.
_HASH_BITS = 40
_TOKEN_BITS = 48
_LINES_AT_ONCE = 2**15

# A posting's scan stops early above this many candidates, and resumes only if the nearest one fails verification.
_CANDIDATE_LIMIT = 4
_PAIR_BATCH_SIZE = 2**16
_MAX_SCAN_WIDTH = 1024


def build_posting_blocks(
    docs: pa.RecordBatch,
    frequency_levels: np.ndarray,
    threshold: Fraction,
    n_buckets: int,
    bucket_size: int,
) -> pa.RecordBatch:
    """Build the postings for a batch of documents, packed into one binary value per `bucket`.

    All postings of a word go to the same bucket, unless the word is frequent enough to overflow it and is salted.
    """
    doc_lines = pc.split_pattern(docs["text"], "\n")
    lines = doc_lines.flatten()
    line_counts = doc_lines.value_lengths().to_numpy()
    doc_ids = np.repeat(docs["doc"].to_numpy(), line_counts)
    line_ids = concat_ranges(docs["first_line"].to_numpy(), line_counts)
    chunks = [
        slice(start, start + _LINES_AT_ONCE)
        for start in range(0, len(lines), _LINES_AT_ONCE)
    ]
    postings = np.concatenate(
        [
            _build_postings(
                lines[chunk],
                doc_ids[chunk],
                line_ids[chunk],
                frequency_levels,
                threshold,
            )
            for chunk in chunks
        ]
    )

    line_hash = mix64(
        mix64(postings["doc"].astype(np.uint64)) + postings["line"].astype(np.uint64)
    )
    salt = line_hash % _compute_salt_counts(postings["token"], bucket_size)
    bucket = ((mix64(postings["token"].astype(np.uint64)) + salt) % n_buckets).astype(
        np.int64
    )
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket[order]))
    blocks = pack_binary(postings.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "postings": blocks.cast(pa.binary())}
    )


def _build_postings(
    lines: pa.Array,
    doc_ids: np.ndarray,
    line_ids: np.ndarray,
    frequency_levels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    words = extract_normalized_words(lines)
    hashes = words.hashes().view(np.int64) & (2**_HASH_BITS - 1)
    word_levels = frequency_levels[hashes & (len(frequency_levels) - 1)].astype(
        np.int64
    )
    keys = np.sort(
        parent_indices(words.counts) << _TOKEN_BITS | word_levels << _HASH_BITS | hashes
    )
    keys = keys[is_run_start(keys)]
    tokens = keys & (2**_TOKEN_BITS - 1)
    sizes = np.bincount(keys >> _TOKEN_BITS, minlength=len(lines))
    offsets = lengths_to_offsets(sizes)
    token_hashes = mix64(tokens.view(np.uint64)).view(np.int64)

    prefix = concat_ranges(
        offsets[:-1], np.minimum(sizes - _min_overlap(sizes, threshold) + 1, sizes)
    )
    prefix = prefix[tokens[prefix] >> _HASH_BITS > 0]
    line_idx = keys[prefix] >> _TOKEN_BITS
    postings = np.empty(len(prefix), _POSTING_DTYPE)
    postings["token"], postings["doc"], postings["line"] = (
        tokens[prefix],
        doc_ids[line_idx],
        line_ids[line_idx],
    )
    postings["size"], postings["position"] = sizes[line_idx], prefix - offsets[line_idx]
    postings["fingerprint"] = segment_sums(token_hashes, offsets)[line_idx]
    in_high = token_hashes >> 6 & 1
    bit = token_hashes & 63
    for half, in_half in (("low", in_high ^ 1), ("high", in_high)):
        parity = np.bitwise_xor.accumulate(in_half << bit)
        postings[half] = parity[offsets[line_idx + 1] - 1] ^ parity[prefix]
    return postings


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _compute_salt_counts(tokens: np.ndarray, bucket_size: int) -> np.ndarray:
    """Return the number of buckets each word's postings are salted across."""
    return np.ceil(max_count_for_level(np.arange(256)) / bucket_size).astype(np.uint64)[
        tokens >> _HASH_BITS
    ]


def search_bucket(blocks: pa.Table, threshold: Fraction, bucket_size: int) -> pa.Table:
    """Search one bucket for duplicate candidates and return rows in `SEARCH_RESULT_SCHEMA`.

    A COPY has the same word set as an earlier line, and a CANDIDATE may match one. An OPEN posting has not been
    compared with all possible matches, because its scan stopped early or its word is salted across several buckets.
    A PARTNER is a posting that an OPEN one may still need to be compared with.
    """
    postings = np.concatenate(
        [unpack_binary(chunk)[0] for chunk in blocks["postings"].chunks]
    ).view(_POSTING_DTYPE)
    postings, exact_matches = _drop_exact_duplicates(postings)
    postings = postings.take(np.lexsort((postings["size"], postings["token"])))

    starts, ends = _find_candidate_ranges(postings, threshold)
    probe_idx, match_idx, distance = _find_candidate_pairs(
        postings, starts, ends, threshold
    )
    is_open = np.bincount(probe_idx, minlength=len(postings)) > _CANDIDATE_LIMIT
    is_open |= _compute_salt_counts(postings["token"], bucket_size) > 1
    order = np.lexsort((distance, probe_idx))
    to_verify = order[is_run_start(probe_idx[order]) | ~is_open[probe_idx[order]]]
    coverage_deltas = np.bincount(starts[is_open], minlength=len(postings) + 1)
    coverage_deltas -= np.bincount(ends[is_open], minlength=len(postings) + 1)
    is_partner = (np.cumsum(coverage_deltas)[:-1] > 0) & ~is_open
    candidates = _build_search_results(
        CANDIDATE, postings[probe_idx[to_verify]], postings[match_idx[to_verify]]
    )
    return pa.concat_tables(
        [
            exact_matches,
            candidates,
            _build_search_results(OPEN, postings[is_open]),
            _build_search_results(PARTNER, postings[is_partner]),
        ]
    )


def _drop_exact_duplicates(postings: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Deduplicate lines with the same word set, keeping the earliest. Report each duplicate at its rarest word."""
    dedup_key = (
        mix64(postings["token"].astype(np.uint64)).view(np.int64) * 2
        + postings["fingerprint"]
    )
    order = np.argsort(dedup_key)
    is_first = is_run_start(dedup_key[order])
    dup_idx = order[~(is_first & np.append(is_first[1:], True))]
    dup_idx = dup_idx[
        np.lexsort(
            (postings["line"][dup_idx], postings["doc"][dup_idx], dedup_key[dup_idx])
        )
    ]
    is_first = is_run_start(
        postings["token"][dup_idx], postings["fingerprint"][dup_idx]
    )
    duplicates = postings.take(dup_idx)
    earliest = postings.take(dup_idx[run_start_indices(is_first)])
    should_report = (duplicates["position"] == 0) & (
        (duplicates["doc"] != earliest["doc"])
        | (duplicates["line"] != earliest["line"])
    )
    exact_matches = _build_search_results(
        COPY, duplicates[should_report], earliest[should_report]
    )
    return (
        postings.take(np.delete(np.arange(len(postings)), dup_idx[~is_first])),
        exact_matches,
    )


def _find_candidate_ranges(
    postings: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each posting's index range of same-word postings whose sizes pass the length and positional filters."""
    size = postings["size"].astype(np.int64)
    suffix_size = (postings["size"] - postings["position"]).astype(np.int64)
    max_size = (
        suffix_size
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )
    token_key = np.cumsum(is_run_start(postings["token"])) << 32
    starts = np.searchsorted(
        token_key + size, token_key + _min_overlap(size, threshold)
    )
    return starts, np.maximum(
        starts,
        np.searchsorted(
            token_key + size, token_key + np.minimum(max_size, 2**31), "right"
        ),
    )


def _find_candidate_pairs(
    postings: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair postings with those from earlier lines that pass all filters.

    Returns the probe indices, the match indices and a lower bound on the number of words in which each pair differs.
    """
    size = postings["size"].astype(np.int64)
    position = postings["position"].astype(np.int64)
    doc_ids = postings["doc"]
    line_ids = postings["line"]
    low, high = (
        np.pad(postings[half], (0, _MAX_SCAN_WIDTH)).view(np.uint64)
        for half in ("low", "high")
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    max_hamming = np.clip(
        (size + size[ends - 1]) * max_diff_ratio.numerator // max_diff_ratio.denominator
        - position,
        0,
        128,
    ).astype(np.uint8)

    pairs = [np.empty((3, 0), np.int64)]
    candidate_counts = np.zeros(len(postings), np.int64)
    active = np.flatnonzero(starts < ends)
    scanned = 0
    width = 8
    while len(active):
        low_windows = sliding_window_view(low, width)
        high_windows = sliding_window_view(high, width)
        for probes in np.array_split(
            active, -(-len(active) * width // _PAIR_BATCH_SIZE)
        ):
            cursor = starts[probes] + scanned
            hamming_distance = np.bitwise_count(low_windows[cursor] ^ low[probes, None])
            hamming_distance += np.bitwise_count(
                high_windows[cursor] ^ high[probes, None]
            )
            row, column = np.divmod(
                np.flatnonzero(hamming_distance <= max_hamming[probes, None]), width
            )
            probe_idx = probes[row]
            match_idx = cursor[row] + column
            is_valid = (match_idx < ends[probe_idx]) & (match_idx != probe_idx)
            probe_idx = probe_idx[is_valid]
            match_idx = match_idx[is_valid]
            distance = (
                hamming_distance[row[is_valid], column[is_valid]]
                + position[probe_idx]
                + position[match_idx]
            )
            is_candidate = (
                distance * max_diff_ratio.denominator
                <= (size[probe_idx] + size[match_idx]) * max_diff_ratio.numerator
            )
            is_candidate &= (doc_ids[match_idx] < doc_ids[probe_idx]) | (
                doc_ids[match_idx] == doc_ids[probe_idx]
            ) & (line_ids[match_idx] < line_ids[probe_idx])
            pairs.append(np.stack([probe_idx, match_idx, distance])[:, is_candidate])
            np.add.at(candidate_counts, probe_idx[is_candidate], 1)
        scanned += width
        active = active[
            (starts[active] + scanned < ends[active])
            & (candidate_counts[active] <= _CANDIDATE_LIMIT)
        ]
        width = min(2 * width, _MAX_SCAN_WIDTH)
    return tuple(np.concatenate(pairs, axis=1))


def _build_search_results(
    kind: int, postings: np.ndarray, matches: np.ndarray | None = None
) -> pa.Table:
    """Build result rows with the match keys if `matches` is given, or with the posting fields otherwise."""
    n_rows = len(postings)
    columns = {
        "kind": np.full(n_rows, kind),
        "doc": postings["doc"],
        "line": postings["line"],
    }
    for name in ("doc", "line"):
        columns[f"match_{name}"] = (
            pa.nulls(n_rows, pa.int64()) if matches is None else matches[name]
        )
    for name in ("token", "size", "position", "low", "high"):
        columns[name] = pa.array(
            postings[name], mask=np.full(n_rows, matches is not None)
        )
    return pa.table(columns)
