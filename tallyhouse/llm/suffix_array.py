"""Suffix arrays over sequences of word IDs, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import is_run_start, run_start_indices


class PrefixMatches(NamedTuple):
    """The `patterns` whose first `length` symbols match, each with its suffix array range ``[first, end)``."""

    length: int
    patterns: np.ndarray
    first: np.ndarray
    end: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of non-negative integers.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    rank = np.zeros(n_symbols + 1, np.int64)
    sort_keys = symbols << 32 | np.append(symbols[1:] + 1, 0)
    depth = 2
    while len(tied):
        order = np.argsort(sort_keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = is_run_start(sort_keys[order])
        rank[suffixes[tied]] = tied[run_start_indices(is_group_start)] + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        sort_keys = (
            rank[suffixes[tied]] << 32
            | rank[np.minimum(suffixes[tied] + depth, n_symbols)]
        )
        depth *= 2
    return suffixes


def search(
    symbols: np.ndarray, suffixes: np.ndarray, query: np.ndarray, lengths: np.ndarray
) -> Iterator[PrefixMatches]:
    """Yield prefix matches for the patterns ``query[i : i + lengths[i]]``, narrowing their ranges symbol by symbol.

    `symbols` must end with a sentinel that appears in no pattern.
    """
    patterns = np.flatnonzero(lengths)
    first = np.zeros_like(patterns)
    end = np.full_like(patterns, len(suffixes))
    depth = 0
    while len(patterns):
        targets = query[patterns + depth]
        first = _lower_bound(targets, symbols[depth:], suffixes, first, end)
        end = _lower_bound(targets + 1, symbols[depth:], suffixes, first, end)
        depth += 1
        has_match = first < end
        yield PrefixMatches(
            depth, patterns[has_match], first[has_match], end[has_match]
        )
        is_active = has_match & (lengths[patterns] > depth)
        patterns = patterns[is_active]
        first = first[is_active]
        end = end[is_active]


def _lower_bound(
    targets: np.ndarray,
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) >> 1
        is_below = symbols[suffixes[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
    return low
