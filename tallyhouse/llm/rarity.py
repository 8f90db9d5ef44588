"""Approximate word frequencies, stored in a hash table whose size is independent of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import is_run_start, pack_binary, unpack_binary
from tallyhouse.llm.corpus import limit_arrow_batches, sanitize_text, iter_text_chunks
from tallyhouse.llm.words import extract_normalized_words

_COUNT_DTYPE = np.dtype([("slot", "<i4"), ("count", "<i8")])
_STRIPE_SCHEMA = "stripe int, counts binary"
_SLOTS_PER_STRIPE = 4096
_LEVELS_PER_DOUBLING = 4


def count_words(docs: DataFrame, slots: int) -> np.ndarray:
    """Count normalized words across all documents by hash modulo `slots`, which must be a power of two.

    Each task computes partial counts, which are then summed by stripe (a contiguous range of slots). Colliding words
    share a count, so frequencies may be overestimated but never underestimated.
    """
    limit_arrow_batches(docs.sparkSession)
    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(_count_partition_words, slots=slots), _STRIPE_SCHEMA
    )
    totals_df = partial_counts_df.repartition("stripe").mapInArrow(
        lambda batches: _serialize_stripes(_sum_stripes(batches, slots)), _STRIPE_SCHEMA
    )
    return _sum_stripes(totals_df.toArrow().to_batches(), slots)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte levels on a log scale. Level 0 means at most one occurrence."""
    return np.ceil(
        _LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1, dtype=np.float32))
    ).astype(np.uint8)


def max_count_for_level(levels: np.ndarray) -> np.ndarray:
    """Return the upper bound on the count for each quantization level."""
    return np.exp2(levels / _LEVELS_PER_DOUBLING)


def _count_partition_words(
    stream: Iterator[pa.RecordBatch], slots: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(slots, np.int64)
    for chunk in iter_text_chunks(stream):
        np.add.at(
            counts,
            extract_normalized_words(chunk["text"]).hashes().view(np.int64)
            & (slots - 1),
            1,
        )
    return _serialize_stripes(counts)


def _serialize_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_slots = np.flatnonzero(counts).astype(np.int32)
    stripe_ids = nonzero_slots // _SLOTS_PER_STRIPE
    starts = np.flatnonzero(is_run_start(stripe_ids))
    packed = pack_binary(
        np.rec.fromarrays([nonzero_slots, counts[nonzero_slots]], _COUNT_DTYPE),
        np.append(starts, len(nonzero_slots)),
    )
    yield pa.record_batch(
        {"stripe": stripe_ids[starts], "counts": packed.cast(pa.binary())}
    )


def _sum_stripes(batches: Iterator[pa.RecordBatch], slots: int) -> np.ndarray:
    counts = np.zeros(slots, np.int64)
    for batch in batches:
        entries = unpack_binary(batch["counts"])[0].view(_COUNT_DTYPE)
        np.add.at(counts, entries["slot"].astype(np.int64), entries["count"].copy())
    return counts
