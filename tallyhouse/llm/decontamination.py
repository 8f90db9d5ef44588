"""Detect and remove documents that overlap with a benchmark, using suffix arrays over shards of the training text.

Each task splits its documents into shards, builds a word-level suffix array for each, and looks up every suffix of
every benchmark item by binary search. The corpus is never shuffled. Words are runs of ASCII letters, digits and
non-ASCII characters, with A to Z lowercased, and are compared as strings, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    is_run_start,
    factorize,
    build_struct_lists,
    parent_indices,
    concat_ranges,
)
from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    read_documents,
    read_table,
    sanitize_text,
    iter_text_chunks,
)
from tallyhouse.llm.suffix_array import PrefixMatches, search, build_suffix_array
from tallyhouse.llm.words import ALPHANUMERIC, find_words
from tallyhouse.operators.columns import union_by_name
from tallyhouse.sources.scratch import materialize

_SHARD_BYTES = 2 * 2**20
_BLOCK_BYTES = 16 * 2**20
_MATCHES_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items. `words` holds indices into `vocabulary`, and `counts` the word count of each item."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Shard:
    """A batch of documents encoded as one sequence of word ids, with a 0 after each document, and its suffix array."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Shard:
        vocabulary, word_ids, counts = _encode_words(texts)
        symbols = np.zeros(len(word_ids) + len(texts), np.int64)
        starts = np.append(0, np.cumsum(counts + 1))
        symbols[concat_ranges(starts[:-1], counts)] = word_ids + 1
        return cls(vocabulary, symbols, starts, build_suffix_array(symbols))

    def search(self, items: _BenchmarkBlock) -> Iterator[PrefixMatches]:
        """Look up every suffix of every item. A pattern's id is the index of its first word within the block."""
        vocab_to_symbol = pc.add(
            pc.index_in(items.vocabulary, self.vocabulary), 1
        ).fill_null(-1)
        query_symbols = vocab_to_symbol.to_numpy()[items.words]
        suffix_lengths = np.repeat(items.counts, items.counts) - concat_ranges(
            0, items.counts
        )
        return search(
            self.symbols,
            self.suffixes,
            query_symbols,
            suffix_lengths * (query_symbols > 0),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a document index and a word offset within that document."""
        doc_idx = np.searchsorted(self.starts, positions, "right") - 1
        return doc_idx, positions - self.starts[doc_idx]


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matching items and match positions."""
    annotated = find_contamination(
        read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return annotated.select(
        "doc_id",
        "n_words",
        count_matched_words(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        "matches",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents for which `find_contamination` finds no matches, preserving all columns."""
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return annotated.filter(F.size("matches") == 0).select("row.*")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words` and `matches` to each document, replacing any columns with those names.

    A match is a maximal run of words that the document shares with an item of `benchmark` (`item_id`, `text`): at
    least `window` words, or the whole of a shorter item. Matches have, and are sorted by, the fields `start`,
    `length`, `item_id` (a string) and `item_start`. Lengths and 0-based offsets are in words. Null texts are treated
    as empty, an item with a null id matches with a null id, duplicate items count once, and each document row is
    evaluated independently.

    The benchmark is broadcast in blocks of about `block_bytes`, one at a time. Each additional block costs another
    pass over the documents, which are materialized between passes.
    """

    def match_block(block: Broadcast, df: DataFrame) -> DataFrame:
        find_matches = partial(_find_block_matches, block=block, window=window)
        return add_columns_with_arrow(
            df, find_matches, _MATCHES_SCHEMA, sanitize_text(), chunk_bytes=_SHARD_BYTES
        )

    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    annotated = match_block(
        next(blocks),
        docs.drop("n_words", "matches").select(F.struct("*").alias("row"), "text"),
    )
    for block in blocks:
        annotated = match_block(
            block,
            materialize(
                annotated.select("row", "text", F.col("matches").alias("earlier")),
                "quotes",
            ),
        )
        annotated = annotated.withColumn("matches", F.concat("earlier", "matches"))
    return annotated.select(
        "row.*", "n_words", F.sort_array("matches").alias("matches")
    )


def count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc[0], match["start"] + match["length"])
        return F.array(end, acc[1] + end - F.greatest(acc[0], match["start"]))

    return F.aggregate(matches, F.lit([0, 0]).cast("array<long>"), merge_match)[1]


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in the corpus for each `item_id`, with no minimum length.

    Returns the `length` and `item_start` of the match, and the `doc_id` and `start` of one occurrence. Items that
    share no words with the corpus are omitted.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    match_cols = ["length", "item_start", "doc_id", "start"]
    schema = "item_id string, " + ", ".join(f"{name} long" for name in match_cols)
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    shard_matches = union_by_name(
        texts.mapInArrow(partial(_find_longest_in_partition, block=block), schema)
        for block in blocks
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(F.max(F.struct(*match_cols)).alias("best"))
        .select("item_id", "best.*")
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = find_words(pc.ascii_lower(texts), ALPHANUMERIC)
    word_ids, vocabulary = factorize(words.strings())
    return vocabulary, word_ids.astype(np.int32), words.counts


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the `_BenchmarkBlock` fields of each block in turn. An empty benchmark yields one empty block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_idx in range(n_blocks):
        block = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
            )
            .distinct()
            .toArrow()
        )
        fields = block["item_id"].combine_chunks(), *_encode_words(
            block["text"].combine_chunks()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(fields)


def _find_block_matches(texts: pa.Array, block: Broadcast, window: int) -> Columns:
    shard = _Shard.of(texts)
    matches = _find_maximal_matches(
        shard, _BenchmarkBlock(*block.value), window
    ).sort_by("position")
    positions = matches["position"].to_numpy()
    fields = {
        name: matches[name].combine_chunks()
        for name in ("length", "item_id", "item_start")
    }
    return {
        "n_words": np.diff(shard.starts) - 1,
        "matches": build_struct_lists(
            np.searchsorted(positions, shard.starts),
            start=shard.locate(positions)[1],
            **fields,
        ),
    }


def _find_maximal_matches(
    shard: _Shard, items: _BenchmarkBlock, window: int
) -> pa.Table:
    """Find all occurrences of the items' n-grams, and merge those that are consecutive in both item and document."""
    item_idx = parent_indices(items.counts)
    item_start = concat_ranges(0, items.counts)
    ngram_sizes = np.minimum(items.counts, window)[item_idx]
    occurrences = [np.empty((2, 0), np.int64)]
    for length, patterns, first, end in shard.search(items):
        counts = (end - first) * (ngram_sizes[patterns] == length)
        occurrences.append(
            [np.repeat(patterns, counts), shard.suffixes[concat_ranges(first, counts)]]
        )
        if length == window:
            break
    pattern, position = np.concatenate(occurrences, axis=1)
    order = np.lexsort((pattern, position - pattern))
    pattern = pattern[order]
    position = position[order]
    rank = np.arange(len(order))
    run_starts = np.flatnonzero(
        is_run_start(pattern - rank, position - rank, item_idx[pattern])
    )
    return pa.table(
        {
            "position": position[run_starts],
            "length": np.diff(run_starts, append=len(order))
            - 1
            + ngram_sizes[pattern[run_starts]],
            "item_id": items.ids.take(item_idx[pattern[run_starts]]),
            "item_start": item_start[pattern[run_starts]],
        }
    )


def _find_longest_in_partition(
    stream: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each item's longest match in a shard if it is longer than any in the partition's previous shards."""
    items = _BenchmarkBlock(*block.value)
    item_idx = parent_indices(items.counts)
    item_start = concat_ranges(0, items.counts)
    max_lengths = np.zeros(len(items.counts), np.int64)
    for chunk in iter_text_chunks(stream, _SHARD_BYTES):
        shard = _Shard.of(chunk["text"])
        lengths, positions = np.zeros((2, len(item_idx)), np.int64)
        for matches in shard.search(items):
            lengths[matches.patterns], positions[matches.patterns] = (
                matches.length,
                shard.suffixes[matches.first],
            )
        best = np.lexsort((-lengths, item_idx))[is_run_start(item_idx)]
        best = best[lengths[best] > max_lengths[item_idx[best]]]
        max_lengths[item_idx[best]] = lengths[best]
        doc_idx, starts = shard.locate(positions[best])
        yield pa.record_batch(
            [
                items.ids.take(item_idx[best]),
                lengths[best],
                item_start[best],
                chunk["doc_id"].take(doc_idx),
                starts,
            ],
            ["item_id", "length", "item_start", "doc_id", "start"],
        )
