"""Corpus-wide removal of duplicate and near-duplicate lines, using an exact set-similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    read_documents,
    sanitize_text,
    stored_steps,
    iter_text_chunks,
)
from tallyhouse.llm.prefix_filter import (
    CANDIDATE,
    COPY,
    SEARCH_RESULT_SCHEMA,
    OPEN,
    PARTNER,
    build_posting_blocks,
    search_bucket,
)
from tallyhouse.llm.rarity import count_words, quantize_counts
from tallyhouse.llm.words import extract_normalized_words
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import coalesce_by_input_size, materialize

_LINE_KEY = ["doc", "line"]
_MATCH_KEY = ["match_doc", "match_line"]


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with the removed line numbers."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), report=True
    )


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    report: bool = False,
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from each `text`, leaving other lines and columns unchanged.

    With `drop_emptied`, drop documents that had lines removed and now contain only whitespace. With `report`, add
    `n_removed` and `removed_lines`, replacing any existing columns with those names. Rows with a null `text` or
    `doc_id` pass through unchanged, and rows with the same id and text get the same result.
    """
    removals = (
        repeated_lines(docs, threshold)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list("line_number")).alias("removed"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", _text_hash().alias("text_hash")
    )
    has_removals = F.col("removed").isNotNull()
    lines = F.col("lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"),
        lambda i: lines[i],
    )
    deduplicated = (
        keyed_docs.join(removals, ["doc_id", "text_hash"], "left")
        .withColumn("lines", _explode_lines(F.when(has_removals, F.col("row.text"))))
        .withColumn(
            "text",
            F.when(has_removals, F.array_join(retained_lines, "\n")).otherwise(
                F.col("row.text")
            ),
        )
    )
    if drop_emptied:
        deduplicated = deduplicated.filter(~has_removals | F.col("text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("text"))
    if report:
        removed = F.coalesce("removed", F.array())
        row = row.withField("n_removed", F.size(removed).cast("long")).withField(
            "removed_lines", removed
        )
    return deduplicated.select(F.inline(F.array(row)))


def repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    bucket_size: int = 200_000,
    rarity_bits: int = 22,
) -> DataFrame:
    """Find every line whose word set has a Jaccard similarity of at least `threshold` with any earlier line.

    Returns `doc_id`, `text_hash` and the zero-based `line_number`, plus the `match_doc_id` and `match_line_number` of
    one earlier match, which may itself be a duplicate. Lines are split on line feeds and ordered by `doc_id`, then
    `text_hash` (for different texts with the same id), then line number. Lines with no words and rows with a null
    `doc_id` never match, and duplicate rows count once.

    Words are ordered using a frequency table of ``2 ** rarity_bits`` bytes, which is the only broadcast, and each task
    searches about `bucket_size` postings at a time. Neither setting affects which lines are found. One match is enough
    to mark a line as a duplicate, so in a large near-duplicate cluster each line is verified against its nearest
    candidate first, and is compared with the rest only if that fails.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc"),
        F.shiftleft(_text_hash(), 32).alias("first_line"),
        sanitize_text().alias("text"),
    )
    with stored_steps(docs.sparkSession, "line-join") as scratch:
        search_results = scratch.keep(
            _run_prefix_filter(texts, min_similarity, bucket_size, rarity_bits)
        )
        kind = F.col("kind")
        words = scratch.keep(
            coalesce_by_input_size(
                _get_candidate_line_words(texts, search_results.filter(kind != COPY))
            )
        )
        open_postings = search_results.filter(kind == OPEN).drop(*_MATCH_KEY)
        partners = search_results.filter(kind.isin(OPEN, PARTNER))

        exact_matches, nearest = (
            search_results.filter(kind == value).select(*_LINE_KEY, *_MATCH_KEY)
            for value in (COPY, CANDIDATE)
        )
        initial_pairs = nearest.unionByName(
            _pair_with_earliest(open_postings, min_similarity)
        )
        initial_matches = exact_matches.unionByName(
            scratch.keep(
                coalesce_by_input_size(
                    _verify_candidates(initial_pairs, words, min_similarity)
                )
            )
        )
        unmatched = open_postings.join(initial_matches, _LINE_KEY, "left_anti")
        remaining_pairs = skew_aware_join(
            partners.select("token", _partner_struct()), unmatched, ["token"], "inner"
        )

        matches = initial_matches.unionByName(
            _verify_candidates(
                _filter_candidate_pairs(remaining_pairs, min_similarity),
                words,
                min_similarity,
            )
        )
        duplicates = matches.groupBy(*_LINE_KEY).agg(
            F.min(F.struct(*_MATCH_KEY)).alias("match")
        )
        result = duplicates.select(
            F.col("doc").alias("doc_id"),
            F.shiftright("line", 32).alias("text_hash"),
            _extract_line_number("line").alias("line_number"),
            F.col("match.match_doc").alias("match_doc_id"),
            _extract_line_number("match.match_line").alias("match_line_number"),
        )
        return materialize(coalesce_by_input_size(result), "repeated-lines")


def _text_hash() -> Column:
    """Hash `text` to distinguish texts that share an id. In the join, `line` packs it above the 32-bit line number."""
    return F.hash("text").cast("long")


def _explode_lines(text: Column) -> Column:
    """Split `text` into an array of lines. The generator stops Spark from inlining the split into a per-line lambda."""
    return F.explode(F.array(F.split(text, "\n")))


def _extract_line_number(line_col: str) -> Column:
    return F.col(line_col).bitwiseAND(2**32 - 1).cast("int")


def _run_prefix_filter(
    texts: DataFrame, threshold: Fraction, bucket_size: int, rarity_bits: int
) -> DataFrame:
    word_counts = count_words(texts, 2**rarity_bits)
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        quantize_counts(word_counts)
    )
    expected_postings = int(word_counts.sum()) * max(1 - threshold, Fraction(1, 10))
    n_buckets = max(
        math.ceil(expected_postings / bucket_size),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield build_posting_blocks(
                chunk, frequency_levels.value, threshold, n_buckets, bucket_size
            )

    blocks = texts.mapInArrow(
        generate_postings, "bucket long, postings binary"
    ).groupBy("bucket")
    search_results = blocks.applyInArrow(
        lambda bucket: search_bucket(bucket, threshold, bucket_size),
        SEARCH_RESULT_SCHEMA,
    )
    # Scale the partition count with the bucket count, so a larger corpus gets more tasks rather than longer ones.
    return search_results.coalesce(2 * n_buckets)


def _get_candidate_line_words(texts: DataFrame, search_results: DataFrame) -> DataFrame:
    """Return the space-separated `words` of each line referenced in the search results."""
    line_keys = search_results.select(*_LINE_KEY).union(
        search_results.select(*_MATCH_KEY).dropna()
    )
    line_numbers = line_keys.groupBy(
        "doc", (F.col("line") - _extract_line_number("line")).alias("first_line")
    ).agg(F.collect_set(_extract_line_number("line")).alias("numbers"))
    selected_lines = F.transform(
        "numbers",
        lambda number: F.struct(F.col("first_line") + number, F.col("lines")[number]),
    )
    lines = (
        texts.join(line_numbers, ["doc", "first_line"])
        .dropDuplicates(["doc", "first_line"])
        .withColumn("lines", _explode_lines(F.col("text")))
        .select("doc", F.inline(selected_lines))
        .toDF(*_LINE_KEY, "text")
    )
    return add_columns_with_arrow(
        lines, _normalize_lines, "words string", sanitize_text()
    ).drop("text")


def _normalize_lines(lines: pa.Array) -> Columns:
    words = extract_normalized_words(lines)
    words_by_line = pa.LargeListArray.from_arrays(words.offsets, words.strings())
    return {"words": pc.binary_join(words_by_line, pa.scalar(" ", pa.large_string()))}


def _partner_struct() -> Column:
    return F.struct(*_LINE_KEY, "size", "position", "low", "high").alias("partner")


def _pair_with_earliest(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each posting with the earliest of the same token, size and position, to link clusters across buckets."""
    group_cols = ["token", "size", "position"]
    earliest = postings.groupBy(*group_cols).agg(
        F.min(_partner_struct()).alias("partner")
    )
    pairs = _filter_candidate_pairs(
        skew_aware_join(postings, earliest, group_cols, "inner"), threshold
    )
    return (
        pairs.groupBy(*_LINE_KEY)
        .agg(F.min(F.struct(*_MATCH_KEY)).alias("match"))
        .select(*_LINE_KEY, "match.*")
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return line and match keys for pairs whose `partner` is earlier and passes the positional and length filters."""
    partner = F.col("partner")
    hamming_distance = sum(
        F.bit_count(partner[half].bitwiseXOR(F.col(half))) for half in ("low", "high")
    )
    suffix_size_diff = F.abs(
        (F.col("size") - F.col("position")) - (partner["size"] - partner["position"])
    )
    distance = (
        F.col("position")
        + partner["position"]
        + F.greatest(hamming_distance, suffix_size_diff)
    ).cast("long")
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    is_candidate = (
        distance * max_diff_ratio.denominator
        <= (F.col("size") + partner["size"]).cast("long") * max_diff_ratio.numerator
    )
    candidates = pairs.filter(is_candidate).select(
        *_LINE_KEY,
        partner["doc"].alias("match_doc"),
        partner["line"].alias("match_line"),
    )
    return candidates.filter(F.array(*_MATCH_KEY) < F.array(*_LINE_KEY))


def _verify_candidates(
    candidates: DataFrame, words: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `threshold`."""
    pairs = skew_aware_join(candidates.distinct(), words, _LINE_KEY, "inner")
    pairs = skew_aware_join(
        pairs, words.toDF(*_MATCH_KEY, "match_words"), _MATCH_KEY, "inner"
    )
    word_sets = F.split("words", " "), F.split("match_words", " ")
    intersection_size, union_size = (
        F.size(set_op(*word_sets)).cast("long")
        for set_op in (F.array_intersect, F.array_union)
    )
    return pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(*_LINE_KEY, *_MATCH_KEY)
