"""Heuristic quality filtering, backed by a per-document metrics table.

The text is scanned once to store each document's metrics and one failure bit per rule. Policies and ablations
are then bitwise operations on that small table, so changing a policy never requires rescanning the corpus.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    factorize,
    to_numpy_mask,
    is_first_occurrence,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    read_documents,
    sanitize_text,
)
from tallyhouse.llm.words import NOT_SPACE, find_words
from tallyhouse.sources.scratch import materialize

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "n_top_word",
    "n_lines",
    "dup_line_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition for each rule. Append only: a rule's position is its bit index in stored metrics tables. Most
# thresholds come from Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "much_repeated_text": "100 * dup_line_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 25 * n_words",
}

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BULLET = r"^\s*[-*•‣◦]\s"
_ELLIPSIS = r"(\.\.\.|…)\s*$"


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Policy that rejects a document if it fails any `fatal` rule, or more than `tolerated` of the `warnings`."""

    version: str
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column, without: int = 0) -> Column:
        """Return whether a document passes the policy, ignoring the rules in the bitmask `without`."""
        n_warnings = F.bit_count(failure_bits.bitwiseAND(self.warnings & ~without))
        return (failure_bits.bitwiseAND(self.fatal & ~without) == 0) & (
            n_warnings <= self.tolerated
        )


# Released policies are immutable, so that any earlier corpus can be reproduced from its metrics table.
BASE_POLICY = QualityPolicy("v1", rule_mask("too_few_words", "repeated_phrases"))
STRICT_POLICY = QualityPolicy("v2", rule_mask(*list(RULES)[:12]))
_NON_PROSE_MASK = BASE_POLICY.fatal | rule_mask(
    "many_symbols", "few_letters", "bullet_list", "shouting"
)
BALANCED_POLICY = QualityPolicy(
    "v3", _NON_PROSE_MASK, warnings=STRICT_POLICY.fatal & ~_NON_PROSE_MASK, tolerated=1
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STRICT_POLICY, BALANCED_POLICY)
}


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the metrics of all documents and return them with the base and balanced policy verdicts."""
    metrics_df = materialize(
        compute_quality_metrics(read_documents(spark, folder).select("doc_id", "text")),
        "quality-ledger",
    )
    verdicts_df = apply_policy(metrics_df).withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = ["doc_id", *MEASUREMENTS[:5], "base_failed", "kept"]
    return verdicts_df.select(
        *leading_cols,
        *(name for name in verdicts_df.columns if name not in leading_cols),
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace `text` with the `MEASUREMENTS` and `failure_bits` columns, overwriting any with the same names.

    Other columns are preserved. Words are split on ASCII whitespace, and blank lines are ignored. Null text has no
    words, so it fails only `too_few_words`. Rows are processed independently, regardless of ID.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    rule_bits = [
        F.expr(condition).cast("long") * rule_mask(rule)
        for rule, condition in RULES.items()
    ]
    metrics_df = add_columns_with_arrow(
        docs, _compute_text_metrics, schema, sanitize_text()
    ).drop("text")
    return metrics_df.withColumn("failure_bits", reduce(operator.add, rule_bits))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = BALANCED_POLICY
) -> DataFrame:
    """Add or overwrite the columns `kept`, `policy` (the version) and `failed_rules` (the rule names)."""
    is_kept = policy.keeps(F.col("failure_bits"))
    failed_rules = _decode_rule_mask("failure_bits")
    return metrics_df.withColumns(
        {"kept": is_kept, "policy": F.lit(policy.version), "failed_rules": failed_rules}
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policy: QualityPolicy = BALANCED_POLICY,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the documents that fail each `rule`, and the documents and words recovered by disabling it.

    The metrics are first aggregated by distinct failure bitmask within each `group_cols` group.
    """
    mask_counts_df = metrics_df.groupBy(*group_cols, "failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failure_bits = F.col("failure_bits")
    ablations = [
        F.struct(
            F.lit(rule).alias("rule"),
            (failure_bits.bitwiseAND(rule_mask(rule)) != 0).cast("long").alias("fails"),
            (
                policy.keeps(failure_bits, without=rule_mask(rule))
                & ~policy.keeps(failure_bits)
            )
            .cast("long")
            .alias("regained"),
        )
        for rule in RULES
    ]
    return (
        mask_counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy(*group_cols, "rule")
        .agg(
            F.sum(F.col("fails") * F.col("n_docs")).alias("failing_docs"),
            F.sum(F.col("regained") * F.col("n_docs")).alias("regained_docs"),
            F.sum(F.col("regained") * F.col("n_words")).alias("regained_words"),
        )
    )


def compare_policies(
    metrics_df: DataFrame,
    policies: Mapping[str, QualityPolicy] = POLICIES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each group, count the documents each policy keeps and list the rules failed by any and by all documents."""
    kept_counts = [
        F.count_if(policy.keeps(F.col("failure_bits"))).alias(f"kept_{name}")
        for name, policy in policies.items()
    ]
    masks = {
        "failed_by_any": F.bit_or("failure_bits"),
        "failed_by_all": F.bit_and("failure_bits"),
    }
    mask_aggs = [mask.alias(name) for name, mask in masks.items()]
    totals_df = metrics_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"), *kept_counts, *mask_aggs
    )
    return totals_df.withColumns({name: _decode_rule_mask(name) for name in masks})


def _decode_rule_mask(mask_col: str) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(F.col(mask_col).bitwiseAND(rule_mask(rule)) != 0, rule)
                for rule in RULES
            )
        )
    )


def _compute_text_metrics(texts: pa.Array) -> Columns:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = find_words(lines, NOT_SPACE)
    word_offsets = words.offsets[line_offsets]
    word_ids, vocabulary = factorize(words.strings())
    is_upper = to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (
        pc.utf8_length(vocabulary).to_numpy() > 1
    )
    text_word_ids = _factorize_per_text(word_ids, word_offsets)
    is_duplicate_line = ~is_first_occurrence(
        _factorize_per_text(factorize(lines)[0], line_offsets)
    ) & (words.counts > 0)

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        parent_indices(np.diff(word_offsets)),
        np.bincount(text_word_ids)[text_word_ids],
    )
    data, byte_offsets = unpack_binary(texts)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(
            pc.utf8_length(vocabulary).to_numpy()[word_ids], word_offsets
        ),
        "n_symbols": segment_sums(_SYMBOL_MASK[data], byte_offsets),
        "n_dup_lines": segment_sums(is_duplicate_line, line_offsets),
        "n_repeat_words": segment_sums(
            _repeated_trigram_mask(text_word_ids, word_offsets), word_offsets
        ),
        "n_letter_words": segment_sums(
            to_numpy_mask(pc.match_substring_regex(vocabulary, r"\pL"))[word_ids],
            word_offsets,
        ),
        "n_upper_words": segment_sums(is_upper[word_ids], word_offsets),
        "n_top_word": top_word_counts,
        "n_lines": segment_sums(words.counts > 0, line_offsets),
        "dup_line_words": segment_sums(words.counts * is_duplicate_line, line_offsets),
        "n_bullet_lines": segment_sums(
            to_numpy_mask(pc.match_substring_regex(lines, _BULLET)), line_offsets
        ),
        "n_ellipsis_lines": segment_sums(
            to_numpy_mask(pc.match_substring_regex(lines, _ELLIPSIS)), line_offsets
        ),
    }


def _factorize_per_text(value_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign an ID to each distinct (text, value) pair."""
    return factorize(parent_indices(np.diff(offsets)) << 32 | value_ids)[0]


def _repeated_trigram_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 2, 0))
    ngram_ids = word_ids[starts]
    for shift in (1, 2):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = factorize(ngram_ids[is_repeated] << 32 | word_ids[starts + shift])[
            0
        ]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = True
    return mask
