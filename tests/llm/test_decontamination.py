"""Tests for suffix array decontamination against a brute-force sliding window reference."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tallyhouse.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text, items_by_window):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for width in {len(window) for window in items_by_window}:
        for start in range(len(doc_words) - width + 1):
            if matched_ids := items_by_window.get(doc_words[start : start + width]):
                matched_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return (
        len(doc_words),
        len(matched_positions),
        len(item_ids),
        hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffixes_are_sorted(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_contamination_matches_sliding_window_reference(spark, tmp_path):
    rng = random.Random(6)
    items = [generate_text(rng, rng.choice([2, 9, 10, 11, 40])) for _ in range(30)]
    items += [generate_text(rng, 25, "ab"), "la " * 14, items[4], *EDGE_CASE_TEXTS]
    quotes = [
        apply_random_edits(rng, rng.choice(items[:33]), rng.randint(0, 3))
        for _ in range(300)
    ]
    texts = [
        f"{generate_text(rng, 3)} {first.upper()},\n{second}"
        for first, second in zip(quotes[::2], quotes[1::2], strict=True)
    ]
    texts += [
        generate_text(rng, 3000, "ab"),
        "la " * 9,
        "la " * 9,
        "la " * 500,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(f"{generate_text(rng, 320_000)} {items[0]}")
    write_table(tmp_path, "benchmark", item_id=range(len(items)), text=items)
    input_dir = write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)

    items_by_window = {}
    for item_id, item_words in enumerate(map(words, items)):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            items_by_window.setdefault(item_words[start : start + 10], set()).add(
                str(item_id)
            )
    result_df = benchmark_contamination(spark, input_dir).drop(
        "longest_match", "matches"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *reference_contamination(text, items_by_window))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_reports_maximal_matches_and_offsets_regardless_of_block_size(spark):
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "a b c d e f")] * 2 + [(None, "x y"), (3, "y q r"), (4, None)],
    )
    docs_df = make_documents_df(spark, [(7, "z b c d e z a b c x y")], "matches")
    for block_bytes in (1000, 10):
        (row,) = find_contamination(
            docs_df, benchmark_df, window=3, block_bytes=block_bytes
        ).collect()
        assert row.matches == [(1, 4, "1", 1), (6, 3, "1", 0), (9, 2, None, 0)]
    assert_same_rows(
        find_longest_matches(docs_df, benchmark_df),
        [("1", 4, 1, 7, 1), (None, 2, 0, 7, 9), ("3", 1, 0, 7, 10)],
    )


def test_remove_contaminated_preserves_clean_rows_and_input_columns(spark):
    clean_rows = [(1, "b a"), (1, "b a"), (None, None), (2, "")]
    docs_df = make_documents_df(
        spark, [*clean_rows, (1, "A, b!"), (None, "a b")], "matches", "row", "n_words"
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert_same_rows(
        remove_contaminated(docs_df, benchmark_df),
        [(*row, *["mine"] * 3) for row in clean_rows],
    )
    assert remove_contaminated(docs_df, benchmark_df.limit(0)).count() == 6
