"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tallyhouse.llm.line_dedup import remove_duplicate_lines, repeated_lines
from tests.llm.corpora import (
    VOCABULARY,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


@pytest.mark.parametrize(
    ("threshold", "bucket_size", "rarity_bits"), [(0.8, 200_000, 22), (0.6, 40, 7)]
)
def test_matches_brute_force_even_when_frequent_words_span_buckets(
    spark, threshold, bucket_size, rarity_bits
):
    rng = random.Random(1)
    base_lines = [
        generate_text(rng, rng.choice([1, 3, 5, 9, 10, 20, 300])) for _ in range(40)
    ]
    base_lines += [generate_text(rng, 15)] * 25 + [
        generate_text(rng, 6, VOCABULARY[:9]) for _ in range(15)
    ]
    lines = {
        (doc_id, line_number): apply_random_edits(
            rng, base_line, rng.randint(0, 2 + len(base_line) // 25)
        )
        for doc_id in rng.sample(range(-500, 500), 200)
        for line_number, base_line in enumerate(
            rng.choices(base_lines, k=rng.randint(1, 6))
        )
    }
    lines_by_doc = {}
    for (doc_id, _), line in lines.items():
        lines_by_doc.setdefault(doc_id, []).append(line)
    docs_df = make_documents_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )
    duplicates = (
        repeated_lines(docs_df, threshold, bucket_size, rarity_bits)
        .drop("text_hash")
        .collect()
    )

    word_sets = {key: set(re.findall(r"\w+", line)) for key, line in lines.items()}
    expected = [
        key
        for key in word_sets
        if any(
            other_key < key
            and meets_jaccard_threshold(word_sets[key], word_sets[other_key], threshold)
            for other_key in word_sets
        )
    ]
    assert 100 < len(expected) < len(lines) - 100
    assert sorted(row[:2] for row in duplicates) == sorted(expected)
    assert all(
        row[2:] < row[:2]
        and meets_jaccard_threshold(word_sets[row[:2]], word_sets[row[2:]], threshold)
        for row in duplicates
    )


def test_removes_duplicate_lines_and_preserves_edge_case_rows_and_other_columns(spark):
    first_text = "one two three four five\n\n---\nOwn line."
    many_lines = "\n".join(f"w{number}" for number in range(40_000))
    rows = [
        (1, first_text),
        (1, first_text),
        (2, "---\nFive, FOUR three two\n\none two three six\n"),
        (3, "own line"),
        (4, None),
        (5, ""),
        (None, "own line"),
        (6, f"{many_lines}\nw7"),
        (7, "two texts"),
        (7, "own line\nof one id"),
    ]
    docs_df = make_documents_df(
        spark, rows, "row", "lines", "removed", "text_hash", "n_removed"
    )
    result_df = remove_duplicate_lines(docs_df, drop_emptied=True, report=True)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert_same_rows(
        result_df.filter("row = 'mine' AND removed = 'mine'").select(
            "doc_id", "text", "n_removed", "removed_lines"
        ),
        [
            (1, first_text, 0, []),
            (1, first_text, 0, []),
            (2, "---\n\none two three six\n", 1, [1]),
            (4, None, 0, []),
            (5, "", 0, []),
            (None, "own line", 0, []),
            (6, many_lines, 1, [40_000]),
            (7, "two texts", 0, []),
            (7, "of one id", 1, [0]),
        ],
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        repeated_lines(make_documents_df(spark, []), 0)
