"""Tests for the array helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import iter_batch_slices, segment_sums
from tallyhouse.llm.corpus import add_columns_with_arrow, sanitize_text
from tallyhouse.llm.words import NOT_SPACE, find_words, hash_shingles
from tests.llm.corpora import make_documents_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n", max_size=30)))
def test_words_and_hashes_match_whitespace_split(texts):
    words = find_words(pa.array(["cut off", *texts], pa.string())[1:], NOT_SPACE)
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    actual = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(hashes))
        == len(set(zip(actual, hashes, strict=True)))
    )


def test_short_text_yields_one_shingle_independent_of_next_row():
    hashes, counts = hash_shingles(pa.array(["a b", "c d e f", "", "A, b!", "b a"]), 3)
    assert counts.tolist() == [1, 2, 0, 1, 1]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_empty_segments_sum_to_zero_and_oversized_elements_are_batched_separately():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(iter_batch_slices(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_filter_on_added_columns_does_not_evaluate_udf_twice(spark):
    def count_words(texts):
        return {"n": find_words(texts, NOT_SPACE).counts}

    invalid_utf8 = F.concat("text", F.unhex(F.lit("20ff")).cast("string"))
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None)], "N").withColumn(
        "text", invalid_utf8
    )
    counts_df = (
        add_columns_with_arrow(
            docs_df, count_words, "n long", sanitize_text(), chunk_bytes=1
        )
        .filter("n > 0")
        .drop("text")
    )
    assert counts_df.collect() == [(1, 3)]
    assert (
        counts_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
