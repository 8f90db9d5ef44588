"""Tests that token counts from the shared trie match an independent Viterbi pass over each pre-token."""

import random
import re

from tallyhouse.llm.encoding import resolve_tokenizer_path
from tallyhouse.llm.token_counts import (
    MAX_PRETOKEN_LENGTH,
    UnigramModel,
    count_tokens,
    document_token_counts,
    load_sentencepiece_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_pretokens", "n_tokens", "log_prob"]


def viterbi(pretoken, piece_scores, byte_score):
    best = [(0.0, 0)]
    for end, character in enumerate(pretoken, 1):
        n_bytes = len(character.encode())
        candidates = [(best[-1][0] + n_bytes * byte_score, best[-1][1] - n_bytes)]
        for start in range(max(end - 16, 0), end):
            if pretoken[start:end] in piece_scores:
                candidates.append(
                    (
                        best[start][0] + piece_scores[pretoken[start:end]],
                        best[start][1] - 1,
                    )
                )
        best.append(max(candidates))
    return best[-1][0], -best[-1][1]


def reference_token_counts(text, piece_scores):
    segments = re.findall(" +[^ ]*", " " + text.replace("▁", " ")) if text else []
    pretokens = [
        segment[start : start + MAX_PRETOKEN_LENGTH]
        for segment in segments
        for start in range(0, len(segment), MAX_PRETOKEN_LENGTH)
    ]
    byte_score = min(piece_scores.values()) - 10
    results = [viterbi(pretoken, piece_scores, byte_score) for pretoken in pretokens]
    return (
        len(results),
        sum(count for _, count in results),
        float(sum(score for score, _ in results)),
    )


def test_counts_match_reference_viterbi_on_real_vocabulary(spark, tmp_path):
    rng = random.Random(13)
    texts = [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "ends with space ",
        "né" * 5000,
    ]
    nulls = [None] * len(texts)
    input_dir = write_table(
        tmp_path,
        "documents",
        doc_id=range(len(texts)),
        text=texts,
        lang=nulls,
        source=nulls,
    )
    piece_scores = load_sentencepiece_scores(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert_same_rows(
        document_token_counts(spark, input_dir).select("doc_id", *COUNT_COLUMNS),
        [
            (doc_id, *reference_token_counts(text, piece_scores))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_uses_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    model = UnigramModel.of({" ": -1, "a": -1, "b": -1, "ab": -2, "ba": -3})
    rows = [(1, "ab"), (1, "ab"), (None, "ba"), (2, "é"), (3, "ab " * 2_000_000)]
    docs_df = make_documents_df(spark, rows, "n_tokens")
    expected = [
        (1, 2, -3),
        (1, 2, -3),
        (1, 3, -3),
        (1, 3, -27),
        (2_000_001, 4_000_001, -6_000_001),
    ]
    assert count_tokens(docs_df, model).select(*COUNT_COLUMNS).collect() == expected
    assert count_tokens(docs_df.limit(0), model).isEmpty()
