"""Token counting with a unigram model, without materializing the tokens.

The best segmentation of a word's prefix is independent of the rest of the word. The distinct pre-tokens in each
chunk of documents are therefore inserted into a trie, and Viterbi forward scores are computed once per node.
A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    split_sequences,
    factorize,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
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
from tallyhouse.llm.encoding import resolve_tokenizer_path

# Longer runs without a space are split into pre-tokens of this many characters to bound the trie depth.
MAX_PRETOKEN_LENGTH = 4096

_SPACE_MARK = "▁"
_CHARACTER_BITS = 21
_CHUNK_BYTES = 4 * 2**20


class UnigramModel(NamedTuple):
    """A unigram vocabulary stored as an array-backed trie.

    `edges` holds sorted ``state << 21 | character`` keys and `targets` their destination states. `scores` holds the log
    probability of the piece ending at each state, or negative infinity if there is none. Out-of-vocabulary characters
    fall back to their UTF-8 bytes, each a token with score `byte_score`.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    byte_score: float

    @classmethod
    def of(cls, piece_scores: Mapping[str, float]) -> UnigramModel:
        """Build a model from piece log probabilities. Fallback bytes score 10 below the least likely piece."""
        edges: dict[int, int] = {}
        terminal_scores = {}
        for piece, score in piece_scores.items():
            state = 0
            for character in piece:
                state = edges.setdefault(
                    state << _CHARACTER_BITS | ord(character), len(edges) + 1
                )
            terminal_scores[state] = score
        scores = np.full(len(edges) + 1, -np.inf)
        scores[list(terminal_scores)] = list(terminal_scores.values())
        return cls(
            *np.array(sorted(edges.items())).T.copy(),
            scores,
            min(piece_scores.values()) - 10,
        )


def load_sentencepiece_scores(path: str) -> dict[str, float]:
    """Load the log probability of each normal piece in a SentencePiece model, replacing space markers with spaces.

    Unigram models store these directly. BPE models store only ranks, which are converted using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [processor.get_score(piece_id) for piece_id in normal_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)]
    return dict(
        zip(
            (
                processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
                for piece_id in normal_ids
            ),
            scores,
            strict=True,
        )
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token counts and log probability, along with its language and source."""
    model = UnigramModel.of(
        load_sentencepiece_scores(
            tokenizer_path or resolve_tokenizer_path("piece_bpe_32k.model")
        )
    )
    return count_tokens(
        read_documents(spark, folder).select("doc_id", "lang", "source", "text"), model
    ).drop("text")


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or overwrite `n_pretokens`, `n_tokens` and `log_prob` for the most likely segmentation.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a run of spaces followed by a run of
    other characters. Ties are broken by fewest tokens. Null or empty text yields zeros, and rows are processed
    independently. Only the model is broadcast, and no shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def count_chunk_tokens(texts: pa.Array) -> Columns:
        runs, run_offsets = _pretokenize(texts)
        run_ids, distinct_runs = factorize(runs)
        code_points = np.frombuffer(
            unpack_binary(distinct_runs)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        pretoken_run_ids, _, lengths = split_sequences(
            pc.utf8_length(distinct_runs).to_numpy(), MAX_PRETOKEN_LENGTH
        )
        scores, token_counts = _score_pretokens(
            code_points, lengths, UnigramModel(*broadcast_model.value)
        )
        pretoken_metrics = {
            "n_pretokens": np.ones_like(token_counts),
            "n_tokens": token_counts,
            "log_prob": scores,
        }
        pretoken_offsets = lengths_to_offsets(np.bincount(pretoken_run_ids))
        return {
            name: segment_sums(
                segment_sums(values, pretoken_offsets)[run_ids], run_offsets
            )
            for name, values in pretoken_metrics.items()
        }

    schema = "n_pretokens long, n_tokens long, log_prob double"
    return add_columns_with_arrow(
        docs, count_chunk_tokens, schema, sanitize_text(), chunk_bytes=_CHUNK_BYTES
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each run of spaces, and return the segments with their per-text offsets."""
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    prefix = pc.if_else(pc.equal(texts, ""), "", " ").cast(texts.type)
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(prefix, texts, pa.scalar("", texts.type))
    )
    is_start = data == ord(" ")
    is_start[1:] &= ~is_start[:-1]
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    return pack_binary(data, np.append(starts, len(data))).view(
        pa.large_string()
    ), np.searchsorted(starts, offsets)


def _score_pretokens(
    code_points: np.ndarray, lengths: np.ndarray, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's score and token count, building and scoring the pre-token trie level by level.

    Each node has a list of partial piece matches: a vocabulary trie state, plus the score and count before the piece.
    The first entry is the empty piece, so it holds the best score and count for the node itself.
    """
    starts = lengths_to_offsets(lengths)
    results = (np.zeros(len(lengths)), np.zeros(len(lengths), np.int64))
    active = np.arange(len(lengths))
    node = np.zeros(len(lengths), np.int64)
    depth = 0
    match_offsets, state, score, count = (
        np.array([0, 1]),
        np.zeros(1, np.int64),
        np.zeros(1),
        np.zeros(1, np.int64),
    )
    while len(active):
        node, node_keys = factorize(
            node << _CHARACTER_BITS | code_points[starts[active] + depth]
        )
        parent, code_point = np.divmod(node_keys.to_numpy(), 1 << _CHARACTER_BITS)
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_point, "right")
        fallback_score = score[match_offsets[parent]] + n_bytes * model.byte_score
        fallback_count = count[match_offsets[parent]] + n_bytes

        n_parent_matches = np.diff(match_offsets)[parent]
        child = parent_indices(n_parent_matches)
        match_idx = concat_ranges(match_offsets[parent], n_parent_matches)
        edge_keys = state[match_idx] << _CHARACTER_BITS | code_point[child]
        edge_idx = np.minimum(
            np.searchsorted(model.edges, edge_keys), len(model.edges) - 1
        )
        has_edge = model.edges[edge_idx] == edge_keys
        child = child[has_edge]
        match_idx = match_idx[has_edge]
        state, score, count = (
            model.targets[edge_idx[has_edge]],
            score[match_idx],
            count[match_idx],
        )

        candidate_score, best_score = score + model.scores[state], fallback_score.copy()
        np.maximum.at(best_score, child, candidate_score)
        best_count = np.where(
            best_score == fallback_score, fallback_count, np.iinfo(np.int64).max
        )
        is_best = candidate_score == best_score[child]
        np.minimum.at(best_count, child[is_best], count[is_best] + 1)

        child_offsets = np.searchsorted(child, np.arange(len(parent) + 1))
        match_offsets = child_offsets + np.arange(len(child_offsets))
        state, score, count = (
            np.insert(values, child_offsets[:-1], head)
            for values, head in ((state, 0), (score, best_score), (count, best_count))
        )

        depth += 1
        is_finished = lengths[active] == depth
        results[0][active[is_finished]], results[1][active[is_finished]] = (
            best_score[node[is_finished]],
            best_count[node[is_finished]],
        )
        active = active[~is_finished]
        node = node[~is_finished]
    return results
