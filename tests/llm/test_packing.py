"""Tests that sequence packing preserves all tokens and matches a linear best-fit search."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import encoding
from tallyhouse.llm.encoding import Encoder, resolve_tokenizer_path
from tallyhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packed_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, make_df

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")


def reference_token_ids(texts, tokenizer_path=WORD_BPE):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


def sequence_lengths(packed_df):
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)))
def test_packer_selects_best_fit_bin(lengths):
    packer, free_space_by_bin = BestFitPacker(16), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space_by_bin.values() if space >= length),
            default=16,
        )
        bin_id, offset = packer.place(length)
        assert free_space_by_bin.get(bin_id, 16) == best_fit_space == 16 - offset
        free_space_by_bin[bin_id] = best_fit_space - length


def test_word_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(encoding, "_CACHE_ID_BYTES", 5000)
    encoder = Encoder(spark, WORD_BPE, by_word=True)
    rng = random.Random(10)
    texts = [
        "",
        *(
            f"{generate_text(rng, 150)} {edge_case}"
            for edge_case in EDGE_CASE_TEXTS * 2
        ),
    ]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(texts)


def test_packing_preserves_tokens_with_near_optimal_sequence_count(spark, tmp_path):
    rng = random.Random(11)
    texts = [generate_text(rng, int(rng.lognormvariate(4, 1.5))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, "the " * 300_000]
    packed_df = packed_pieces(
        spark, write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    )

    expected = []
    for doc_id, token_ids in enumerate(reference_token_ids(texts)):
        ids = np.array([*token_ids, 0], "<u4")
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, index, 2048 * index, len(piece), zlib.crc32(piece))
            for index, piece in enumerate(pieces)
        ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_documents_round_trip_through_multi_shard_packing(spark):
    rng = random.Random(12)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (rng.choice([None, 1, 2]), generate_text(rng, rng.randint(0, 12)))
        for _ in range(100)
    ] * 2 + [(3, None)]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows, "offset", "ids", "row"),
        Encoder(spark, tokenizer_path),
        capacity=64,
        end_id=50256,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=50)
    assert max(sequence_lengths(packed_df)) <= 64 and packed_df.first().row == "mine"

    unpacked = [
        (doc_id, ids.tolist())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)),
            strict=False,
        )
    ]
    encoded = reference_token_ids([text for _, text in rows], tokenizer_path)
    assert_same_rows(
        unpacked,
        [
            (doc_id, [*ids, 50256])
            for (doc_id, _), ids in zip(rows, encoded, strict=True)
        ],
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, "length long", [(8,), (9,), (None,)]), capacity=8)
