"""Vectorized tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

# Lookup tables marking which UTF-8 bytes are part of a word. Both include all non-ASCII characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as spans of `data`. Text `i` contains words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as a string array."""
        return pack_binary(
            self.data[self.inside], lengths_to_offsets(self.lengths)
        ).view(pa.large_string())

    def strings_at(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        lengths = self.lengths[indices]
        return pack_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _BYTE_PREFIX_MASKS[
                np.minimum(self.lengths[word_indices] - byte_offsets, 8)
            ]
        )
        blocks = mix64(blocks + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO)
        hashes[long_indices] += np.add.reduceat(
            blocks, lengths_to_offsets(extra_block_counts)[:-1]
        )
        hashes += self.lengths.view(np.uint64)
        return hashes


def find_words(texts: pa.Array, alphabet: bytes) -> WordSpans:
    """Tokenize texts into maximal runs of bytes in `alphabet`. The texts must not be null."""
    delimited = pc.binary_join_element_wise(
        pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
    )
    data, text_offsets = unpack_binary(delimited)
    padded = data.tobytes() + b" " * 8
    word_mask = np.frombuffer(padded.translate(alphabet), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    return WordSpans(
        np.frombuffer(padded, np.uint8),
        word_mask,
        starts,
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def extract_normalized_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts for deduplication, lowercasing them and dropping ASCII punctuation."""
    return find_words(pc.utf8_lower(texts), ALPHANUMERIC)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each shingle of `shingle_size` normalized words, and the shingle count per text.

    A text with fewer words yields a single shingle, or none if it has no words.
    """
    words = extract_normalized_words(texts)
    padding = shingle_size - 1
    word_counts = words.counts
    padded_hashes = np.zeros(len(words.starts) + padding * (len(texts) + 1), np.uint64)
    padded_hashes[
        np.arange(len(words.starts)) + padding * parent_indices(word_counts)
    ] = words.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    return (
        mix64(
            rolling_hashes[
                concat_ranges(
                    words.offsets[:-1] + padding * np.arange(len(texts)), shingle_counts
                )
            ]
        ),
        shingle_counts,
    )


def compute_minhashes(
    hashes: np.ndarray, counts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute the MinHash signature of each hash sequence using fixed permutations. Empty sequences get zeros."""
    values = hashes.astype(np.uint32) | 1
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(counts), num_permutations), np.uint32)
    for column, multiplier in enumerate(
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        signatures[non_empty, column] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return signatures
