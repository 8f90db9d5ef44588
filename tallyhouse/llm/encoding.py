"""Batch-encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    factorize,
    is_first_occurrence,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.words import NOT_SPACE, find_words

_ENCODE_BATCH_SIZE = 256

# Each Python worker's word cache uses at most 64 MB for slots and about 32 MB for token ids.
_CACHE_SLOT = np.dtype([("hash", "u8"), ("start", "i4"), ("count", "i4")])
_CACHE_SLOTS = 2**22
_CACHE_ID_BYTES = 2**25

type Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path of `filename` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """A tokenizer that is read from a local file once and broadcast to the tasks that use it.

    Set `by_word` only if the tokenizer drops whitespace and encodes each whitespace-separated word independently.
    Workers then cache each word's token ids, keyed by a 64-bit hash, which gives the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of all texts and each text's token count. Adds no special tokens."""
        # Workers reuse their copy of a broadcast value across tasks, so the tokenizer and cache stored in it persist.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            # Arrow's pool retains memory freed by earlier tasks, which neither the tokenizer nor the cache can use.
            pa.default_memory_pool().release_unused()
            encode = partial(_tokenize, _load_tokenizer(worker_state["definition"]))
            worker_state["encode"] = (
                _WordCache(encode).encode if self._by_word else encode
            )
        return worker_state["encode"](texts)


def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    batches = batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64, len(ids)
    )


class _WordCache:
    """A direct-mapped cache of token ids by word. A slot collision evicts the existing entry."""

    def __init__(self, tokenize: Callable[[pa.Array], Encoded]) -> None:
        self._tokenize = tokenize
        self._slots = np.zeros(_CACHE_SLOTS, _CACHE_SLOT)
        self._ids = bytearray()

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self._ids) > _CACHE_ID_BYTES:
            self._slots[:], self._ids = 0, bytearray()
        words = find_words(texts, NOT_SPACE)
        word_ids, unique_hashes = factorize(words.hashes())
        hashes = unique_hashes.to_numpy()
        slots = hashes.view(np.int64) & (_CACHE_SLOTS - 1)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        ids, counts = self._tokenize(
            words.strings_at(np.flatnonzero(is_first_occurrence(word_ids))[misses])
        )
        starts = len(self._ids) // ids.itemsize + lengths_to_offsets(counts)[:-1]
        self._slots[slots[misses]] = entries[misses] = np.rec.fromarrays(
            [hashes[misses], starts, counts], _CACHE_SLOT
        )
        self._ids += ids.tobytes()

        word_entries = entries.take(word_ids)
        all_ids = np.frombuffer(self._ids, np.uint32).take(
            concat_ranges(word_entries["start"], word_entries["count"])
        )
        return all_ids, segment_sums(word_entries["count"], words.offsets)
