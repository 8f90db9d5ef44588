"""Feature extraction for the toxicity classifier: a small dense vector of rates, mostly from a weighted lexicon."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    is_run_start,
    factorize,
    to_numpy_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from tallyhouse.llm.words import NOT_SPACE, find_words

# Minimum weight per tier. A lexicon entry counts towards every tier whose threshold it meets.
_TIERS = {"weak": 0.0, "medium": 0.25, "strong": 0.6}

FEATURES = (
    *(f"{tier}_{metric}" for tier in _TIERS for metric in ("words", "density")),
    "total_weight",
    "weight_density",
    "top_weight",
    "second_weight",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "n_words",
)

# English, German, French and Spanish pronouns. "du" and "te" are excluded as common words in the other languages.
_SECOND_PERSON = "you your yours yourself you're u dich dir dein deine euch tu toi vous votre tú usted ustedes".split()

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|\pL[._-]\pL[._-]\pL"
# Map leetspeak characters back to letters, and remove separators inserted between letters.
_DEOBFUSCATION_MAP = dict(zip("013457@$!", "oieastasi", strict=True)) | dict.fromkeys(
    "._-", ""
)

_COUNTED_CHARACTERS = {
    "capital": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamation": "!?",
}

_STEM_LENGTHS = range(3, 9)
_STEM_MARK = " *"


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens: `numbers` indexes the distinct surface forms in `written`, normalized in `plain`."""

    numbers: np.ndarray
    offsets: np.ndarray
    written: pa.Array
    plain: pa.Array
    is_obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = find_words(texts, NOT_SPACE)
        form_ids, surface_forms = factorize(words.strings())
        normalized = pc.utf8_trim(pc.utf8_lower(surface_forms), _PUNCTUATION).cast(
            pa.string()
        )
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = normalized.filter(is_obfuscated)
        for symbol, replacement in _DEOBFUSCATION_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, replacement)
        normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
        return cls(
            form_ids,
            words.offsets,
            surface_forms,
            normalized,
            to_numpy_mask(is_obfuscated),
        )

    def total(self, form_values: np.ndarray) -> np.ndarray:
        """Sum `form_values`, which has one value per surface form, over the tokens of each text."""
        return segment_sums(form_values[self.numbers], self.offsets)


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (word indices, terms), where the terms are each full word and its prefix stems, such as ``idio *``."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths > length) for length in (0, *_STEM_LENGTHS)]
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.take(indices), 0, length), _STEM_MARK, ""
        )
        for indices, length in zip(word_indices[1:], _STEM_LENGTHS, strict=True)
    ]
    return np.concatenate(word_indices), pa.concat_arrays(
        [words.take(word_indices[0]), *stems]
    )


def document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and the number of texts containing each."""
    tokens = _Tokens.of(texts)
    form_to_word, words = factorize(tokens.plain)
    term_to_word, terms = _extract_terms(words)
    term_ids, distinct_terms = factorize(terms)
    term_ids_by_word = term_ids[np.argsort(term_to_word, kind="stable")]
    n_terms = np.bincount(term_to_word, minlength=len(words))

    text_word_pairs = pc.unique(
        parent_indices(np.diff(tokens.offsets)) << 32 | form_to_word[tokens.numbers]
    ).to_numpy()
    text_ids, word_ids = np.divmod(text_word_pairs, 2**32)
    text_term_pairs = (
        np.repeat(text_ids, n_terms[word_ids]) << 32
        | term_ids_by_word[
            concat_ranges(lengths_to_offsets(n_terms)[word_ids], n_terms[word_ids])
        ]
    )
    return distinct_terms, np.bincount(
        pc.unique(text_term_pairs).to_numpy() % 2**32, minlength=len(distinct_terms)
    )


def features(texts: pa.Array, terms: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute one row of `FEATURES` per text. A word's weight is the maximum lexicon weight of its terms."""
    tokens = _Tokens.of(texts)
    form_to_word, words = factorize(tokens.plain)
    term_to_word, word_terms = _extract_terms(words)
    word_weights = np.zeros(len(words))
    np.maximum.at(
        word_weights,
        term_to_word,
        np.append(weights, 0.0)[pc.index_in(word_terms, terms).fill_null(-1)],
    )
    form_weights = word_weights[form_to_word]

    hits = np.flatnonzero((form_weights > 0)[tokens.numbers])
    text_ids = np.searchsorted(tokens.offsets, hits, "right") - 1
    hit_weights = form_weights[tokens.numbers[hits]]
    word_ids = form_to_word[tokens.numbers[hits]]
    ranked = np.lexsort((word_ids, -hit_weights, text_ids))
    ranked = ranked[is_run_start(text_ids[ranked], word_ids[ranked])]
    ranks = concat_ranges(0, np.bincount(text_ids[ranked]))

    n_words = np.maximum(np.diff(tokens.offsets), 1)
    columns = {
        "n_words": np.diff(tokens.offsets),
        "total_weight": np.bincount(text_ids[ranked], hit_weights[ranked], len(texts)),
    }
    # Random matches grow linearly with text length, and their standard deviation with its square root.
    columns["weight_density"] = columns["total_weight"] / np.sqrt(n_words)
    for tier, min_weight in _TIERS.items():
        columns[f"{tier}_words"] = np.bincount(
            text_ids[ranked], hit_weights[ranked] >= min_weight, len(texts)
        )
        columns[f"{tier}_density"] = (
            np.bincount(text_ids, hit_weights >= min_weight, len(texts)) / n_words
        )
    for rank, name in enumerate(("top_weight", "second_weight")):
        columns[name] = np.bincount(
            text_ids[ranked], hit_weights[ranked] * (ranks == rank), len(texts)
        )

    is_second_person = to_numpy_mask(pc.is_in(tokens.plain, pa.array(_SECOND_PERSON)))
    pronoun_positions = np.flatnonzero(is_second_person[tokens.numbers])
    distance = _distance_to_nearest(
        pronoun_positions, hits, tokens.offsets[text_ids], tokens.offsets[text_ids + 1]
    )
    is_all_caps = to_numpy_mask(pc.utf8_is_upper(tokens.written)) & (
        pc.utf8_length(tokens.plain).to_numpy() > 1
    )
    data, form_offsets = unpack_binary(tokens.written)
    n_bytes = np.maximum(tokens.total(np.diff(form_offsets)), 1)
    for name, characters in _COUNTED_CHARACTERS.items():
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        columns[f"{name}_rate"] = (
            tokens.total(segment_sums(byte_mask[data], form_offsets)) / n_bytes
        )
    columns |= {
        "second_person_rate": tokens.total(is_second_person) / n_words,
        "second_person_proximity": np.bincount(
            text_ids, hit_weights / (1 + distance), len(texts)
        ),
        "shouted_rate": tokens.total(is_all_caps) / n_words,
        "obfuscation_rate": tokens.total(tokens.is_obfuscated) / n_words,
        "obfuscated_hits": np.bincount(
            text_ids, tokens.is_obfuscated[tokens.numbers[hits]], len(texts)
        ),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from each position to the nearest target in the same text, or infinity if there is none."""
    padded_targets = np.concatenate(([-np.inf], targets, [np.inf]))
    next_idx = np.searchsorted(padded_targets, positions)
    before = padded_targets[next_idx - 1]
    after = padded_targets[next_idx]
    before[before < starts], after[after >= ends] = -np.inf, np.inf
    return np.minimum(positions - before, after - positions)
