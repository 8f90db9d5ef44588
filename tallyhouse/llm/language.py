"""Language identification with a byte-level recurrent neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_sequences, to_numpy_mask, unpack_binary
from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    held_out,
    read_documents,
    sanitize_text,
)
from tallyhouse.llm.gru import PADDING, Network, init_network, predict, train

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"

# Texts are split into windows of this many bytes. The hidden state resets for each, so they can run in parallel.
_WINDOW_BYTES = 256
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_WINDOW, _TRAINING_LANES = 64, 96
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the documents not marked `held_out`, then predict the language of every document."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return identify_language(
        docs.select("doc_id", held_out().alias("held_out"), "text"), model
    ).drop("text")


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    excerpt_chars: int = 1000,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train the network on `text` and `lang`, using one excerpt from each of at most `max_examples` documents.

    The sample is balanced across languages and is the only data collected to the driver. Rows with a null language
    or no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    sample = _sample_excerpts(docs, max_examples, excerpt_chars).toArrow()
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = init_network(hidden_size, max(len(languages), 1), rng)
    if len(languages) > 1:
        train(
            network,
            _iter_training_batches(sample["text"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageModel(tuple(languages.tolist()) or (UNDETERMINED,), network)


def _sample_excerpts(
    docs: DataFrame, max_examples: int, excerpt_chars: int
) -> DataFrame:
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", sanitize_text().alias("text")
    )
    counts = labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it can't be a column of languages"
        )
    sample_rates = F.create_map(
        *chain(
            *(
                (F.lit(lang), F.lit(max_examples / len(counts) / count))
                for lang, count in counts
            )
        )
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    return (
        labelled.filter(
            (uniform_hash < sample_rates.cast("map<string, double>")[F.col("lang")])
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select("lang", F.substring("text", start, excerpt_chars).alias("text"))
        .orderBy(F.xxhash64("text"), "lang")
        .limit(max_examples)
    )


def _iter_training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = unpack_binary(texts)
    lengths = np.diff(offsets)
    weights = lengths / np.bincount(labels, lengths)[labels]
    while True:
        indices = rng.choice(len(texts), _TRAINING_LANES, p=weights / weights.sum())
        widths = np.minimum(lengths[indices], _TRAINING_WINDOW)
        starts = offsets[indices] + rng.integers(lengths[indices] - widths + 1)
        yield _build_padded_windows(data, starts, widths, _TRAINING_WINDOW), labels[
            indices
        ]


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    positions = np.arange(width)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.int16(PADDING),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_shares`, replacing any existing columns with those names.

    The model outputs language probabilities for every byte of `text`. `lang_pred` is the language with the highest
    mean probability (ties are broken alphabetically) and `score` is that mean. `lang_shares` is the fraction of bytes
    classified as each language, which helps detect mixed-language texts. A text that is null or has no letters gets
    ``und``, a score of 0 and empty shares. Rows are scored independently, so duplicate rows get the same result.
    """
    class_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> Columns:
        mean_probs, shares = _pool_predictions(texts, model.network)
        has_letter = to_numpy_mask(pc.match_substring_regex(texts, _LETTER_PATTERN))
        text_idx, lang_idx = np.nonzero(shares * has_letter[:, None])
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "lang_pred": class_names.take(
                np.where(has_letter, mean_probs.argmax(axis=1), len(class_names) - 1)
            ),
            "score": np.minimum(mean_probs.max(axis=1), 1) * has_letter,
            "lang_shares": pa.MapArray.from_arrays(
                offsets, class_names.take(lang_idx), shares[text_idx, lang_idx]
            ),
        }

    return add_columns_with_arrow(
        docs, predict_batch, _PREDICTION_SCHEMA, sanitize_text()
    )


def _pool_predictions(texts: pa.Array, network: Network) -> np.ndarray:
    """Return, per text and class, the mean byte probability and the fraction of bytes assigned to that class."""
    data, offsets = unpack_binary(texts)
    text_idx, starts, lengths = split_sequences(np.diff(offsets), _WINDOW_BYTES)
    n_classes = len(network.bias)
    totals = np.zeros((2, len(texts), n_classes))
    max_batch_size = min(_INFERENCE_BATCH_SIZE, 8 * _INFERENCE_BATCH_SIZE // n_classes)
    for batch in np.array_split(
        np.arange(len(text_idx)), max(-(-len(text_idx) // max_batch_size), 1)
    ):
        windows = _build_padded_windows(
            data,
            offsets[text_idx[batch]] + starts[batch],
            lengths[batch],
            _WINDOW_BYTES,
        )
        probabilities = predict(network, windows)
        is_valid = (windows != PADDING)[:, None]
        is_top_class = probabilities == probabilities.max(axis=1, keepdims=True)
        for total, by_position in zip(
            totals, (probabilities * is_valid, is_top_class & is_valid), strict=True
        ):
            np.add.at(
                total, text_idx[batch], by_position.sum(axis=0, dtype=np.float32).T
            )
    return totals / np.maximum(np.diff(offsets), 1)[:, None]
