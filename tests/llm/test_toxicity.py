"""Tests that the toxicity classifier learns from labels alone. All toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.toxic_features import FEATURES, document_frequencies, features
from tallyhouse.llm.toxicity import (
    remove_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, data_dir, make_df


def test_extracts_features_from_short_text():
    texts = pa.array(["fine, you", "GLORP! you z0nkers glorp", ""])
    feature_matrix = features(
        texts, pa.array(["glorp", "zonk *"]), np.array([0.9, 0.5])
    )
    assert dict(zip(FEATURES, feature_matrix[1], strict=True)) == pytest.approx(
        {
            "weak_words": 2,
            "weak_density": 3 / 4,
            "medium_words": 2,
            "medium_density": 3 / 4,
            "strong_words": 1,
            "strong_density": 2 / 4,
            "total_weight": 1.4,
            "weight_density": 1.4 / 2,
            "top_weight": 0.9,
            "second_weight": 0.5,
            "second_person_rate": 1 / 4,
            "second_person_proximity": 0.9 / 2 + 0.5 / 2 + 0.9 / 3,
            "capital_rate": 5 / 21,
            "shouted_rate": 1 / 4,
            "punctuation_rate": 1 / 21,
            "exclamation_rate": 1 / 21,
            "obfuscation_rate": 1 / 4,
            "obfuscated_hits": 1,
            "n_words": 4,
        }
    )
    assert not feature_matrix[2].any()


def test_document_frequencies_count_each_term_once_per_document():
    terms, counts = document_frequencies(pa.array(["Zonk zonk, zonks", "zonk", ""]))
    assert dict(zip(terms.to_pylist(), counts, strict=True)) == {
        "zonk": 2,
        "zonks": 1,
        "zon *": 2,
        "zonk *": 1,
    }


def test_classifies_held_out_documents_with_calibrated_scores(spark):
    input_dir = data_dir("sf0.1")
    held_out_df = (
        toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    scores, predictions, labels = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (
        predictions[labels == 1].mean() > 0.85
        and labels[predictions == 1].mean() > 0.95
    )
    assert (
        scores.mean() == pytest.approx(labels.mean(), abs=0.015)
        and np.mean((scores - labels) ** 2) < 0.02
    )


def test_detects_obfuscated_and_trailing_toxic_terms_and_scores_edge_case_rows(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, rng.randint(0, 60)) + " glorp" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (400, 0),
        (999, 1),
    ]
    training_df = make_documents_df(
        spark, [*rows, rows[0], (400, None), (None, "glorp")], "label", "fold"
    )
    model = train_toxicity_model(
        training_df, make_df(spark, "doc_id long, toxic int", labels), n_trees=3
    )

    clean_rows = [
        (1, generate_text(rng, 30)),
        (1, "badeki"),
        (1, "badeki"),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    toxic_rows = [
        (2, "badeki GL0RP!"),
        (3, "g.l.o.r.p"),
        (4, generate_text(rng, 200_000) + " glorp" * 8000),
    ]
    docs_df = make_documents_df(
        spark, clean_rows + toxic_rows, "score", "features", "prediction"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(clean_rows) + [1] * len(
        toxic_rows
    )
    assert all(0 <= row.score <= 1 and row.features == "mine" for row in scored_rows)
    assert_same_rows(
        remove_toxic(docs_df, model), [(*row, *["mine"] * 3) for row in clean_rows]
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
