"""Tests for GRU gradients and language identification on held-out text."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    init_network,
    predict,
)
from tallyhouse.llm.language import (
    identify_language,
    predicted_languages,
    train_language_model,
)
from tests.llm.corpora import collect_by_id, make_documents_df, generate_text
from tests.support import data_dir, make_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(weights.astype(np.float64) for weights in init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2], [3, 1], [2, PADDING], [1, PADDING]])
    labels = np.array([0, 1])

    def loss(weights):
        return -np.log(predict(weights, symbols)[:, labels, [0, 1]])[
            symbols != PADDING
        ].mean()

    for name, gradient in compute_gradients(network, symbols, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        if name == "embedding":
            step[:, :, PADDING] = 0
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predicts_language_of_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    labels = dict(
        read_table(spark, input_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = collect_by_id(predicted_languages(spark, input_dir))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert predictions.keys() == labels.keys() and {
        doc_id for doc_id in predictions if predictions[doc_id].held_out
    } == set(held_out_ids)
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(1)
    yy_vocabulary = ["øxy", "qüw", "jyxø", "wüh"]
    rows = [
        (
            (n, generate_text(rng, 30, yy_vocabulary), "yy")
            if n % 2
            else (n, generate_text(rng, 30), "xx")
        )
        for n in range(40)
    ]
    rows += [
        (50, None, "zz"),
        (51, "unlabelled", None),
        (None, generate_text(rng, 5), "xx"),
    ]
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows), steps=60)
    assert model.languages == ("xx", "yy")

    mixed_text = (
        f"{generate_text(rng, 50_000)} {generate_text(rng, 200_000, yy_vocabulary)}"
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 🙂"),
        (4, mixed_text),
        (None, "badeki"),
        (None, "badeki"),
    ]
    predictions = identify_language(
        make_documents_df(spark, texts, "score", "lang"), model
    ).collect()
    assert [(row.lang_pred, row.score, row.lang_shares) for row in predictions[:3]] == [
        ("und", 0.0, {})
    ] * 3
    assert predictions[3].lang_pred == "yy" and predictions[
        3
    ].lang_shares == pytest.approx({"xx": 0.25, "yy": 0.75}, abs=0.02)
    assert (
        predictions[4] == predictions[5]
        and predictions[4].lang_pred == "xx"
        and 0.5 < predictions[4].score <= 1
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_language(make_documents_df(spark, [(1, "word")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_documents_df(spark, []), model).isEmpty()
