"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

There is no built-in word list. The lexicon is learned from the labelled data, so it covers the same languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    held_out,
    read_documents,
    read_table,
    sanitize_text,
    stored_steps,
    iter_text_chunks,
)
from tallyhouse.llm.toxic_features import FEATURES, document_frequencies, features
from tallyhouse.llm.words import compute_minhashes, hash_shingles

_FOLDS = 5
_MINHASH_KEY_COUNT = 4
_TERM_COUNT_CHUNK_BYTES = 2 * 2**20

# A term's weight is how far it lifts the toxic rate from the prior towards 1, minus this many standard errors.
_WILSON_Z_SCORE = 3.0
_MIN_TERM_WEIGHT = 0.1

# Each leaf must hold at least 1% of the examples, to avoid overfitting to a few mislabelled ones.
_GBT_PARAMS = {
    "maxDepth": 3,
    "stepSize": 0.3,
    "minWeightFractionPerNode": 0.01,
    "maxBins": 128,
    "seed": 1,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A (`term`, `weight`) lexicon, boosted trees and a calibration model. Without trees, every text scores `prior`."""

    prior: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model, excluding the labels of `held_out` documents, and score every document."""
    docs = read_documents(spark, folder)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    return score_toxicity(
        docs.select("doc_id", held_out().alias("held_out"), "text"), model
    ).drop("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite `score` (the probability that `text` is toxic) and `predicted` (1 if score >= 0.5, else 0).

    Null text is treated as empty. Rows are scored independently, regardless of ID, and no shuffle is required.
    """
    nested_df = docs.drop("score", "predicted").select(
        F.struct("*").alias("row"), "text"
    )
    if model.trees is None:
        scored_df = nested_df.withColumn("prediction", F.lit(model.prior))
    else:
        features_df = _add_features(
            nested_df.withColumn("fold", F.lit(0)), [model.lexicon]
        )
        scored_df = model.calibration.transform(
            _add_raw_score(features_df, model.trees)
        )
    score = F.col("prediction")
    return scored_df.select(
        "row.*", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    n_trees: int = 12,
) -> ToxicityModel:
    """Train on at most `max_examples` documents that have a `toxic` label of 0 or 1 in `labels`.

    Only the lexicon is broadcast, and it has at most `max_terms` entries. Near-duplicates count as one example.
    Features come from out-of-fold lexicons to avoid target leakage, and one fold is held out from tree training for
    calibration. Null IDs and labels are ignored, and an ID with conflicting labels is treated as toxic. If either
    class is missing, the model predicts the prior (the fraction of toxic examples) for every text.
    """
    with stored_steps(docs.sparkSession, "toxicity") as scratch:
        sample_df = scratch.keep(_sample_labelled_docs(docs, labels, max_examples))
        examples_df = scratch.keep(
            _deduplicate_sample(sample_df).sortWithinPartitions("fold", "label")
        )
        class_counts = np.zeros((_FOLDS, 2), np.int64)
        for fold, label, count in (
            examples_df.groupBy("fold", "label").count().collect()
        ):
            class_counts[fold, label] = count
        prior = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.any(axis=0).all():
            return ToxicityModel(prior)

        *out_of_fold_lexicons, lexicon = _build_fold_lexicons(
            examples_df, prior, max_terms
        )
        features_df = scratch.keep(
            _add_features(examples_df, out_of_fold_lexicons).drop("text")
        )
        is_calibration_fold = F.col("fold") == 0
        use_holdout = class_counts[0].min() >= 10 and class_counts[1:].any(axis=0).all()
        classifier = GBTClassifier(maxIter=n_trees, **_GBT_PARAMS)
        gbt_model = classifier.fit(
            (
                features_df.filter(~is_calibration_fold) if use_holdout else features_df
            ).coalesce(1)
        )
        scored_df = _add_raw_score(
            features_df.filter(is_calibration_fold) if use_holdout else features_df,
            gbt_model,
        )
        return ToxicityModel(
            prior,
            lexicon,
            gbt_model,
            IsotonicRegression(featuresCol="raw_score").fit(scored_df),
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels_df = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )

    def compute_minhash_keys(texts: pa.Array) -> Columns:
        keys = compute_minhashes(*hash_shingles(texts, 5), _MINHASH_KEY_COUNT).ravel()
        return {"family": pa.FixedSizeListArray.from_arrays(keys, _MINHASH_KEY_COUNT)}

    return add_columns_with_arrow(
        labelled_df, compute_minhash_keys, "family array<long>", F.col("text")
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove near-duplicates by MinHash key, since all their words would otherwise appear predictive of their label."""
    deduplicated_df = sample_df.select("doc_id", "label", "family")
    for key_idx in range(_MINHASH_KEY_COUNT):
        row_number = F.row_number().over(
            Window.partitionBy("label", F.col("family")[key_idx]).orderBy("doc_id")
        )
        deduplicated_df = deduplicated_df.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
    fold = F.pmod(F.hash(F.col("family")[0]), F.lit(_FOLDS))
    return sample_df.join(F.broadcast(deduplicated_df), "doc_id", "left_semi").select(
        "text", "label", fold.alias("fold")
    )


def _count_terms(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(stream, _TERM_COUNT_CHUNK_BYTES):
        groups = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        for group in np.unique(groups):
            terms, counts = document_frequencies(chunk["text"].filter(groups == group))
            yield pa.record_batch(
                {"term": terms, "group": np.full(len(terms), group), "n_docs": counts}
            )


def _build_fold_lexicons(
    examples_df: DataFrame, prior: float, max_terms: int
) -> list[pa.Table]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon built from all folds."""
    term_counts_df = examples_df.mapInArrow(
        _count_terms, "term string, group int, n_docs long"
    )
    group_counts = [
        F.sum(F.when(F.col("group") == group, F.col("n_docs")).otherwise(0))
        for group in range(2 * _FOLDS)
    ]
    clean_counts = group_counts[0::2]
    toxic_counts = group_counts[1::2]
    totals_df = term_counts_df.groupBy("term").agg(
        F.array(
            *(sum(clean_counts) - fold_count for fold_count in (*clean_counts, 0))
        ).alias("clean"),
        F.array(
            *(sum(toxic_counts) - fold_count for fold_count in (*toxic_counts, 0))
        ).alias("toxic"),
    )
    top_terms = (
        totals_df.filter(F.col("toxic")[_FOLDS] > 1)
        .select(
            "term",
            F.zip_with(
                "toxic",
                "clean",
                lambda n_toxic, n_clean: _term_weight(n_toxic, n_clean, prior),
            ).alias("weights"),
        )
        .filter(F.array_max("weights") > 0)
        .orderBy(F.col("weights")[_FOLDS].desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FOLDS + 1)
    )
    return [
        pa.table({"term": top_terms["term"], "weight": fold_weights}).filter(
            fold_weights > 0
        )
        for fold_weights in weights.T
    ]


def _term_weight(n_toxic: Column, n_clean: Column, prior: float) -> Column:
    """Compute a term's weight from the Wilson lower bound on the toxic rate of the documents containing it."""
    total = n_toxic + n_clean
    margin = _WILSON_Z_SCORE * F.sqrt(
        F.try_divide(n_toxic * n_clean, total) + _WILSON_Z_SCORE**2 / 4
    )
    lift = (
        (n_toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)
        - prior
    ) / (1 - prior)
    return F.when(lift >= _MIN_TERM_WEIGHT, lift).otherwise(0.0)


def _add_features(df: DataFrame, lexicons: Sequence[pa.Table]) -> DataFrame:
    """Add the `features` vector column, using the lexicon for each row's `fold`."""
    broadcast_lexicons = df.sparkSession.sparkContext.broadcast(list(lexicons))

    def extract_features(texts: pa.Array, folds: pa.Array) -> Columns:
        matrix = np.empty((len(texts), len(FEATURES)))
        for fold in np.unique(folds):
            in_fold = folds.to_numpy() == fold
            lexicon = broadcast_lexicons.value[fold]
            matrix[in_fold] = features(
                texts.filter(in_fold),
                lexicon["term"].combine_chunks(),
                lexicon["weight"].to_numpy(),
            )
        return {
            "features": pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES))
        }

    features_df = add_columns_with_arrow(
        df, extract_features, "features array<double>", sanitize_text(), F.col("fold")
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _add_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).select(
        *features_df.columns, vector_to_array("probability")[1].alias("raw_score")
    )
