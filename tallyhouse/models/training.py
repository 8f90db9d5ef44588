"""Train a classifier on earlier examples, score later ones, and store the predictions and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.operators.ranks import compute_value_ranks
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**14
_MAX_ITERATIONS = 30


def fit_and_predict(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on `training_df` and add the `probability` of a true label to `scoring_df`.

    String and boolean features are treated as categorical, and numeric features should have roughly unit scale.
    Feature hashing needs no vocabulary, and null or unseen values have no effect. Duplicate examples are aggregated
    into one weighted row, so training iterates over distinct combinations only.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    with ScratchSpace(training_df.sparkSession, "training") as scratch:
        examples = scratch.keep(
            training_df.groupBy(
                *feature_cols, F.col(label_col).cast("double").alias("_label")
            ).count()
        )
        total, positives = examples.agg(
            sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("_label"))
        ).first()
        if positives in (0, total):
            log.warning(
                "the %d training examples don't show both outcomes of %s; predicting a constant",
                total,
                label_col,
            )
            return scoring_df.withColumn(
                "probability", F.lit((positives + 1) / (total + 2))
            )
        # A standard normal prior on each coefficient regularizes rare categories and weakens as the training set grows.
        model = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            regParam=1 / total,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ).fit(hasher.transform(examples))
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        *scoring_df.columns,
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def evaluate_classifier(scores: DataFrame, label_col: str) -> DataFrame:
    """Compute the example count, positive rate, mean predicted probability and ROC AUC.

    AUC is computed from the rank sum of the positives, treating probabilities equal to five decimal places as ties.
    """
    binned_scores = scores.select(
        F.lit(label_col).alias("label"),
        F.round("probability", 5).alias("grade"),
        F.col(label_col).cast("double").alias("positives"),
        "probability",
    )
    total = F.sum("ties")
    positives = F.sum("positives")
    rank_sum = F.sum(F.col("positives") * (F.col("below") + F.col("ties") / 2))
    return (
        compute_value_ranks(
            binned_scores,
            ["label"],
            "grade",
            sums=["positives", "probability"],
            few_values=True,
        )
        .groupBy("label")
        .agg(
            total.alias("examples"),
            (positives / total).alias("positive_share"),
            (F.sum("probability") / total).alias("mean_probability"),
            F.try_divide(
                rank_sum - positives * positives / 2, positives * (total - positives)
            ).alias("roc_area"),
        )
    )


def report_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Write a model's single row of metrics to the audit table ``<model_name>_quality`` and log it."""
    metrics_row = warehouse.replace(
        Layer.AUDIT, f"{model_name}_quality", metrics
    ).first()
    log.info(
        "quality of %s: %s",
        model_name,
        metrics_row.asDict() if metrics_row else "nothing to score",
    )


def publish_scores(
    warehouse: Warehouse, model_name: str, scores: DataFrame, label_col: str
) -> DataFrame:
    """Overwrite a classifier's report table with its scores, report evaluation metrics, and return the stored table."""
    report = warehouse.replace(Layer.REPORT, model_name, scores)
    report_model_metrics(warehouse, model_name, evaluate_classifier(report, label_col))
    return report
