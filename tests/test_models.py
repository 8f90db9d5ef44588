"""Tests for model quality on held-out data, data leakage past the cutoff, and small or empty inputs."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tallyhouse.models import classifiers
from tallyhouse.models.forecast import forecast_series, revenue_forecast
from tallyhouse.models.recommendations import folder_recommendations
from tallyhouse.models.segments import learner_segments
from tallyhouse.sources.warehouse import Layer
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_records,
    collect_rows,
    select_rows,
    write_snapshot,
)

# Maps each classifier to its table, the query for the examples it must score, and its minimum ROC AUC.
CLASSIFIERS = {
    classifiers.challenge_completion_model: (
        "challenge_completion",
        "later_participants",
        0.6,
    ),
    classifiers.payment_failure_model: ("payment_failure", "later_attempts", 0.7),
    classifiers.free_to_paid_propensity: (
        "free_to_paid_propensity",
        "free_learners",
        0.65,
    ),
}


def roc_auc(labels, probabilities):
    pairwise_diffs = np.subtract.outer(probabilities[labels], probabilities[~labels])
    return np.mean(pairwise_diffs > 0) + np.mean(pairwise_diffs == 0) / 2


def test_payment_failure_model_does_not_leak_labels_after_cutoff(spark, tmp_path):
    def predict_risks(holdout_status):
        attempts = [
            {**row, "transactioncreatedat": time, "status": status}
            for row in generate_messy_tables()["raw_transaction"]
            for time, status in [
                ("2024-06-01", row["status"]),
                ("2025-06-01", holdout_status),
            ]
        ]
        scores = classifiers.payment_failure_model(
            spark, write_snapshot(tmp_path / holdout_status, raw_transaction=attempts)
        )
        return sorted(row[-1] for row in collect_rows(scores))

    assert predict_risks("Failed") == pytest.approx(predict_risks("Success"), abs=1e-6)


@pytest.mark.parametrize(
    "amounts", [[], [5, 5], [5, 5, 20, 90], [1] * 40 + [2, 3, 4, 5, 6]]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, amounts):
    payments = [
        (f"l{i}", "Success", "2024-01-01", str(amount))
        for i, amount in enumerate(amounts)
    ]
    columns = "learnerobjectid status transactioncreatedat amount_paid"
    learners = collect_rows(
        learner_segments(
            spark,
            write_snapshot(tmp_path, raw_transaction=make_records(columns, *payments)),
        )
    )
    assert len({row[-2:] for row in learners}) == len(set(amounts))
    assert {row[-1] for row in learners} == set(range(min(len(set(amounts)), 5)))


def split_holdings_at_cutoff(snapshot_dir):
    before_cutoff = defaultdict(set)
    after_cutoff = defaultdict(set)
    for learner, folder_id, acquired_at in select_rows(
        snapshot_dir, "*", "folder_holdings"
    ):
        (before_cutoff if acquired_at < datetime(2025, 4, 1) else after_cutoff)[
            learner
        ].add(folder_id)
    return before_cutoff, after_cutoff


@pytest.mark.parametrize("data", ["realistic", "messy", "empty"])
def test_recommendations_exclude_owned_folders_and_beat_popularity_baseline(
    spark, request, warehouse, data
):
    snapshot_dir = request.getfixturevalue(data)
    before_cutoff, after_cutoff = split_holdings_at_cutoff(snapshot_dir)
    folder_counts = Counter(
        folder_id for owned in before_cutoff.values() for folder_id in owned
    )
    most_popular = sorted(
        folder_counts, key=lambda folder_id: (-folder_counts[folder_id], folder_id)
    )
    recommendations = defaultdict(list)
    for learner, *recommendation in sorted(
        collect_rows(folder_recommendations(spark, snapshot_dir, warehouse))
    ):
        recommendations[learner].append(recommendation)

    assert recommendations.keys() <= before_cutoff.keys()
    hits = baseline_hits = 0
    for learner, owned in before_cutoff.items():
        eligible = [folder_id for folder_id in most_popular if folder_id not in owned]
        ranks, recommended_ids, scores = (
            [row[index] for row in recommendations[learner]] for index in range(3)
        )
        assert ranks == list(range(1, len(eligible[:5]) + 1))
        assert len(set(recommended_ids) & set(eligible)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += bool(after_cutoff[learner] & set(recommended_ids))
        baseline_hits += bool(after_cutoff[learner] & set(eligible[:5]))
    assert_same_rows(
        warehouse.read(Layer.AUDIT, "folder_recommendations_quality"),
        [(hits, baseline_hits)],
    )
    if data == "realistic":
        assert hits >= 1.5 * baseline_hits > 0


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = Random(1)
    community_by_folder = {f"f{i:02d}": f"c{i % 7 % 4}" for i in range(40)}
    folders_by_learner = {
        f"l{size}": rng.sample(sorted(community_by_folder), size)
        for size in (1, 2, 3, 5, 8, 13, 21, 37, 40)
    }
    grants = [
        (learner, folder_id, community_by_folder[folder_id], "2024")
        for learner, owned in folders_by_learner.items()
        for folder_id in owned
    ]
    folder_counts = Counter(grant[1] for grant in grants)
    community_counts = Counter(grant[2] for grant in grants)

    expected = []
    for learner, owned in folders_by_learner.items():
        affinity = Counter(community_by_folder[folder_id] for folder_id in owned)
        scores = {
            folder_id: max(
                affinity[community]
                * (folder_counts[folder_id] / community_counts[community]),
                len(owned) * (folder_counts[folder_id] / len(grants)),
            )
            for folder_id, community in community_by_folder.items()
        }
        ranked = sorted(
            scores.keys() - owned,
            key=lambda folder_id: (
                -scores[folder_id],
                -folder_counts[folder_id],
                folder_id,
            ),
        )
        expected += [
            (learner, rank, folder_id, scores[folder_id])
            for rank, folder_id in enumerate(ranked[:5], 1)
        ]
    columns = "learnerobjectid folderobjectid communityobjectid createdat"
    snapshot_dir = write_snapshot(
        tmp_path, folder_access=make_records(columns, *grants)
    )
    assert_same_rows(folder_recommendations(spark, snapshot_dir), expected)


def test_forecast_extrapolates_trend_and_ignores_data_after_cutoff(spark, tmp_path):
    start = date(2024, 1, 1)
    trend_rows = [
        ("EVENT", str(start + timedelta(day)), str(1_000 + day), "Success")
        for day in range(517)
    ]
    after_cutoff = [
        (product_type, "2025-06-01", "99999", "Success")
        for product_type in ("EVENT", "FOLDER")
    ]
    transactions = make_records(
        "purchasetype transactioncreatedat amount_paid status",
        *trend_rows,
        *after_cutoff,
    )
    forecast = sorted(
        collect_rows(
            revenue_forecast(
                spark, write_snapshot(tmp_path, raw_transaction=transactions)
            )
        )
    )
    assert [row[:2] for row in forecast] == [
        ("EVENT", date(2025, 6, day)) for day in range(1, 31)
    ]
    assert [row[-1] for row in forecast] == pytest.approx(
        [1_517 + day for day in range(30)], rel=0.005
    )


def test_forecast_beats_seasonal_naive_baseline_on_low_noise_slowing_growth(spark):
    revenue = {
        day: (1e6 - (day - 100) ** 2) * (1.3 if day % 7 < 2 else 0.9)
        for day in range(-517, 30)
    }
    daily_rows = [("EVENT", day, amount, 100_000) for day, amount in revenue.items()]
    result = forecast_series(
        make_df(
            spark,
            "product_type string, day int, revenue double, payments long",
            daily_rows,
        )
    )
    actual, forecast, last_week = np.array(
        collect_rows(result.select("revenue", "forecast_revenue", "last_week_revenue"))
    ).T
    assert ((forecast - actual) ** 2).sum() < ((last_week - actual) ** 2).sum() / 2
