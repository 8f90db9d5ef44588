"""Tests for the graph jobs against brute-force results."""

import pytest

from tallyhouse.analytics.networks import (
    community_audience_components,
    product_journey_rank,
)
from tests.support import assert_same_rows, make_records, write_snapshot


def test_communities_are_connected_only_through_shared_learners(spark, tmp_path):
    transactions = make_records(
        "learnerobjectid communityobjectid status",
        ("ann", "c3", "Success"),
        ("ann", "c3", "Success"),
        ("ann", "c2", "Success"),
        ("bo", "c3", "Success"),
        ("bo", "c1", "Success"),
        ("bo", "c4", "Failed"),
        ("c1", "c4", "Success"),
        (None, "c4", "Success"),
        (None, "c5", "Success"),
        ("cy", None, "Success"),
    )
    assert_same_rows(
        community_audience_components(
            spark, write_snapshot(tmp_path, raw_transaction=transactions)
        ),
        [
            ("c1", "c1", 3, 2),
            ("c2", "c1", 3, 2),
            ("c3", "c1", 3, 2),
            ("c4", "c4", 1, 1),
        ],
    )
