"""Tests for parsing exported strings as timestamps, numbers and booleans. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.values import clip_time, parse_as, read_time
from tallyhouse.schemas import ColumnKind
from tallyhouse.session import session_settings
from tests.support import evaluate_column_function

PARSING_CASES = {
    ColumnKind.TIME: {
        "2024-03-05T10:11:12.345Z": datetime(2024, 3, 5, 10, 11, 12, 345000),
        " 2024-03-05 10:11:12 UTC ": datetime(2024, 3, 5, 10, 11, 12),
        "2024-03-05T01:00:00+05:30": datetime(2024, 3, 4, 19, 30),
        "2024-03-05T10:11:12": datetime(2024, 3, 5, 10, 11, 12),
        "2024-03-05": datetime(2024, 3, 5),
        "2024": datetime(2024, 1, 1),
        "0001-01-01": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "2024-02-30",
                "27/03/2024",
                "Wed Mar 06 2024 10:00:00",
                "1709633472",
                "170963",
            ]
        ),
        **dict.fromkeys(["10:30", "now", "", None]),
    },
    ColumnKind.NUMBER: {
        "19.99": 19.99,
        " -5 ": -5.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5E2": 150.0,
        **dict.fromkeys(
            ["$5", "1,200.00", "9,99", "NaN", "Infinity", "5d", "0x1p3", ".", "", None]
        ),
    },
    ColumnKind.WHOLE: {
        "12.5": 12,
        "-4.99": -4,
        " +7 ": 7,
        "-.5": 0,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483648", "1,200", "12.5.1", "many", "", None]),
    },
    ColumnKind.FLAG: {
        **dict.fromkeys(["true", "T", " Yes ", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys(["x", "2", "1.0", "", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parsing_is_independent_of_ansi_mode(spark, kind, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_column_function(
                spark, lambda text: parse_as(kind, text), PARSING_CASES[kind]
            )
            == PARSING_CASES[kind]
        )


def test_parses_five_digit_years(spark):
    text = "+20246-01-02T00:00:00Z"
    assert evaluate_column_function(
        spark, lambda text: F.year(read_time(text)), [text]
    ) == {text: 20246}


def test_clip_time_clamps_to_inclusive_bounds_and_preserves_null(spark):
    expected = {
        "2100-01-01 00:00:00": datetime(2100, 1, 1),
        "2100-01-01 00:00:01": datetime(2100, 1, 1),
        "+20246-01-02": datetime(2100, 1, 1),
        "2024-03-05": datetime(2024, 3, 5),
        "0001-01-01": datetime(1900, 1, 1),
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda text: clip_time(read_time(text)), expected
        )
        == expected
    )
