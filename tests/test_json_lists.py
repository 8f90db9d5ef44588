"""Tests for parsing JSON lists stored in string columns. The malformed JSON is synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.json_lists import (
    count_items,
    concat_field_values,
    classify_json_shape,
    parse_entries,
)
from tallyhouse.schemas import COUNTRY_PRICE
from tallyhouse.session import session_settings
from tests.support import evaluate_column_function

TWO_PRICES = '[{"country":"IN","currency":"INR","localiseBasePrice":true},{"country":"US","localiseBasePrice":false}]'

# Maps each input to its expected shape, entry count, and flattened countries, currencies and flags.
JSON_LIST_CASES = {
    TWO_PRICES: ("ARRAY", 2, "IN,US", "INR", "true,false"),
    '{"country":"SG","currency":"SGD","localiseBasePrice":false}': (
        "OBJECT",
        1,
        "SG",
        "SGD",
        "false",
    ),
    '{"country":"SG","localiseBasePrice":"true"}': ("OBJECT", 1, "SG", "", ""),
    '[{"localiseBasePrice":"true","country":"SG"},{"Country":"US"}]': (
        "ARRAY",
        2,
        "SG",
        "",
        "",
    ),
    '[{"country":"IN"}] and more\ntext': ("ARRAY", 1, "IN", "", ""),
    "[]": ("ARRAY", 0, "", "", ""),
    **dict.fromkeys(
        ["{}", '{"other":1}', "{bad}", '{"country":"IN",bad}'],
        ("OBJECT", 1, "", "", ""),
    ),
    **dict.fromkeys(
        ["[{bad}]", "[3,4]", '[{"country":"a]b"},{"coun'], ("ARRAY", None, "", "", "")
    ),
    **dict.fromkeys(
        [" []", '[{"country":"IN"},\n{}]', '{"country":\n"IN"}'],
        ("OTHER", None, "", "", ""),
    ),
    **dict.fromkeys(['{"country":"IN"', "prose", ""], ("OTHER", None, "", "", "")),
    None: ("MISSING", None, "", "", ""),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_entry_lists_are_classified_counted_and_flattened(spark):
    def summarize_json(json_col):
        entries = parse_entries(json_col, COUNTRY_PRICE)
        return F.struct(
            classify_json_shape(json_col),
            F.array_size(entries),
            *(concat_field_values(entries, f) for f in COUNTRY_PRICE.names)
        )

    actual = evaluate_column_function(spark, summarize_json, JSON_LIST_CASES)
    assert {
        text: tuple(fields.values()) for text, fields in actual.items()
    } == JSON_LIST_CASES


def test_count_items_ignores_status_and_formatting(spark):
    cases = {
        '[{"completionStatus":"COMPLETED"},{"completionStatus":"MISSED"}]': 2,
        ' [\n {"index": 0},\n {"index": "first"}\n]': 2,
        ' {"index":0}': 1,
        "[]": 0,
        **dict.fromkeys(["prose", "", None], -1),
    }
    assert evaluate_column_function(spark, count_items, cases) == cases


def test_count_items_treats_truncated_json_as_unparseable(spark):
    valid_json = (
        '[{"itemObjectId":"a","index":0},{"completionStatus":"MISSED","index":12}]'
    )
    assert set(
        evaluate_column_function(
            spark, count_items, [valid_json[:end] for end in range(len(valid_json))]
        ).values()
    ) == {-1}
