"""Tests for rule-based URL filtering with a classifier fallback. All URLs are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.urls import ALLOW, BLOCK, UrlModel, classify_urls, train_url_model
from tests.support import get_final_plan, make_df

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "a.org/": ALLOW,
    "org/ab": BLOCK,
}
BLOCK_ALL_MODEL = UrlModel((0.0,), 1.0)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.Example.COM/en/a?b=/c#d": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://a.org/": ("example.com", "", None, BLOCK),
        "://a.org/ab": ("a.org", "/ab", "a.org/", ALLOW),
        "x://É.com:80/\n/": ("É.com:80", "/\n/", None, BLOCK),
        "http://com/" + "long" * 50_000: ("com", "/" + "long" * 50_000, "com/", ALLOW),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages_df = make_df(spark, "url string", zip([*expected] * 2)).withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    classified_df = classify_urls(pages_df, BLOCK_ALL_MODEL, RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert classified_df.collect() == [*expected.values()] * 2
    assert classify_urls(pages_df.limit(0), BLOCK_ALL_MODEL, {}).isEmpty()


def test_classifies_unseen_hosts_without_python_udf_or_shuffle(spark):
    blocked_by_keyword = {
        "casino": True,
        "pills": True,
        "garden": False,
        "museum": False,
        "school": False,
    }
    templates = ["https://{0}-{1}.example.org/p/7", "http://www.{1}.example.net/{0}/12"]

    def make_labelled_urls(names):
        return [
            (template.format(keyword, name), blocked_by_keyword[keyword])
            for template, keyword, name in product(templates, blocked_by_keyword, names)
        ]

    training_rows = make_labelled_urls(
        ["alba", "brio", "corvo", "dune", "elm", "fjord"]
    )
    model = train_url_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*training_rows, *training_rows, (None, True), ("http://a/", None)],
        ),
        buckets=4096,
    )
    held_out_rows = make_labelled_urls(["quill", "zeta"])
    pages_df = spark.range(1).select(
        F.explode(F.lit([url for url, _ in held_out_rows])).alias("url")
    )
    classified_df = classify_urls(pages_df, model, {})
    assert [row.verdict == BLOCK for row in classified_df.collect()] == [
        blocked for _, blocked in held_out_rows
    ]
    assert not any(
        operator in get_final_plan(classified_df)
        for operator in ("Python", "Arrow", "UDF", "Exchange")
    )


def test_training_requires_both_classes_and_rules_require_path(spark):
    with pytest.raises(ValueError, match="both"):
        train_url_model(make_df(spark, LABELLED_SCHEMA, []))
    with pytest.raises(ValueError, match="example.com"):
        classify_urls(
            make_df(spark, "url string", []), BLOCK_ALL_MODEL, {"example.com": BLOCK}
        )
