"""URL filtering for web pages: explicit allow and block rules, with a trained classifier as the fallback.

Classification is a single projection of built-in SQL functions with no shuffle, so hot hosts cause no data skew.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression over hashed character n-grams, with one weight per hash bucket."""

    weights: tuple[float, ...]
    intercept: float

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        # Pass the weights as JSON so they reach the JVM in one call, where they are constant-folded.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        margin = F.aggregate(
            _extract_ngrams(host, path),
            F.lit(self.intercept),
            lambda acc, ngram: acc
            + weights[F.pmod(F.hash(ngram), F.lit(len(self.weights)))],
        )
        return 1 / (1 + F.exp(-margin))


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract `host` (ASCII-lowercased) and `path`. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _extract_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct host and path n-grams as longs, which `hash` and MLlib's HashingTF bucket identically."""

    def hash_ngrams(text: Column, component: str) -> Column:
        padded = F.concat(
            F.lit("^"), F.regexp_replace(F.lower(text), "[0-9]+", "0"), F.lit("$")
        )
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in _NGRAM_LENGTHS
            )
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(component), ngram))

    return F.array_union(hash_ngrams(host, "host"), hash_ngrams(path, "path"))


def train_url_model(
    labelled_df: DataFrame,
    buckets: int = 2**14,
    regularization: float = 0.003,
    max_examples: int = 100_000,
) -> UrlModel:
    """Fit the classifier to at most `max_examples` distinct rows of `url` and the boolean `blocked`.

    Rows with a null in either column are ignored. Raises ValueError unless both classes are present. Each optimizer
    iteration is a Spark job, so the bounded sample is coalesced to one partition regardless of shuffle settings.
    """
    examples_df = (
        labelled_df.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "label")
        .limit(max_examples)
        .coalesce(1)
        .select(
            "label",
            _extract_ngrams(**extract_host_and_path(F.col("url"))).alias("grams"),
        )
    )
    if examples_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError("training needs both blocked and allowed URLs")
    features_df = HashingTF(
        numFeatures=buckets, inputCol="grams", outputCol="features"
    ).transform(examples_df)
    lr_model = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=30, tol=1e-4
    ).fit(features_df)
    return UrlModel(
        tuple(lr_model.coefficients.toArray().round(5).tolist()), lr_model.intercept
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite the columns `host`, `path`, `rule`, `verdict` and `block_score` for each `url`.

    `rules` maps ``host/path`` to ``allow`` or ``block``. A rule matches by path prefix on its host and all subdomains.
    The longest matching rule takes precedence, with ties broken by the longer host. If no rule matches, a URL is
    blocked when its score is at least `threshold`. A null or malformed URL is scored as an empty host and path. Rows
    are classified independently.
    """
    if invalid_rules := [
        rule
        for rule, verdict in rules.items()
        if "/" not in rule or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"rules must map host/path to {ALLOW} or {BLOCK}: {', '.join(invalid_rules)}"
        )
    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    matched_rule = F.coalesce(
        *(F.when(_matches_rule(rule), rule) for rule in rules_by_priority),
        F.lit(None).cast("string"),
    )
    is_blocked_by_rule = F.col("rule").isin(
        [rule for rule in rules if rules[rule] == BLOCK]
    )
    is_blocked = F.when(
        F.col("rule").isNull(), F.col("block_score") >= threshold
    ).otherwise(is_blocked_by_rule)
    return (
        pages.withColumns(extract_host_and_path(F.col("url")))
        .withColumns(
            {
                "rule": matched_rule,
                "block_score": model.block_score(F.col("host"), F.col("path")),
            }
        )
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
        "path"
    ).startswith(slash + path)
