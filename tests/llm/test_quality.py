"""Tests that quality metrics match a Python reference and that policies and ablations use the failure bitmask."""

import random
import re
from collections import Counter

from tallyhouse.llm.quality import (
    RULES,
    STRICT_POLICY,
    apply_policy,
    rule_mask,
    compare_policies,
    compute_quality_metrics,
    quality_verdicts,
    compute_rule_ablations,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, make_df


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_metrics_match_reference(spark, tmp_path):
    rng = random.Random(8)
    fragments = ["a", "é#", "<b>", "A", "\n", "\n\n", "\r\n", "\t", *VOCABULARY]
    texts = [
        generate_text(rng, rng.randint(0, 200), fragments[: rng.randint(1, 30)])
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(rng, 200_000, fragments[:80]),
    ]
    result_df = quality_verdicts(
        spark, write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    )
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_sets_distinct_bit_and_clean_text_passes(spark):
    rng = random.Random(9)
    clean_text = generate_text(rng, 80)
    lines = [generate_text(rng, 20) for _ in range(4)]
    failing_text_by_rule = {
        "too_few_words": None,
        "repeated_phrases": f"{clean_text} {clean_text}",
        "too_many_words": generate_text(rng, 100_001),
        "odd_word_length": clean_text.replace(" ", "longer "),
        "many_symbols": f"{clean_text} {'#' * 20}",
        "few_letters": f"{clean_text} {' '.join(map(str, range(100, 130)))}",
        "repeated_lines": f"{clean_text}\nmenu\nmenu",
        "much_repeated_text": "\n".join(
            [clean_text, clean_text, *lines, generate_text(rng, 100)]
        ),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
        "shouting": clean_text.upper(),
        "one_word_dominates": clean_text.replace(" ", " again "),
    }
    docs_df = make_documents_df(
        spark,
        [
            (None, text)
            for text in (clean_text, clean_text, *failing_text_by_rule.values())
        ],
        "n_words",
        "kept",
        "source",
    )
    actual = (
        apply_policy(compute_quality_metrics(docs_df), STRICT_POLICY)
        .select("failed_rules", "kept", "source")
        .collect()
    )
    assert actual == [([], True, "mine")] * 2 + [
        ([rule], False, "mine") for rule in RULES
    ]
    assert compute_rule_ablations(compute_quality_metrics(docs_df.limit(0))).isEmpty()


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    failures = [
        [],
        ["too_few_words"],
        ["too_few_words"],
        ["too_few_words", "shouting"],
        ["repeated_lines"],
        ["repeated_lines", "cut_off_lines"],
    ]
    metrics_df = make_df(
        spark,
        "failure_bits long, n_words long",
        [(rule_mask(*rules), 10) for rules in failures],
    )
    assert_same_rows(
        compute_rule_ablations(metrics_df).filter("failing_docs > 0"),
        [
            ("too_few_words", 3, 2, 20),
            ("shouting", 1, 0, 0),
            ("repeated_lines", 2, 1, 10),
            ("cut_off_lines", 1, 1, 10),
        ],
    )
    violated_rules = ["too_few_words", "repeated_lines", "cut_off_lines", "shouting"]
    assert compare_policies(metrics_df).collect() == [(6, 3, 1, 2, violated_rules, [])]
