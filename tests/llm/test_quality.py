"""Test quality metrics against a Python reference, and policies on the failure bitmask. Low-quality texts are synthetic."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendcast.llm import quality, queries
from spendcast.llm.quality import (
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    apply_policy,
    build_ledger,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)

SENTENCE = "A small boat left the harbor before dawn, and nobody saw it return until late in autumn."
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(corpus, tmp_path_factory):
    return quality.store_ledger(
        build_ledger(corpus), str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_edge_case_metrics_match_reference(spark):
    rows = [*make_edge_case_documents(), *((i, prose(i, i, 3)) for i in range(40))]
    assert_same_rows(
        build_ledger(documents(spark, rows)).select(*BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert apply_policy(build_ledger(documents(spark, []))).isEmpty()


def test_each_rule_sets_its_own_failure_bit(spark):
    words = SENTENCE.split()
    text_by_rule = {
        "": SENTENCE,
        "too_few_words": "Far too short.",
        "repeated_passages": f"{SENTENCE} {SENTENCE}",
        "many_symbols": "# ".join(words),
        "mostly_capitals": SENTENCE.upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "odd_word_length": " ".join(word * 9 for word in words),
        "few_letters": " ".join(f"{word}1234567" for word in words),
        "repeated_lines": "\nAgain\n".join(words),
        "mostly_bullets": f"- {SENTENCE}",
        "trailing_off": f"{SENTENCE}..",
        "no_sentence_end": SENTENCE[:-1],
        "abusive_words": f"{SENTENCE} Stupid idiot!",
    }
    result_df = apply_policy(
        build_ledger(documents(spark, enumerate(text_by_rule.values())))
    )
    expected = [
        (doc_id, name, name not in STANDARD_POLICY.fatal)
        for doc_id, name in enumerate(text_by_rule)
    ]
    assert_same_rows(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_passing_without(rule_name):
        fatal, minor = (
            tuple(set(names) - {rule_name})
            for names in (STRICT_POLICY.fatal, STRICT_POLICY.minor)
        )
        return F.count_if(
            replace(STRICT_POLICY, fatal=fatal, minor=minor).keeps(
                F.col("failure_bits")
            )
        )

    baseline_count, *ablated_counts = ledger.agg(
        count_passing_without(None),
        *(count_passing_without(rule.name) for rule in RULES),
    ).first()
    expected = [
        (rule.name, count - baseline_count)
        for rule, count in zip(RULES, ablated_counts)
    ]
    assert_same_rows(
        quality.compute_rule_ablations(ledger, STRICT_POLICY).select(
            "rule", "n_regained"
        ),
        expected,
    )
    outcome_counts = {
        tuple(row[:2]): row.n_documents
        for row in quality.compare_policies(
            ledger, MINIMAL_POLICY, STRICT_POLICY
        ).collect()
    }
    assert (
        outcome_counts[True, True] == baseline_count
        and (False, True) not in outcome_counts
    )


def test_policy_raises_when_ledger_is_missing_rules(spark):
    partial_ledger_df = build_ledger(documents(spark, [(1, SENTENCE)]), RULES[:2])
    assert apply_policy(partial_ledger_df, MINIMAL_POLICY).first().kept
    with pytest.raises(PySparkException, match="lacks rules"):
        apply_policy(partial_ledger_df, STANDARD_POLICY).collect()


def test_query_matches_reference_metrics_and_labels(
    spark, larger_dir, corpus, corpus_rows
):
    result_df = queries.quality_verdicts(spark, larger_dir)
    metrics = (compute_expected_metrics(*row) for row in corpus_rows)
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    assert_same_rows(result_df.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    labeled_df = result_df.filter("NOT base_failed").join(
        queries.read_table(spark, larger_dir, "labels"), "doc_id"
    )
    assert labeled_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.98
    assert_no_python_udfs(apply_policy(build_ledger(corpus)))
