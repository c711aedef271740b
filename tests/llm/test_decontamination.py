"""Test benchmark contamination matching against a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendcast.llm import queries
from spendcast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_matches,
    with_contamination,
)
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, lower, make_edge_case_documents, prose

PASSAGE = "The quick, brown fox jumps over the lazy dog: and then it sleeps all day"
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, PASSAGE.upper()),
    (3, "two words"),
    (4, "ÄRGER"),
    (5, None),
    (6, "?!"),
    (None, "control characters"),
    (7, "again " * 12),
    (8, "w1 w1 w2"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def create_items_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def compute_expected_rows(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(shingle_words=1, max_sieve_bytes=8, max_broadcast_bytes=0),
    ],
)
def test_edge_cases_match_brute_force(spark, matching):
    nine_words = " ".join(PASSAGE.split()[:9])
    injected_texts = [
        f"{PASSAGE} x {PASSAGE}",
        nine_words,
        f"before {PASSAGE.replace(' ', '--')}",
        PASSAGE[4:],
        "ärger",
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(injected_texts, 200),
        (200, injected_texts[0]),
        (None, PASSAGE),
        (100, PASSAGE),
    ]
    result_df = with_contamination(
        documents(spark, rows), create_items_df(spark, BENCHMARK_ITEMS), matching
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        compute_expected_rows(rows, BENCHMARK_ITEMS),
    )


def test_skewed_item_verification_is_split_across_tasks(spark, large_table_plans):
    docs_df = documents(
        spark, [(doc_id, f"w{doc_id} said good morning") for doc_id in range(1000)]
    )
    matches_df = find_matches(
        docs_df,
        create_items_df(spark, [(1, "Good morning")]),
        MatchConfig(max_broadcast_bytes=0),
    )
    assert_same_rows(
        matches_df.select("doc_id", "first_word"),
        [(doc_id, 2) for doc_id in range(1000)],
    )
    assert (
        max(
            size
            for _, size in matches_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )


def test_partial_containment_finds_all_windows_meeting_shingle_threshold(spark):
    rows = [(doc_id, prose(doc_id, 300, 4)) for doc_id in range(6)]
    item_words = prose(99, 8, 4).split()
    expected = [
        (doc_id, start)
        for doc_id, text in rows
        for words in [text.split()]
        for start in range(len(words) - 7)
        if sum(
            words[start + i : start + i + 2] == item_words[i : i + 2] for i in range(7)
        )
        >= 0.6 * 7
    ]
    config = MatchConfig(window_words=50, shingle_words=2, min_percent=60)
    matches_df = find_matches(
        documents(spark, rows),
        create_items_df(spark, [(1, " ".join(item_words))]),
        config,
    )
    assert expected
    assert_same_rows(matches_df.select("doc_id", "first_word"), expected)


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark, [(1, PASSAGE), (1, "clean"), (1, "clean"), (None, PASSAGE), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, create_items_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert with_contamination(
        documents(spark, []), create_items_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, PASSAGE)]), create_items_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_brute_force(spark, larger_dir, corpus_rows):
    items = queries.read_table(spark, larger_dir, "benchmark").collect()
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *fields, item_ids, contaminated in compute_expected_rows(corpus_rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, larger_dir), expected)
