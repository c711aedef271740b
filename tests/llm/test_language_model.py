"""Test language model scores against a Python reference built from exact n-gram counts."""

import math
import random
import re
import time
import zlib
from collections import Counter
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from spendcast.llm import language_model, queries
from spendcast.llm.bloom import LogFrequencyBloom
from spendcast.llm.language_model import (
    Smoothing,
    train_language_model,
    with_model_score,
)
from spendcast.llm.ngrams import with_unigram_score
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    split_words,
)

END = ""
LOW_ERROR_BLOOM = LogFrequencyBloom(bits_per_event=400, probes_per_event=12)


def tokenize(text):
    return [*split_words(lower(text)), END]


def make_unigram_scorer(texts):
    counts = Counter(token for text in texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return sum(count > 0 for count in token_counts), sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )

    return score


def make_quantized_scorer(texts, order):
    def count_ngrams(text):
        tokens = [END, *tokenize(text)]
        return Counter(
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        )

    exact_counts, smoothing = Counter(), Smoothing()
    for full_ngram, frequency in sum(map(count_ngrams, texts), Counter()).items():
        exact_counts.update(
            {full_ngram[start:]: frequency for start in range(len(full_ngram))}
        )
    unigram_counts = [count for ngram, count in exact_counts.items() if len(ngram) == 1]
    quantized = LOW_ERROR_BLOOM.counts_of(
        LOW_ERROR_BLOOM.levels_of(np.array(list(exact_counts.values())))
    )
    counts = Counter(dict(zip(exact_counts, quantized.tolist())))
    smoothed_total = sum(unigram_counts) + smoothing.added_count * (
        len(unigram_counts) + 1
    )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + smoothing.added_count) / smoothed_total
        backoff_prob = compute_probability(ngram[1:])
        ngram_prob = (counts[ngram] + smoothing.prior_count * backoff_prob) / (
            counts[ngram[:-1]] + smoothing.prior_count
        )
        return (
            1 - smoothing.backoff_share
        ) * ngram_prob + smoothing.backoff_share * backoff_prob

    return lambda text: sum(
        frequency * math.log10(compute_probability(ngram))
        for ngram, frequency in count_ngrams(text).items()
    )


def list_shuffle_files():
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))


def assert_shuffle_files_cleaned_up(files_before, max_bytes):
    deadline = time.monotonic() + 3
    while True:
        with suppress(FileNotFoundError):
            remaining_bytes = sum(
                path.stat().st_size for path in list_shuffle_files() - files_before
            )
            if remaining_bytes <= max_bytes:
                return
            assert (
                time.monotonic() < deadline
            ), f"{remaining_bytes} bytes of shuffle files are left"
        time.sleep(0.1)


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_scores_match_reference(spark, order):
    rows = [*make_edge_case_documents(), (200, "never seen w1 w2")]
    training_texts = [text for _, text in rows[:-1]]
    model = train_language_model(
        documents(spark, rows[:-1]), order, LOW_ERROR_BLOOM, ngrams_per_shard=100_000
    )
    scored_df = with_unigram_score(
        with_model_score(documents(spark, rows), model), model.token_counts, 0.1, 50
    )
    unigram_scorer = make_unigram_scorer(training_texts)
    ngram_scorer = make_quantized_scorer(training_texts, order)
    expected = [
        (doc_id, len(tokenize(text)), *unigram_scorer(text), ngram_scorer(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        expected,
    )


def test_cogroup_scoring_matches_broadcast_scoring(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 20_000)
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            *((doc_id, prose(doc_id, 200)) for doc_id in range(200, 260)),
        ],
    )
    model = train_language_model(docs_df.filter("doc_id > 200"), ngrams_per_shard=5_000)
    cogrouped_df = with_model_score(docs_df, model, max_broadcast_bytes=0)
    assert "CoGroups" in get_physical_plan(cogrouped_df)
    columns = ("doc_id", "n_tokens", "score", "perplexity")
    assert_same_rows(
        cogrouped_df.select(*columns), with_model_score(docs_df, model).select(*columns)
    )


def test_shuffle_files_are_cleaned_up_after_training_and_scoring(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 50_000)
    rows = [(doc_id, prose(doc_id, 1_000, 100_000)) for doc_id in range(100)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    files_before = list_shuffle_files()
    assert files_before
    model = train_language_model(docs_df, ngrams_per_shard=50_000)
    assert_shuffle_files_cleaned_up(files_before, 10_000)
    cogrouped_df = with_model_score(docs_df, model, max_broadcast_bytes=0)
    assert_shuffle_files_cleaned_up(files_before, 10_000)
    assert_same_rows(
        cogrouped_df.select("doc_id", "score"),
        with_model_score(docs_df, model).select("doc_id", "score"),
    )
    assert_shuffle_files_cleaned_up(
        files_before, 2 * sum(len(text) for _, text in rows)
    )


def test_query_joins_exclude_text_column_when_filter_is_not_broadcast(
    spark, monkeypatch, tmp_path, large_table_plans
):
    rows = [
        (doc_id, text and text[:2_000]) for doc_id, text in make_edge_case_documents()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_df = queries.language_model_scores(spark, str(tmp_path))
    monkeypatch.setattr(
        queries, "with_model_score", partial(with_model_score, max_broadcast_bytes=0)
    )
    cogrouped_df = queries.language_model_scores(spark, str(tmp_path))
    join_projections = re.findall(
        r"Project (\[.*)\n.*SortMergeJoin", get_physical_plan(cogrouped_df)
    )
    assert join_projections and not any(
        re.search(r"[\[ ]text#", columns) for columns in join_projections
    )
    assert_same_rows(cogrouped_df, expected_df)
    assert expected_df.count() == len(rows)


def test_model_grows_with_corpus_and_scores_shuffled_text_lower(spark):
    texts = [prose(seed, 500, 100_000) for seed in range(40)]
    small_model, large_model = (
        train_language_model(documents(spark, enumerate(texts[:count])))
        for count in (10, 40)
    )
    assert large_model.filter_bytes > 3 * small_model.filter_bytes
    shuffled_text = " ".join(random.Random(0).sample(texts[0].split(), 500))
    scored_df = with_model_score(
        documents(spark, [(0, texts[0]), (1, shuffled_text)]), large_model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[1] < scores[0] < 0


def test_scoring_udf_runs_once_and_is_pruned_when_unused(spark):
    docs_df = documents(spark, [(1, "a b")])
    scored_df = with_model_score(docs_df, train_language_model(docs_df))
    assert (
        get_physical_plan(scored_df.filter("score < 0")).count("ArrowEvalPython") == 1
    )
    assert "ArrowEvalPython" not in get_physical_plan(scored_df.select("text"))


def test_empty_corpus_produces_empty_model(spark):
    model = train_language_model(documents(spark, []))
    assert with_model_score(documents(spark, []), model).isEmpty()
    scored_df = with_unigram_score(
        with_model_score(documents(spark, [(1, "a b")]), model), model.token_counts
    )
    assert_same_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )


def test_query_trains_on_90_percent_split(spark, larger_dir, corpus_rows):
    held_out_ids = {
        doc_id
        for doc_id, _ in corpus_rows
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in corpus_rows if doc_id not in held_out_ids
    ]
    unigram_scorer = make_unigram_scorer(training_texts)
    total_tokens = sum(len(tokenize(text)) for text in training_texts)
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokenize(text)),
            total_tokens,
            *unigram_scorer(text),
        )
        for doc_id, text in corpus_rows
    ]
    actual = queries.language_model_scores(spark, larger_dir).collect()
    assert_same_rows(
        [(*row[:3], row.train_tokens, row.n_known, row.base_score) for row in actual],
        expected,
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )
