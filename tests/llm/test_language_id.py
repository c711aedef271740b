"""Test code lengths against a reference PPM implementation and predictions against held-out labels."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spendcast.llm import language_id, queries
from spendcast.llm.language_id import drop_unidentified, train_identifier, with_language
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_documents

TRAINING_TEXTS = {
    "de": [
        "Der Hund läuft über die Straße und bellt.",
        "Die Kinder spielen heute im Garten.",
        "Ja",
    ],
    "en": [
        "The dog runs across the street and barks.",
        "The children play in the garden today.",
    ],
}


def create_labeled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in (training_text.encode().lower() for training_text in training_texts):
        for pos, byte in enumerate(data):
            for size in range(min(order, pos) + 1):
                counts_by_context[data[pos - size : pos]][byte] += 1
    data, bits = (text or "").encode().lower(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context.get(data[pos - size : pos])
                for size in range(min(order, pos), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return train_identifier(
        create_labeled_df(
            spark, [*rows, rows[0], (None, "unlabeled"), ("fr", None), ("es", "")]
        )
    )


def test_code_lengths_match_reference_across_slice_boundaries(identifier, monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 13)
    texts = [*EDGE_CASE_TEXTS, "the garden", "DIE Straße", "d"]
    expected = [
        [
            compute_reference_bits(training_texts, text, 4)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert np.allclose(identifier.code_lengths(pa.array(texts)), expected, rtol=1e-12)


@pytest.mark.parametrize("context", [b"", b"the ", b"zzzz", b"zzth"])
def test_byte_probabilities_sum_to_one(identifier, context):
    bits = identifier.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    probabilities = np.exp2(bits[0] - bits[1:])
    # Input is lowercased, so uppercase bytes have the same probability as any other unseen byte.
    probabilities[ord("A") : ord("Z") + 1] = probabilities[0]
    assert np.allclose(probabilities.sum(axis=0), 1)


def test_predicts_language_for_every_edge_case_row(spark, identifier):
    rows = [*make_edge_case_documents(), (200, "12 ?! 😀"), (201, "中")]
    predictions = with_language(documents(spark, rows), identifier).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert row.lang_pred in (TRAINING_TEXTS if has_letter else ["und"])
        assert (0.5 <= row.score <= 1) if has_letter else (row.score == 0)
    assert with_language(documents(spark, []), identifier).isEmpty()


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same"), (2, "123")])
    tied_model = train_identifier(
        create_labeled_df(spark, [("b", "same"), ("a", "same")])
    )
    assert_same_rows(
        with_language(docs_df, tied_model).select("lang_pred", "score"),
        [("a", 0.5), ("und", 0.0)],
    )
    empty_model = train_identifier(create_labeled_df(spark, []))
    assert_same_rows(
        with_language(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(drop_unidentified(docs_df, empty_model).select("doc_id"), [(1,)])


def test_drops_unseen_scripts_and_texts_without_letters(spark, identifier):
    docs_df = documents(
        spark,
        [
            (1, "the dog plays"),
            (1, "the dog plays"),
            (2, "собака бежит"),
            (3, None),
            (4, "42"),
        ],
    )
    filtered_df = drop_unidentified(docs_df, identifier)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "score"), [(1, "clash")] * 2)


def test_training_respects_max_training_bytes(spark):
    rows = [("en", f"text number {i:08d}") for i in range(5000)]
    trees = train_identifier(
        create_labeled_df(spark, [*rows, ("de", "selten")]), max_training_bytes=2000
    ).trees
    assert (trees["de"].totals[0], trees["en"].totals[0]) == (6, 1000)


def test_query_is_accurate_on_held_out_documents(spark, larger_dir, corpus):
    predictions = (
        queries.predicted_languages(spark, larger_dir)
        .join(corpus.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )
