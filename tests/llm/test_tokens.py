"""Test encoding, the token store and sequence packing against direct tokenizer output."""

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from spendcast.llm import queries, token_store, tokenizing
from spendcast.llm.packing import (
    PackingConfig,
    assemble_sequences,
    split_into_pieces,
    with_placement,
)
from spendcast.llm.token_store import TokenReader, TokenStore, write_token_store
from spendcast.llm.tokenizing import Vocabulary
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_documents

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def encode(name, texts, end_id, tokenizer_dir=None):
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def validate_sequence_lengths(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_by_word_encoding_matches_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100_000)
    rng = random.Random(0)
    fragments = [*"    \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301aZ1.'éΣ中😀", "'s", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)),
    ]
    vocabulary = Vocabulary.load(spark, name, 7)
    assert vocabulary.word_by_word
    for batch in (texts[:2], texts[:300], texts, texts[100:]):
        ids, offsets = vocabulary.encoder.encode(pa.array(batch, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode(name, batch, 7)


def test_encodes_full_text_when_tokenizer_crosses_word_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / BYTES))
    ids, _ = Vocabulary.load(spark, BYTES, 0, str(tmp_path)).encoder.encode(
        pa.array([" two words "])
    )
    assert [ids.tolist()] == encode(BYTES, [" two words "], 0, str(tmp_path))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_store_round_trips_edge_case_documents(
    spark, tmp_path, setting, end_id, id_type
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*make_edge_case_documents(), (2**63 - 1, "highest"), (-(2**63), "lowest")]
    store_dir = tmp_path / "a store"
    texts = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )
    doc_ids = sorted(texts)
    ids = encode(BYTES, [texts[doc_id] for doc_id in doc_ids], end_id)
    vocabulary = Vocabulary.load(spark, BYTES, end_id)
    store = write_token_store(
        documents(spark, rows), vocabulary, str(store_dir), keys_per_bucket=2
    )

    shards = sorted(store_dir.glob("shard-*"))
    assert len(shards) > 1
    assert np.array_equal(
        np.concatenate([np.fromfile(shard, id_type) for shard in shards]),
        np.concatenate(ids),
    )
    fetched_df = store.fetch(
        documents(spark, [*rows, *((doc_id, "") for doc_id in range(1000, 1100))])
    )
    expected = zip(doc_ids, accumulate(map(len, ids), initial=0), map(packed, ids))
    assert_same_rows(fetched_df.select("doc_id", "start", "ids"), expected)
    reader = TokenReader(TokenStore.open(str(store_dir)), max_open_buckets=3)
    assert [reader.get(doc_id).tolist() for doc_id in doc_ids] == ids
    assert all(reader.get(doc_id) is None for doc_id in range(1000, 1300))
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), vocabulary, str(store_dir))


def test_skewed_ids_are_deduplicated_to_min_text_before_sort(
    spark, tmp_path, large_table_plans
):
    texts = {doc_id: f"text {doc_id}" for doc_id in range(400)} | {
        7: "draft 0",
        8: None,
    }
    docs_df = documents(
        spark,
        [
            *texts.items(),
            *((doc_id, f"draft {i}") for doc_id in (7, 8) for i in range(400)),
        ],
    )
    partition_sizes = (
        token_store._range_partition_by_id(docs_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 100
    store = write_token_store(
        docs_df, Vocabulary.load(spark, BYTES, 0), str(tmp_path / "store")
    )
    expected = zip(texts, map(packed, encode(BYTES, texts.values(), 0)))
    assert_same_rows(store.fetch(docs_df).select("doc_id", "ids"), expected)


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, BYTES, 0)
    store = write_token_store(documents(spark, []), vocabulary, str(tmp_path / "store"))
    assert store.n_tokens == 0 and store.fetch(documents(spark, [(1, "")])).isEmpty()
    assert assemble_sequences(
        with_placement(split_into_pieces(documents(spark, []), vocabulary))
    ).isEmpty()


def test_stored_token_ids_returns_every_document(spark, sample_dir):
    rows = sorted(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = encode(BYTES, [text for _, text in rows], 0)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row.doc_id, start, len(token_ids), zlib.crc32(packed(token_ids)))
        for row, token_ids, start in zip(rows, ids, starts)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows = make_edge_case_documents()
    config = PackingConfig(capacity=301, partition_items=500, fan_in=3)
    pieces_df = split_into_pieces(
        documents(spark, rows), Vocabulary.load(spark, WORDS, 1), config
    )
    actual = [
        (doc_id, piece.tobytes())
        for sequence in assemble_sequences(with_placement(pieces_df, config)).collect()
        for doc_id, piece in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    expected = [
        (doc_id, packed(ids[start : start + 301]))
        for (doc_id, _), ids in zip(rows, encode(WORDS, [text for _, text in rows], 1))
        for start in range(0, len(ids), 301)
    ]
    assert_same_rows(actual, expected)


def test_merges_underfilled_bins_across_partitions(spark):
    rng = random.Random(0)
    pieces_df = create_literal_df(
        spark,
        [(rng.randint(0, 30), "clash") for _ in range(400)],
        "length int, offset string",
    )
    placements = with_placement(
        pieces_df, PackingConfig(capacity=1000, partition_items=8, fan_in=4)
    ).collect()
    assert len(placements) == 400
    assert len(validate_sequence_lengths(placements, 1000)) <= 12


@pytest.mark.parametrize("length", [None, -1, 4097])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        with_placement(create_literal_df(spark, [(length,)], "length int"))


def test_packed_pieces_uses_near_optimal_sequence_count(spark, larger_dir, corpus_rows):
    placements = queries.packed_pieces(spark, larger_dir).collect()
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(packed(piece)))
        for (doc_id, _), ids in zip(
            corpus_rows, encode(WORDS, [text for _, text in corpus_rows], 1)
        )
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    assert_same_rows([row[:5] for row in placements], expected)
    lengths = validate_sequence_lengths(placements, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
