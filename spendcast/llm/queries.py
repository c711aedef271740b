"""Predefined queries that take `(spark, data_dir)`, apply one operator to a full table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import (
    chat,
    decontamination,
    language_id,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
)
from spendcast.llm.frames import join_by_document, select_keyed_texts
from spendcast.llm.language_model import train_language_model, with_model_score
from spendcast.llm.ngrams import with_unigram_score
from spendcast.llm.spans import format_spans
from spendcast.llm.token_store import write_token_store
from spendcast.llm.tokenizing import Vocabulary
from spendcast.session import new_working_dir, checkpoint_and_clean_shuffles


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark` or `conversations` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Bloom filter language model trained on a 90% split, and an exact unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(10, 0)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    # Compute both scores from the source table. If chained, the first would shuffle all texts to pass them to the second.
    baseline_df = checkpoint_and_clean_shuffles(
        with_unigram_score(select_keyed_texts(docs), model.token_counts)
        .drop("text")
        .distinct()
    )
    scored_df = with_model_score(docs.withColumn("text_key", F.xxhash64("text")), model)
    scored_df = join_by_document(scored_df, baseline_df, text_key="text_key")
    train_tokens = F.lit(model.token_counts.total).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a count and digest of matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger for all documents and return it with the standard policy applied."""
    results_df = quality.apply_policy(_materialize_ledger(spark, data_dir))
    results_df = results_df.withColumn(
        "base_failed", ~quality.MINIMAL_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents fail each quality rule, and what removing it from the standard policy would recover."""
    return quality.compute_rule_ablations(_materialize_ledger(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id", "group_size")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=0)
    store = write_token_store(docs, vocabulary, new_working_dir(spark, "token-store"))
    return store.fetch(docs).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, excluding any that are a prefix of a longer one."""
    rendered_df = chat.format_conversations(
        read_table(spark, data_dir, "conversations")
    )
    formatted_spans = F.transform(
        "trained_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return rendered_df.withColumn("trained_spans", F.array_join(formatted_spans, ","))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with a digest of the redacted text."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.with_secrets(
        docs, secret_scan.starter_secret_model(spark), "source"
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        format_spans(F.col("secrets"), secret_scan.KINDS).alias("spans"),
        F.sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the placement of each piece."""
    pieces_df = build_training_pieces(read_table(spark, data_dir, "documents"))
    return packing.with_placement(pieces_df.drop("ids"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them to fit the sequence length. Each piece has its token `ids` and a checksum."""
    pieces_df = packing.split_into_pieces(
        docs, Vocabulary.load(docs.sparkSession, "word_bpe_49k.json", end_id=1)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using context trees trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    model = language_id.train_identifier(docs.filter("NOT held_out"))
    predictions_df = language_id.with_language(docs, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strict PII matches by kind, and list all spans that would be redacted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.with_pii(docs, pii.starter_pii_model(spark)).select(
        "doc_id",
        *map(count_base_spans, pii.BASE_KINDS),
        F.sha2(format_spans(F.col("base_spans"), pii.KINDS), 256).alias("base_sha256"),
        format_spans(F.col("spans"), pii.KINDS).alias("spans"),
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % modulus)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = quality.build_ledger(read_table(spark, data_dir, "documents"))
    return quality.store_ledger(ledger, new_working_dir(spark, "quality-ledger"))
