"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and every stage except the last preserves its input columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import decontamination, language_id, packing, secret_scan, simhash
from spendcast.llm.frames import temp_column_name
from spendcast.llm.queries import read_table, build_training_pieces
from spendcast.session import new_working_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labeled documents, then drop text that is unidentified, null or has no letters."""
    return language_id.drop_unidentified(docs, language_id.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords with placeholders and adjust `n_chars`. No documents are dropped."""
    original_length_col = temp_column_name()
    with_length = docs.withColumn(original_length_col, F.length("text"))
    redacted = secret_scan.redact_secrets(
        with_length, secret_scan.starter_secret_model(spark), "source"
    )
    length_delta = F.zeroifnull(F.length("text") - F.col(original_length_col))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece with its token ids and placement in a sequence of up to 4,096 tokens.

    `packing.assemble_sequences` turns the result into one row per sequence.
    """
    return packing.with_placement(build_training_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared working directory."""
    working_dir = new_working_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{working_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{working_dir}/{name}")
    return docs
