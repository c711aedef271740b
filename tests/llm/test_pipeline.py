"""Test that every pipeline stage affects the final output. The documents and the password in them are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendcast.session import create_literal_df, get_checkpoint_dir
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which river flows through the old town before it reaches the sea"


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows):
        docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = create_literal_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return docs_df.columns

    return write_tables


def test_pipeline_applies_every_stage(spark, tmp_path, tables):
    texts = {
        1: prose(1, 5000, 10**6),
        2: prose(1, 5001, 10**6),
        3: None,
        4: "12345 ...",
        5: f"{prose(5, 50)} {QUESTION.upper()}?",
        6: f"{prose(6, 50)} password=9f3b7c21d04e85a6b1 end",
        7: prose(7, 50),
    }
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    columns = tables([*rows, rows[-1], (None, prose(8, 50), None, None, None)])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == {1, 6, 7, None}
    assert packed_df.filter("length(ids) != 4 * length").isEmpty()

    output_dir = Path(packed_df.inputFiles()[0].removeprefix("file://")).parents[1]
    assert output_dir.is_relative_to(get_checkpoint_dir(spark))
    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == columns for df in stage_dfs)
    doc_ids_per_stage = [
        sorted(row.doc_id or 0 for row in df.collect()) for df in stage_dfs
    ]
    assert doc_ids_per_stage == [
        [0, 1, 2, 5, 6, 7, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6, 7],
    ]
    redacted_row = stage_dfs[-1].filter("doc_id = 6").first()
    assert redacted_row.text.endswith(
        "password=<CREDENTIAL> end"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_empty_input_produces_empty_output(spark, tmp_path, tables):
    tables([])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
