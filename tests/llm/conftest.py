"""Fixtures for the generated corpus (as a DataFrame and as tuples) and for forcing large-table query plans."""

import pytest

from spendcast.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus(spark, larger_dir):
    return read_table(spark, larger_dir, "documents")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return [tuple(row) for row in corpus.select("doc_id", "text").collect()]


@pytest.fixture
def large_table_plans(setting):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
