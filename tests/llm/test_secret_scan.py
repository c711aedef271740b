"""Test the random forest secret detector on unseen examples. All keys and passwords are fake and grant no access."""

import re

import pytest
from pyspark.sql import functions as F

from spendcast.llm import queries
from spendcast.llm.examples import FakeDataGenerator
from spendcast.llm.secret_scan import (
    list_findings,
    redact_secrets,
    starter_secret_model,
    train_secret_model,
    with_secrets,
)
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs, documents, make_edge_case_documents

SECRET_CASES = {
    "deploy with ASIA{base32:16} tonight": "deploy with <PROVIDER_KEY> tonight",
    "😀 gho_{base62:36}, then push": "😀 <PROVIDER_KEY>, then push",
    "smtp_password = '{base62:14}' # old": "smtp_password = '<CREDENTIAL>' # old",
    'and token = "{hex:40}" there': 'and token = "<CREDENTIAL>" there',
    "mysql://root:{base62:16}@db/app": "mysql://root:<CREDENTIAL>@db/app",
    "curl -H 'Authorization: Bearer {base62:40}'": "curl -H 'Authorization: Bearer <TOKEN>'",
    "-----BEGIN RSA PRIVATE KEY-----\n{base64:64}\n{base64:64}\n-----END RSA PRIVATE KEY-----!": "<PRIVATE_KEY>!",
}
NON_SECRET_CASES = (
    "fixed in commit {hex:40} last week",
    "row {hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12} is gone",
    "class AbstractConnectionFactoryProvider is public",
    "set password=<your-password> first",
    "api_key = ${SERVICE_KEY}",
    "die Donaudampfschifffahrtsgesellschaft und INTERNATIONALIZATIONS",
)


@pytest.fixture(scope="module")
def model(spark):
    return starter_secret_model(spark)


def test_redacts_secrets_and_preserves_hard_negatives(spark, model):
    generator = FakeDataGenerator(1)
    templates = [*SECRET_CASES, *NON_SECRET_CASES] * 30
    texts = [generator.fill(template) for template in templates]
    scanned_df = with_secrets(documents(spark, enumerate(texts)), model)
    actual = scanned_df.select("doc_id", "n_candidates", "redacted_text").collect()
    assert all(row.n_candidates for row in actual)
    mismatches = [
        redacted
        for doc_id, _, redacted in actual
        if redacted != SECRET_CASES.get(templates[doc_id], texts[doc_id])
    ]
    assert len(mismatches) <= 0.02 * len(texts), mismatches


def test_edge_case_rows_pass_through_unchanged(spark, model):
    rows = [
        *make_edge_case_documents(),
        (200, "a" * 300_000),
        (201, "-----BEGIN PRIVATE KEY----- " * 10_000),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, model, "path")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, docs_df)
    assert redact_secrets(documents(spark, []), model).isEmpty()


def test_model_learns_path_features_from_labeled_findings(spark):
    generator = FakeDataGenerator(2)
    rows = [
        (generator.fill("{base62:30}"), ("prod.env", "tests/keys.py")[i % 2])
        for i in range(240)
    ]
    train_df, test_df = (
        create_literal_df(spark, split, "text string, path string")
        for split in (rows[:200], rows[200:])
    )
    custom_model = train_secret_model(
        list_findings(train_df).withColumn("is_secret", F.col("path") == "prod.env"),
        9,
        3,
    )
    predictions_df = (
        with_secrets(test_df, custom_model, "path")
        .select("path", F.size("secrets"))
        .distinct()
    )
    assert_same_rows(predictions_df, [("prod.env", 1), ("tests/keys.py", 0)])


def test_query_finds_all_secrets_without_false_positives(
    spark, larger_dir, corpus_rows
):
    secret_pattern = r'AKIA[A-Z0-9]{16}|(?i:password)=\w+|"[0-9a-fA-F]{40}"'
    expected = [
        (doc_id, len(re.findall(secret_pattern, text))) for doc_id, text in corpus_rows
    ]
    assert any(count for _, count in expected)
    result_df = queries.secret_findings(spark, larger_dir)
    assert_no_python_udfs(result_df)
    assert_same_rows(result_df.select("doc_id", "n_secrets"), expected)
