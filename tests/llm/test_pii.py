"""Test base PII spans against reference regexes and the model on unseen examples. All personal data is synthetic."""

import hashlib
import random
import re

import pytest

from spendcast.llm import queries
from spendcast.llm.pii import BASE_KINDS, starter_pii_model, train_pii_model, with_pii
from spendcast.llm.pii_examples import ANNOTATED_COLUMNS
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs, documents, make_edge_case_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text):
    active_patterns = {
        kind: pattern
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in (text or "")
    }
    matches = (
        (kind, match)
        for kind, pattern in active_patterns.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return starter_pii_model(spark)


def redact_texts(spark, model, texts, **options):
    scanned_df = with_pii(documents(spark, enumerate(texts)), model, **options)
    return [
        text
        for _, text in sorted(scanned_df.select("doc_id", "redacted_text").collect())
    ]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"+.- (@😀\x01_0",
        "+1",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000255",
        "555",
        "12345678",
        "4111111111111111",
        "x",
    ]
    rows = [
        *make_edge_case_documents(),
        *(
            (0, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
            for _ in range(3000)
        ),
    ]
    scanned_df = with_pii(documents(spark, rows), model)
    actual = scanned_df.select("text", "base_spans", "spans", "redacted_text").collect()
    assert len(actual) == len(rows)
    for text, actual_base_spans, spans, redacted_text in actual:
        assert [span[:3] for span in actual_base_spans] == base_spans(text)
        assert set(actual_base_spans) <= set(spans)
        redacted_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        remaining_text = text and "".join(
            char for pos, char in enumerate(text) if pos not in redacted_positions
        )
        assert (
            redacted_text and re.sub("<[A-Z]+>", "", redacted_text)
        ) == remaining_text
    assert with_pii(documents(spark, []), model).isEmpty()


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(
    spark, model
):
    non_pii_texts = ["7" * 300_000, "a" * 300_000 + " @", "+1" + "(" * 300_000]
    texts = [*non_pii_texts, "a@" + "b." * 100_000 + "c", "é a@b.co" * 20_000]
    assert redact_texts(spark, model, texts) == [
        *non_pii_texts,
        "<EMAIL>",
        "é <EMAIL>" * 20_000,
    ]


def test_model_detects_pii_missed_by_base_patterns(spark, model):
    cases = {
        "Please write to jane.roe [at] mailbox [dot] org today": "Please write to <EMAIL> today",
        "She is zoë@exämple.org now": "She is <EMAIL> now",
        "Our front desk is on (415) 555-0132 all week": "Our front desk is on <PHONE> all week",
        "You can call 4155550132 after six": "You can call <PHONE> after six",
        "Both +1 (415) 555-0132 4111111111111111 leaked": "Both <PHONE> <CARD> leaked",
        "Pay into GB82 WEST 1234 5698 7654 32 by Friday": "Pay into <IBAN> by Friday",
        "His SSN is 219-09-9999, he said": "His SSN is <SSN>, he said",
        "Lea was born on 1984-03-07 in Ulm": "Lea was born on <BIRTHDATE> in Ulm",
        "It came from 2001:db8:85a3::7334 twice": "It came from <IP> twice",
    }
    assert redact_texts(spark, model, cases) == list(cases.values())
    assert redact_texts(
        spark, model, ["born on 1984-03-07"], thresholds={"birthdate": 1.1}
    ) == ["born on 1984-03-07"]


def test_hard_negatives_are_not_redacted(spark, model):
    texts = [
        "Your order 4155550132 has shipped",
        "The law was passed on 1984-03-07 in Ulm",
        "From 1914-1918 some 16 000 000 people died",
        "See ISBN 978-3-161-48410-0 for more",
        "The number 4111111111111112 fails its check",
        "Take a look at the dot product",
        "The adapter 00:1b:44:11:3a:b7 lies at 48.137154 north",
    ]
    assert redact_texts(spark, model, texts) == texts


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="both"):
        train_pii_model(
            create_literal_df(
                spark, [("call 415-555-0132", None), (None, [])], ANNOTATED_COLUMNS
            )
        )


def test_query_matches_reference_and_does_not_flag_clean_documents(
    spark, larger_dir, corpus_rows
):
    def summarize_spans(doc_id, text):
        spans = sorted(
            base_spans(text), key=lambda span: (span[0], BASE_KINDS.index(span[2]))
        )
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[2] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )

    result_df = queries.personal_data_spans(spark, larger_dir)
    assert_no_python_udfs(result_df)
    rows = result_df.collect()
    text_by_id = dict(corpus_rows)
    assert_same_rows(
        [row[:6] for row in rows], [summarize_spans(*row) for row in corpus_rows]
    )
    assert all(
        re.search(r"@|\d{3}|\d\.\d+\.\d", text_by_id[row.doc_id])
        for row in rows
        if row.spans
    )
