"""PII detection and redaction.

Four strict patterns produce the *base* spans, which are always redacted. Looser patterns then generate overlapping
candidates: obfuscated emails, national phone numbers, adjacent numbers, account and identity numbers, and dates.
Gradient-boosted trees score each candidate on its format and context, and those whose calibrated probability meets
the threshold for their kind are added. The scan is a single SQL projection, with no shuffle or Python UDFs.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.arrays import total
from spendcast.llm.frames import temp_column_name, with_column_evaluated_once
from spendcast.llm.pii_examples import generate_pii_examples
from spendcast.llm.spans import (
    SpanPattern,
    project_span,
    count_chars_in_class,
    find_spans,
    contains_keyword,
    drop_nested_spans,
    redact,
)
from spendcast.llm.tree_models import (
    MAX_TRAINING_ROWS,
    TreeModel,
    feature_array,
    fit_boosted_trees,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate")
DEFAULT_THRESHOLD = 0.5

_DIGIT_PATTERN = "[0-9]"
# Lookbehinds and possessive quantifiers don't change the matches; they avoid quadratic time and stack overflows on long runs.
_BASE_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    SpanPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=_DIGIT_PATTERN,
    ),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])++", hint=_DIGIT_PATTERN),
    SpanPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", hint=_DIGIT_PATTERN),
)


def _build_number_pattern(kind: str, regex: str) -> SpanPattern:
    return SpanPattern(
        kind,
        rf"(?=[0-9A-Z+(])(?<![\p{{L}}\p{{N}}_+])(?:{regex})(?![\p{{L}}\p{{N}}_])",
        hint=_DIGIT_PATTERN,
    )


_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_CANDIDATE_PATTERNS = (
    SpanPattern(
        "email",
        rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++{_AT_PATTERN}[\p{{L}}\p{{N}}-]++(?:{_DOT_PATTERN}[\p{{L}}\p{{N}}-]++)++",
        # Matches an @, a bracketed "at", the word "dot", or "at" followed by a dotted name.
        hint=r"[@\[( ](?:(?<=@)|(?i:at[\])]|dot[\]) ]|at [\p{L}\p{N}-]++\.[\p{L}\p{N}-]))",
    ),
    _build_number_pattern(
        "phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
    ),
    _build_number_pattern(
        "phone",
        r"(?=(?:[ ().+/-]{0,2}\d){7})(?:\+?\d{1,5}|\(\d{1,5}\))(?:[ ./-](?:\d{1,8}|\(\d{1,4}\))){1,5}",
    ),
    _build_number_pattern(
        "card", r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5}"
    ),
    _build_number_pattern("ssn", r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
    _build_number_pattern(
        "iban", r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"
    ),
    _build_number_pattern(
        "birthdate", r"\d{4}-\d{2}-\d{2}|\d{1,2}[./-]\d{1,2}[./-]\d{4}"
    ),
    _build_number_pattern("ip", r"\d\p{XDigit}{0,3}(?:::?\p{XDigit}{1,4}){3,7}"),
)

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers.
_PII_KEYWORDS = {
    "email": ("mail", "email", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "ipv6", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "call",
        "phone",
        "telephone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "tél",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "né",
        "née",
        "nacido",
        "nacida",
    ),
}
_NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "ref",
    "reference",
    "serial",
    "part",
    "tracking",
    "sku",
    "ticket",
    "version",
    "isbn",
)
_NEAR_CONTEXT_CHARS = 24


def train_pii_model(
    annotated_df: DataFrame,
    num_trees: int = 16,
    max_depth: int = 5,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TreeModel:
    """Train a PII classifier on texts annotated with `marked`, an array of (`start`, `end`, `kind`) spans.

    A candidate is labeled positive if it matches an annotated span, excluded if it is nested inside one, and labeled
    negative otherwise. At most `max_rows` candidates are used.
    """
    candidate = F.col("candidate")
    candidates_df = annotated_df.select(
        F.coalesce("marked", F.array()).alias("marked"),
        F.explode(find_spans(F.col("text"), _CANDIDATE_PATTERNS)).alias("candidate"),
    )
    is_exact_match = F.exists(
        "marked", lambda span: project_span(span) == project_span(candidate)
    )
    is_nested = F.exists(
        "marked",
        lambda span: (span["start"] <= candidate["start"])
        & (candidate["end"] <= span["end"]),
    )
    examples_df = candidates_df.filter(is_exact_match | ~is_nested)
    features = F.transform(F.array(candidate), _extract_features)[0]
    training_df = examples_df.select(
        candidate, features.alias("features"), is_exact_match.alias("label")
    )
    return fit_boosted_trees(training_df, num_trees, max_depth, max_rows)


@functools.lru_cache(maxsize=1)
def starter_pii_model(spark: SparkSession) -> TreeModel:
    """Return a model trained on synthetic texts, for use until annotations from the real corpus are available."""
    return train_pii_model(generate_pii_examples(spark))


def with_pii(
    docs: DataFrame, model: TreeModel, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Detect PII and add the `base_spans`, `spans` and `redacted_text` columns.

    `spans` holds the base spans and those the model accepts, sorted by start offset, each with a `probability`. For
    base spans, an IP address must have four octets of at most 255, a card 14 to 19 digits that pass the Luhn check,
    and a phone number 10 to 15 digits. Candidates nested in a base span or another accepted candidate are dropped.
    `thresholds` overrides the minimum probability per kind. Null text yields no spans and stays null.
    """
    threshold_by_kind = F.create_map(
        *(
            F.lit(item)
            for kind in KINDS
            for item in (kind, (thresholds or {}).get(kind, DEFAULT_THRESHOLD))
        )
    )
    text = F.col("text")
    candidates_col = temp_column_name()
    base_spans = F.filter(find_spans(text, _BASE_PATTERNS), _is_valid_span)
    candidate_spans = F.transform(
        find_spans(text, _CANDIDATE_PATTERNS),
        lambda span: project_span(span, features=_extract_features(span)),
    )
    scored_spans = F.zip_with(
        candidates_col,
        model.probabilities(candidates_col),
        lambda span, p: project_span(span, probability=p),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"] >= threshold_by_kind[span["kind"]],
    )

    docs = with_column_evaluated_once(
        docs,
        "base_spans",
        F.transform(
            base_spans, lambda span: project_span(span, probability=F.lit(1.0))
        ),
    )
    docs = with_column_evaluated_once(
        with_column_evaluated_once(docs, candidates_col, candidate_spans),
        "spans",
        drop_nested_spans(accepted_spans, F.col("base_spans")),
    )
    return docs.withColumn("redacted_text", redact(text, F.col("spans"))).drop(
        candidates_col
    )


def _is_valid_span(span: Column) -> Column:
    kind, value = span["kind"], span["value"]
    digit_count = count_chars_in_class(value, "0-9")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", digit_count.between(14, 19) & _passes_luhn(value))
        .when(kind == "phone", digit_count.between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(value: Column) -> Column:
    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit(_DIGIT_PATTERN), 0))
    weighted_digits = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        total(F.transform(weighted_digits, lambda x: F.when(x > 9, x - 9).otherwise(x)))
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    rotated_chars = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)),
        F.lit("[0-9A-Z]"),
        0,
    )
    char_values = F.transform(
        rotated_chars, lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            char_values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _extract_features(span: Column) -> Column:
    kind = span["kind"]
    value = span["value"]
    before = span["before"]
    after = span["after"]
    near_context = F.substring(before, -_NEAR_CONTEXT_CHARS, _NEAR_CONTEXT_CHARS)
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda group: F.length(group),
    )
    format_checks = {
        "email": value.rlike(r"(?i)[^a-z](?:com|org|net|edu|gov|info|[a-z]{2})$"),
        "ip": value.rlike(r"^\p{XDigit}{4}:"),
        "card": value.rlike("^[2-6]") & _passes_luhn(value),
        "phone": value.rlike(
            r"^(?:\+?1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}$"
        ),
        "ssn": value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        "iban": _passes_mod_97(value),
    }
    return feature_array(
        [
            *(kind == name for name in KINDS),
            F.coalesce(
                *(F.when(kind == name, check) for name, check in format_checks.items())
            ),
            F.length(value),
            *(
                count_chars_in_class(value, char_class)
                for char_class in ("0-9", " ", ".", r"\-", r"(\[", "@")
            ),
            F.size(group_lengths),
            F.get(group_lengths, 0),
            F.get(group_lengths, F.size(group_lengths) - 1),
            F.array_max(group_lengths),
            value.startswith("+"),
            value.startswith("0"),
            value.rlike("(?i) dot "),
            value.rlike(r"(?<!\d)(?:19|20)\d\d(?!\d)"),
            F.coalesce(
                *(
                    F.when(kind == name, contains_keyword(near_context, keywords))
                    for name, keywords in _PII_KEYWORDS.items()
                )
            ),
            contains_keyword(near_context, _NON_PII_KEYWORDS),
            before.rlike(r"\d[ .:-]?\z"),
            before.rlike(r"[$€£#]\z"),
            after.rlike(r"^[ .:-]?\d"),
            after.rlike(r"^ ?(?:%|€|(?:km|kg|EUR|USD)\b)"),
        ]
    )
