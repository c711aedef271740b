"""Detection and redaction of keys, tokens and passwords.

High-recall patterns generate candidates, most of which are false positives: hashes, identifiers, placeholders and
long words. A random forest trained on labeled findings classifies each candidate by its length, character class
transitions, dictionary coverage, file path and context keywords. The scan is a single SQL projection, with no shuffle
or Python UDFs.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.frames import (
    temp_column_name,
    with_backup_columns,
    with_column_evaluated_once,
)
from spendcast.llm.secret_examples import DICTIONARY, generate_secret_examples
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
    fit_forest,
)

# The published formats of AWS, GitHub, GitLab, Slack, Stripe and Google keys, and of JSON web tokens.
_PROVIDER_FORMATS = (
    "A[KS]IA[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_\w{22,}+",
    r"glpat-[\w-]{20,}+",
    "xox[abprs]-[A-Za-z0-9-]{10,}+",
    "[rs]k_live_[A-Za-z0-9]{16,}+",
    r"AIza[\w-]{35}",
    r"(?<!-)eyJ[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}+",
)
_SECRET_NAME_PATTERN = (
    "pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|private)[_ -]?key|credential"
)
_CANDIDATE_PATTERNS = (
    SpanPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)++)",
        hint="PRIVATE KEY",
    ),
    SpanPattern(
        "credential",
        r"[^\s\"'`,;]{4,}+",
        lead=rf"(?i:{_SECRET_NAME_PATTERN})\w{{0,20}}+[\"']?[ \t]{{0,4}}(?:=>|:=|[=:])[ \t]{{0,4}}[\"'`]?",
        hint="[=:]",
    ),
    SpanPattern(
        "credential", r"[^\s/@]++(?=@)", lead=r"://[^\s:/@]{1,64}+:", hint="[=:]"
    ),
    SpanPattern(
        "provider_key",
        rf"(?<!\w)(?:{'|'.join(_PROVIDER_FORMATS)})(?![A-Za-z0-9])",
        hint="[_-]|A(?:[KS]IA|Iza)|eyJ",
    ),
    SpanPattern("token", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}+"),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in _CANDIDATE_PATTERNS))

# Context keywords that indicate a random-looking value is not a secret.
_NON_SECRET_KEYWORDS = (
    "commit revision sha md hash checksum digest integrity etag id uuid base".split()
)


def list_findings(docs: DataFrame) -> DataFrame:
    """Return one row per candidate for labeling: the input columns except `text`, plus the `finding` with context."""
    return docs.withColumn(
        "finding", F.explode(find_spans(F.col("text"), _CANDIDATE_PATTERNS))
    ).drop("text")


def train_secret_model(
    findings_df: DataFrame,
    num_trees: int = 21,
    max_depth: int = 9,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TreeModel:
    """Train a random forest on up to `max_rows` rows from `list_findings`. Requires `path` and an `is_secret` label."""
    features = F.transform(
        F.array("finding"), lambda finding: _extract_features(finding, F.col("path"))
    )[0]
    training_df = findings_df.select(
        "finding", features.alias("features"), F.col("is_secret").alias("label")
    )
    return fit_forest(training_df, num_trees, max_depth, max_rows)


@functools.lru_cache(maxsize=1)
def starter_secret_model(spark: SparkSession) -> TreeModel:
    """Return a model trained on synthetic findings, for use until findings from the real corpus have been labeled."""
    overlaps_secret = F.expr(
        "(finding.start < secret_end AND secret_start < finding.end) IS TRUE"
    )
    return train_secret_model(
        list_findings(generate_secret_examples(spark)).withColumn(
            "is_secret", overlaps_secret
        )
    )


def with_secrets(
    docs: DataFrame,
    model: TreeModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Detect secrets and add the `n_candidates`, `secrets` and `redacted_text` columns.

    `secrets` holds the spans whose share of tree votes is at least `threshold`, sorted by start offset, each with its
    `probability`. Nested spans are dropped. The path provides no signal if `path_column` is omitted or its value is
    null. Null text yields no candidates and stays null.
    """
    text = F.col("text")
    candidates_col = temp_column_name()
    path = (F.col(path_column) if path_column else F.lit(None)).cast("string")
    candidate_spans = F.transform(
        find_spans(text, _CANDIDATE_PATTERNS),
        lambda span: project_span(span, features=_extract_features(span, path)),
    )
    scored_spans = F.zip_with(
        candidates_col,
        model.probabilities(candidates_col),
        lambda span, p: project_span(span, probability=p),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= threshold
    )

    docs = with_column_evaluated_once(
        with_column_evaluated_once(docs, candidates_col, candidate_spans),
        "secrets",
        drop_nested_spans(accepted_spans),
    )
    output_columns = {
        "n_candidates": F.size(candidates_col).cast("long"),
        "redacted_text": redact(text, F.col("secrets")),
    }
    return docs.withColumns(output_columns).drop(candidates_col)


def redact_secrets(
    docs: DataFrame, model: TreeModel, path_column: str | None = None
) -> DataFrame:
    """Replace each secret in `text` with a placeholder such as <TOKEN>, preserving all rows and other columns."""
    docs, columns = with_backup_columns(docs)
    columns["text"] = F.col("redacted_text").alias("text")
    return with_secrets(docs, model, path_column).select(*columns.values())


def _extract_features(span: Column, path: Column) -> Column:
    value, before = span["value"], span["before"]
    length = F.length(value)
    char_class_runs = F.regexp_count(
        value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return feature_array(
        [
            *(span["kind"] == kind for kind in KINDS),
            length,
            (char_class_runs - 1) / length,
            F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")),
            *(
                count_chars_in_class(value, char_class) / length
                for char_class in ("0-9", "A-Z", "a-z", "0-9a-fA-F", r"_/.\-")
            ),
            1
            - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", ""))
            / length,
            value.rlike(r"(.)\1{5}|^[<$%{]|(?i:example)"),
            path.rlike(
                r"(?i)(?<![a-z])(?:tests?|docs?|examples?|samples?|fixtures?)(?![a-z])"
            ),
            path.rlike(r"(?i)\.(?:env|ini|cfg|conf|properties|toml|ya?ml|pem)$"),
            path.rlike(r"(?i)(?:\.lock|-lock\.json|\.sum|\.min\.js|\.svg)$"),
            before.rlike(f"(?i){_SECRET_NAME_PATTERN}|bearer"),
            contains_keyword(F.substring(before, -16, 16), _NON_SECRET_KEYWORDS),
            before.rlike(r"[=:]\s*[\"'`]?\z"),
            span["after"].startswith("("),
        ]
    )
