"""Small test corpora. All texts are synthetic, and the malformed and nonsensical ones are intentional."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄRGER İstanbul ΟΔΟΣ ärger a\u00a0b\u2003c \x1c\x85",
    "😀 two 😀😀 emoji 𝔘 and 中文字符",
    "nul\x00and\x01control\x02 characters",
    "line\r\nline\r\nline\n\n \nline",
    "spaces at the end   ",
    "<|endoftext|> it's  isn't e\u0301 \u0301",
    "x" * 5000,
    "again " * 300,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "text_key fingerprint words count score row block spans ids n_hit n_known item_ids path first".split()


def prose(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, plus a text longer than one slice, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 330_000)], -3))
    return [
        *rows,
        (100, prose(1, 30)),
        (100, prose(1, 30)),
        (100, prose(2, 30)),
        (None, prose(3, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, a column for each conflicting name and one with a dot in its name."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns(
        {name: F.lit("clash") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame, *, shuffles: bool = False) -> None:
    """Assert that the physical plan has no Python UDFs, and no exchanges unless `shuffles` is set."""
    assert not re.search(
        "Python|Pandas|Arrow" if shuffles else "Python|Pandas|Arrow|Exchange",
        get_physical_plan(df),
    )
