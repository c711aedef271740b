"""Quality rules as a ledger: texts are read once, and every later decision is bit arithmetic on small rows.

`build_ledger` measures each text and sets one bit per failed rule. A `Policy` says which bits reject a document, so a
new policy, a comparison of two, or the effect of leaving a rule out needs no second look at the texts. Everything is
SQL, and only the reports shuffle, one row per bit pattern.

Words are cut at ASCII white space and lines at line feeds. A null text has neither, and fails `too_few_words`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import index_range, let, total
from spendcast.llm.frames import flatten_struct, with_column_evaluated_once

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5

# Common English insults.
ABUSIVE_WORDS = (
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition on the measurements. Stored ledgers rely on its `bit`, so a changed rule takes a new one."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule(3, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
    QualityRule(4, "stuttering", "100 * n_stutters > 30 * n_words"),
    QualityRule(
        5, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
    ),
    QualityRule(6, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(9, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(10, "no_sentence_end", "NOT has_sentence_end"),
    QualityRule(11, "abusive_words", "n_abusive_words >= 2"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0
    rules: tuple[QualityRule, ...] = RULES

    def mask(self, names: Iterable[str]) -> int:
        """Return the bits of the named rules."""
        bits = {rule.name: rule.bit for rule in self.rules}
        if unknown := set(names) - set(bits):
            raise ValueError(f"No such rules: {sorted(unknown)}")
        return sum(1 << bits[name] for name in set(names))

    def keeps(self, failure_bits: Column) -> Column:
        """Return the verdict on a ledger row's bits. It raises if the row was never tested by one of the rules."""
        fatal = self.mask(self.fatal)
        minor = self.mask(self.minor)
        few_minor = F.bit_count(failure_bits.bitwiseAND(minor)) <= self.tolerated
        verdict = (failure_bits.bitwiseAND(fatal) == 0) & few_minor
        outdated = F.raise_error(
            f"The ledger lacks rules of policy {self.version}; build it again"
        )
        return F.when(
            F.col("tested_bits").bitwiseAND(fatal | minor) == fatal | minor, verdict
        ).otherwise(outdated)


MINIMAL_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*MINIMAL_POLICY.fatal, "many_symbols", "mostly_capitals", "stuttering"),
    minor=(
        "odd_word_length",
        "few_letters",
        "repeated_lines",
        "mostly_bullets",
        "trailing_off",
        "no_sentence_end",
    ),
    tolerated=1,
)
STRICT_POLICY = replace(
    STANDARD_POLICY,
    version=3,
    fatal=(*STANDARD_POLICY.fatal, "abusive_words"),
    tolerated=0,
)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return per row its `doc_id`, the measurements, the `failure_bits`, and the `tested_bits` of all the rules."""
    bits = [rule.bit for rule in rules]
    if not bits or len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs its own bit, from 0 to 62")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = with_column_evaluated_once(
        texts, "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    cut = with_column_evaluated_once(
        cut,
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    cut = with_column_evaluated_once(cut, "characters", F.concat_ws("", "words"))
    measured = with_column_evaluated_once(
        cut, "measured", _compute_text_metrics(abusive_words)
    ).select("doc_id", "measured")
    failures = " | ".join(
        f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules
    )
    tested = F.lit(sum(1 << bit for bit in bits)).cast("long")
    return flatten_struct(measured, "measured").withColumns(
        {"failure_bits": F.expr(failures), "tested_bits": tested}
    )


def store_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a ledger to a new Parquet folder and return it as read from there."""
    ledger.write.parquet(path)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept`, the `policy_version`, and `failed_rules`: the names of all failed rules, joined by commas."""
    bits = F.col("failure_bits")
    failed = (
        F.when(F.getbit(bits, F.lit(rule.bit)) == 1, rule.name) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return per rule how many documents fail it, and how many documents and words the policy would regain without it.

    `also_failed_bits` has the bits that all documents which fail the rule share, which shows rules that add nothing.
    """
    rules = (
        F.struct(F.lit(rule.name).alias("rule"), F.expr(f"{1 << rule.bit}L AS mask"))
        for rule in policy.rules
    )
    bits = F.col("failure_bits")
    fails = bits.bitwiseAND(F.col("mask")) != 0
    regained = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(F.bitwise_not("mask"))
    )
    return (
        _aggregate_by_failure_pattern(ledger)
        .select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            _sum_if(fails, "n_documents").alias("n_failed"),
            _sum_if(regained, "n_documents").alias("n_regained"),
            _sum_if(regained, "n_words").alias("words_regained"),
            F.bit_and(F.when(fails, bits.bitwiseXOR(F.col("mask")))).alias(
                "also_failed_bits"
            ),
        )
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by the verdicts `kept_before` and `kept_after` a change of policy."""
    bits = F.col("failure_bits")
    verdicts = _aggregate_by_failure_pattern(ledger).groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    )
    return verdicts.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _aggregate_by_failure_pattern(ledger: DataFrame) -> DataFrame:
    by_pattern = ledger.groupBy("failure_bits", "tested_bits")
    return by_pattern.agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _sum_if(condition: Column, name: str) -> Column:
    return F.sum(F.when(condition, F.col(name)).otherwise(0))


def _compute_text_metrics(abusive_words: Sequence[str]) -> Column:
    words = F.col("words")
    lines = F.col("lines")
    characters = F.col("characters")

    def characters_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(characters, pattern, ""))

    def lines_with(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    abusive = "|".join(rf"\Q{word}\E" for word in abusive_words) or "(?!)"
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(characters),
        "n_symbols": F.length(characters) - characters_without("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_letters": characters_without(r"\P{L}"),
        "n_capitals": F.length(characters) - characters_without(r"\p{Lu}"),
        "n_stutters": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": lines_with(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_abusive_words": F.regexp_count(
            "text", F.lit(rf"(?<!\p{{L}})(?i:{abusive})(?!\p{{L}})")
        ),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        characters.rlike(r"[.!?。]").alias("has_sentence_end"),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sorting puts equal windows side by side. Most texts skip it, because all their windows' hashes differ."""
    starts = index_range(F.size(words) - _REPEAT_WINDOW + 1)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return (own["words"] == F.get(ordered, at - 1)["words"]) | (
                own["words"] == F.get(ordered, at + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        whole = F.lit(_REPEAT_WINDOW)
        return total(
            F.transform(
                repeated, lambda own, at: F.least(own - F.get(repeated, at - 1), whole)
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    all_differ = let(
        hashes, lambda bound: F.size(F.array_distinct(bound)) == F.size(bound)
    )
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(windows), repeated_starts), covered)
    )
