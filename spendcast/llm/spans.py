"""Finding, selecting and replacing stretches of a text with SQL functions alone, all within the text's own row.

A span is a struct that begins with `start` and the exclusive `end`, in code points from 0, and its `kind`.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.llm.arrays import index_range, let, prefix_scan

CONTEXT_CHARACTERS = 40

# Matches are fenced with the first control character. Where a text has it, the second stands in while it is searched.
_FENCE, _STAND_IN = "\x01", "\x02"
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SpanPattern:
    """Java patterns without capturing groups: `body` is the span, and `lead` must come right before it.

    `hint` is a cheaper pattern that every text with a match also matches, so that the other texts are passed over.
    """

    kind: str
    body: str
    lead: str = ""
    hint: str = ""


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return each pattern's leftmost, non-overlapping matches with their `value` and the text `before` and `after`.

    Matches of different patterns may overlap. A null text has none.
    """
    found = [
        F.when(
            text.rlike(hint),
            F.concat(*(_find_pattern_matches(text, pattern) for pattern in alike)),
        ).otherwise(F.array())
        for hint, alike in groupby(patterns, key=lambda pattern: pattern.hint)
    ]
    return F.concat(*found)


def project_span(span: Column, **more: Column) -> Column:
    """Return a span's start, end and kind, followed by the given fields."""
    fields = {name: span[name] for name in ("start", "end", "kind")} | more
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def drop_nested_spans(spans: Column, fixed: Column | None = None) -> Column:
    """Return by start the spans that lie within no other, and of equal ones the first. `fixed` ones all stay."""

    def ranked(some: Column, optional: bool) -> Column:
        return F.transform(
            some,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("shortness"),
                F.lit(optional).alias("optional"),
                span.alias("span"),
            ),
        )

    def select(ordered: Column) -> Column:
        def stays(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda own, at: ~own["optional"]
                | (own["span"]["end"] > _previous_or_zero(reach, at)),
            )

        return let(prefix_scan(ordered["span"]["end"], F.greatest), stays)["span"]

    everything = (
        ranked(spans, True)
        if fixed is None
        else F.concat(ranked(fixed, False), ranked(spans, True))
    )
    return let(F.sort_array(everything), select)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by a mark of its kind, such as <EMAIL>. Overlapping spans take one mark. Null stays null."""

    def rewrite(ordered: Column, reach: Column, chunks: Column) -> Column:
        def up_to_mark(span: Column, at: Column) -> Column:
            mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            covered = _previous_or_zero(reach, at)
            return F.when(
                span["start"] >= covered,
                F.concat(_substring_from_chunks(chunks, covered, span["start"]), mark),
            )

        rest = _substring_from_chunks(chunks, F.element_at(reach, -1), F.length(text))
        return F.concat_ws("", F.transform(ordered, up_to_mark), rest)

    def with_spans(ordered: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        reach = prefix_scan(ordered["end"], F.greatest)
        return let(
            reach,
            lambda bound_reach: let(
                chunks, lambda bound: rewrite(ordered, bound_reach, bound)
            ),
        )

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), with_spans)).otherwise(
        text
    )


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Write spans as kind:start:end, joined by commas, by start and then in the order of `kinds`."""

    def entry(span: Column) -> Column:
        order = F.array_position(F.lit(list(kinds)), span["kind"])
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            span["start"].alias("start"), order.alias("order"), text.alias("text")
        )

    return F.array_join(F.sort_array(F.transform(spans, entry))["text"], ",")


def count_chars_in_class(value: Column, character_class: str) -> Column:
    """Return how many characters of a string belong to a class such as `0-9`."""
    return F.length(F.regexp_replace(value, f"[^{character_class}]", ""))


def contains_keyword(context: Column, words: Sequence[str]) -> Column:
    """Tell whether a context has one of the words, in any case, not as a part of a longer word."""
    return context.rlike(rf"(?<!\p{{L}})(?iu:{'|'.join(words)})(?!\p{{L}})")


def _find_pattern_matches(text: Column, pattern: SpanPattern) -> Column:
    """Splitting at the fences gives gaps and matches in turn, and their running lengths give the positions."""

    def spans(pieces: Column, ends: Column) -> Column:
        def span(number: Column) -> Column:
            at = 2 * number + 1
            before = F.concat_ws("", *(F.get(pieces, at - back) for back in (3, 2, 1)))
            after = F.concat_ws("", *(F.get(pieces, at + ahead) for ahead in (1, 2, 3)))
            return F.struct(
                ends[at - 1].alias("start"),
                ends[at].alias("end"),
                F.lit(pattern.kind).alias("kind"),
                pieces[at].alias("value"),
                F.substring(before, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(after, 1, CONTEXT_CHARACTERS).alias("after"),
            )

        return F.transform(index_range(F.shiftright(F.size(pieces), 1)), span)

    def locate(pieces: Column) -> Column:
        ends = prefix_scan(
            F.transform(pieces, lambda piece: F.length(piece)), operator.add
        )
        return let(ends, lambda bound: spans(pieces, bound))

    searched = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
    if pattern.lead:
        fenced = F.regexp_replace(
            searched, f"({pattern.lead})({pattern.body})", f"$1{_FENCE}$2{_FENCE}"
        )
    else:
        fenced = F.regexp_replace(searched, pattern.body, f"{_FENCE}$0{_FENCE}")
    return let(F.split(fenced, _FENCE), locate)


def _previous_or_zero(values: Column, at: Column) -> Column:
    return F.coalesce(F.get(values, at - 1), F.lit(0))


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """A substring of UTF-8 is found by walking from the start, so it is taken from just the chunks that hold it."""
    first = (start / _CHUNK_SIZE).cast("int")
    last = (end / _CHUNK_SIZE).cast("int")
    return F.substring(
        F.concat_ws("", F.slice(chunks, first + 1, last - first + 1)),
        start % _CHUNK_SIZE + 1,
        end - start,
    )
