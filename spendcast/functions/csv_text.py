"""Validate CSV lines against a schema and parse their fields.

Spark's CSV reader repairs stray quotes and accepts '1,250' as a decimal. Rejecting such lines, and reporting which
line failed and why, requires stricter rules. The rules are regexes, so a valid line needs only a single match.

Fields may be double-quoted, with inner quotes escaped by doubling. Nothing is trimmed, and an empty field is null.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 60
DELIMITERS = (",", ";", "|", "\t")

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_4_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_VALID_DATE_PATTERN = rf"(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:\d\d{_MULTIPLE_OF_4_PATTERN}|{_MULTIPLE_OF_4_PATTERN}00)-02-29"

# Regexes for valid values of each non-string SQL type. Possessive quantifiers keep matching linear and avoid stack
# overflows on long lines.
_VALUE_PATTERNS = {
    "date": _VALID_DATE_PATTERN,
    "int": r"-?\d{1,9}+",
    "decimal(38,0)": r"-?\d{1,38}+",
    "double": r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?",
}
_ERROR_REASON_BY_TYPE = {
    "string": "length",
    "date": "date",
    "int": "number",
    "decimal(38,0)": "number",
    "double": "number",
}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV file's schema (column names and SQL types) and dialect. Fields map to columns by position."""

    columns: Mapping[str, str]
    delimiter: str = ","
    header_lines: int = 1
    max_text_length: int | None = MAX_TEXT_LENGTH

    def __post_init__(self) -> None:
        if self.delimiter not in DELIMITERS:
            raise ValueError(
                f"The delimiter must be one of {DELIMITERS}, not {self.delimiter!r}"
            )

    def fits(self, line: Column) -> Column:
        """Return whether a line is valid UTF-8 and has exactly one valid, correctly quoted field per column."""
        return F.is_valid_utf8(line) & self._first_fields_fit(line, len(self.columns))

    def first_fault(self, invalid_line: Column) -> Column:
        """Return the error reason: 'encoding', 'fields' (bad quoting or field count), or the first invalid field's."""
        reason = F.when(~F.is_valid_utf8(invalid_line), "encoding").when(
            ~self._first_fields_fit(invalid_line, 0), "fields"
        )
        for num_fields, sql_type in enumerate(self.columns.values(), start=1):
            reason = reason.when(
                ~self._first_fields_fit(invalid_line, num_fields),
                _ERROR_REASON_BY_TYPE[sql_type],
            )
        return reason

    def split(self, line: Column) -> Column:
        """Split a correctly quoted line into fields, preserving the quotes."""
        field_pattern = F.lit(f"{re.escape(self.delimiter)}({self._text_pattern('*')})")
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), line), field_pattern
        )
        return F.when(line.contains('"'), raw_fields).otherwise(
            F.split(line, re.escape(self.delimiter))
        )

    def _first_fields_fit(self, line: Column, num_fields: int) -> Column:
        types = enumerate(self.columns.values())
        patterns = (
            self._field_pattern(sql_type) if i < num_fields else self._text_pattern("*")
            for i, sql_type in types
        )
        return line.rlike(rf"\A{re.escape(self.delimiter).join(patterns)}\z")

    def _field_pattern(self, sql_type: str) -> str:
        if sql_type == "string":
            return self._text_pattern(f"{{0,{self.max_text_length or ''}}}")
        return f'(?:{_VALUE_PATTERNS[sql_type]}|"(?:{_VALUE_PATTERNS[sql_type]})?")?'

    def _text_pattern(self, quantifier: str) -> str:
        return f'(?:"(?:[^"]|""){quantifier}+"|[^"{self.delimiter}]{quantifier}+)'


def parse_field(field_sql: str, sql_type: str) -> Column:
    """Unquote an already validated field and cast it to `sql_type`."""
    unquoted = (
        f"""replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    text = f"""IF(startswith({field_sql}, '"'), {unquoted}, {field_sql})"""
    return F.expr(
        f"""IF({field_sql} IN ('', '""'), NULL, CAST({text} AS {sql_type}))"""
    )
