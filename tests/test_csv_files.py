"""Test CSV line validation and that splitting a file into blocks does not affect the results."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from spendcast.functions.csv_text import CsvFormat
from spendcast.operators import csv_files
from spendcast.session import create_literal_df
from spendcast.sources.tables import CAMPAIGN_SPEND, SPEND_FILES
from tests import small_tables
from tests.compare import assert_same_rows

COLUMNS = CAMPAIGN_SPEND.columns
FORMAT = CsvFormat(COLUMNS)


def split_text_into_blocks(spark, text, lines_per_block=csv_files.LINES_PER_BLOCK):
    delivery_df = create_literal_df(
        spark, small_tables.make_delivery_rows(("f.csv", text)), SPEND_FILES.ddl
    )
    return csv_files.split_into_blocks(delivery_df, lines_per_block)


def test_date_validation_matches_calendar(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    candidate_dates = [
        (year, month, day)
        for year in (0, 1, 1900, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    candidate_dates += [(year, 2, 29) for year in range(10_000)]
    expected = [
        ("{:04}-{:02}-{:02}".format(*day), is_valid_date(*day))
        for day in candidate_dates
    ]
    lines_df = create_literal_df(spark, expected, "line string, is_real boolean")
    assert_same_rows(
        lines_df.select("line", CsvFormat({"day": "date"}).fits(lines_df.line)),
        expected,
    )


def test_bad_lines_report_line_number_and_first_error(spark):
    # Synthetic input with malformed lines.
    lines = [
        "header",
        "",
        "a,b",
        f"{'x' * 61},,never,n/a,,",
        ",,never,n/a,,",
        ",,,,,",
        ",,,,,n/a",
    ]
    actual_df = csv_files.bad_lines(
        split_text_into_blocks(spark, "\r\n".join(lines)), FORMAT
    ).select("line_no", "reason", "raw_line")
    expected_reasons = {3: "fields", 4: "length", 5: "date", 7: "number"}
    assert_same_rows(
        actual_df,
        [
            (line_no, reason, lines[line_no - 1])
            for line_no, reason in expected_reasons.items()
        ],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize(("delimiter", "header_lines"), [(",", 1), ("|", 0), ("\t", 9)])
def test_csv_round_trip_preserves_rows(spark, quoting, delimiter, header_lines):
    rng = random.Random(0)

    def random_text():
        return (
            "".join(
                rng.choices('a |,"\\#\t\0é🎿\u2028', k=rng.choice([0, 1, 2, 5, 60]))
            )
            or None
        )

    def random_decimal():
        return rng.choice(
            [None, Decimal(0), Decimal(-7), Decimal(10**38 - 1), Decimal(1 - 10**38)]
        )

    rows = [
        (
            random_text(),
            random_text(),
            date.fromordinal(rng.randint(1, date.max.toordinal())),
            random_decimal(),
            random_decimal(),
            random_decimal(),
        )
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(
        [list(COLUMNS)] * header_lines + rows
    )
    blocks_df = split_text_into_blocks(spark, buffer.getvalue(), 7)
    csv_format = CsvFormat(COLUMNS, delimiter, header_lines)
    assert csv_files.bad_lines(blocks_df, csv_format).isEmpty()
    assert_same_rows(
        csv_files.select_valid_rows(
            csv_files.parse_lines(blocks_df, csv_format)
        ).select(*COLUMNS),
        rows,
    )


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_results_are_independent_of_block_size(spark, lines_per_block):
    deliveries_df = create_literal_df(
        spark, small_tables.spend_files(), SPEND_FILES.ddl
    )
    small_blocks_df, whole_files_df = (
        csv_files.split_into_blocks(deliveries_df, size)
        for size in (lines_per_block, 10_000)
    )
    assert small_blocks_df.count() > whole_files_df.count() == deliveries_df.count()
    assert_same_rows(
        csv_files.bad_lines(small_blocks_df, FORMAT),
        csv_files.bad_lines(whole_files_df, FORMAT),
    )
    stats_dfs = (
        csv_files.compute_file_stats(csv_files.parse_lines(blocks_df, FORMAT))
        for blocks_df in (small_blocks_df, whole_files_df)
    )
    assert_same_rows(*(stats_df.drop("content_hash") for stats_df in stats_dfs))


def test_large_file_is_split_and_validated_through_last_line(spark):
    very_long_line = '"' + 'x""' * 200_000 + '",,,,,'
    blocks_df = split_text_into_blocks(
        spark, "header\n" + "a,video,2024-01-05,1,2,3\n" * 100_000 + very_long_line
    )
    assert blocks_df.count() == 6
    assert_same_rows(
        csv_files.bad_lines(blocks_df, FORMAT).select("line_no", "reason"),
        [(100_002, "length")],
    )
