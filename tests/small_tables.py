"""Small input tables for tests. All values are synthetic, including the deliberately malformed CSV lines and JSON."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.channels import SPEND_COLUMNS
from spendcast.sources import tables
from spendcast.sources.tables import Table

NOON = datetime(2025, 6, 2, 12)
SPEND_CSV_HEADER = "campaign,channel,date,total_clicks,total_cost,ads_served\n"

TableContents = list[tuple[Table, list[tuple]]]


def write(output_dir: Path, contents: TableContents) -> str:
    """Write each table as one Parquet file."""
    for table, rows in contents:
        write_parquet_file(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def write_parquet_file(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write rows as a Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl))),
        path,
    )


def make_edge_case_tables() -> TableContents:
    """Build every input table with nulls, duplicates, ties, extreme values and almost-valid values."""
    return [
        (tables.CAMPAIGN_SPEND, _make_spend_rows()),
        (tables.MONTHLY_REVENUE, _make_revenue_rows()),
        (tables.BUDGETS, _make_budget_rows()),
        (tables.SPEND_FILES, spend_files()),
        (tables.REVENUE_FILES, _make_revenue_file_rows()),
        (tables.SPEND_OUTCOMES, _make_outcome_rows()),
        (tables.BUDGET_PROPOSALS, _make_proposal_rows()),
        (tables.SLIDER_MOVES, _make_slider_move_rows()),
        (tables.STORED_MODELS, _make_model_rows()),
    ]


def make_empty_tables() -> TableContents:
    """Build every input table with no rows, except for one stored model."""
    return [
        (table, rows[:1] if table is tables.STORED_MODELS else [])
        for table, rows in make_edge_case_tables()
    ]


def make_delivery_rows(*files: tuple[str, str]) -> list[tuple]:
    """Build file delivery rows from (path, text) pairs, with timestamps one minute apart."""
    return [
        (i + 1, path, NOON + timedelta(minutes=i), text)
        for i, (path, text) in enumerate(files)
    ]


def spend_files() -> list[tuple]:
    """Build delivery rows for valid, malformed, empty, duplicate and corrected spend files."""
    base_csv = (
        SPEND_CSV_HEADER
        + "a,video,2024-01-05,1,10,100\na,video,2024-01-05,1,10,100\n,,,,,\nb,radio,2031-07-01,1,2,3"
    )
    quoted_csv = '\ufeffx\r\n"a, ""b""\\",email,"2024-02-29","","-0",007\r\n\r\n" é ",,2000-02-29,,5,\r\n'
    boundary_csv = f'{SPEND_CSV_HEADER}{"🎿" * 60},"{'""' * 60}",0001-01-01,{"9" * 30},,\nx\ry,video,9999-12-31,,1,\n'
    malformed_lines = [
        "a,video,2024-01-05,1,2",
        "a,video,2024-01-05,1,2,3,4",
        'a"b,video,2024-01-05,1,2,3',
        '"a"b,video,2024-01-05,1,2,3',
        '"a,video,2024-01-05,1,2,3',
        " ",
        f"{'x' * 61},video,2024-02-30,n/a,2,3",
        f'a,"{"🎿" * 61}",2024-01-05,1,2,3',
        *(
            f"a,video,{day},n/a,2,3"
            for day in (
                "2023-02-29",
                "1900-02-29",
                "2024-1-05",
                "0000-01-01",
                " 2024-01-05",
            )
        ),
        *(
            f"a,video,2024-01-05,1,2,{count}"
            for count in ("1.0", "+1", " 1", '"1,250"', "-", "٣", "1" * 39, "3\r")
        ),
    ]
    sequential_rows = make_delivery_rows(
        ("a.csv", base_csv),
        ("a.csv", base_csv),
        ("a.csv", SPEND_CSV_HEADER + "corrected,email,2024-01-06,2,20,200\n"),
        ("a.csv", base_csv),
        ("a.csv", SPEND_CSV_HEADER + "spoilt\n"),
        ("A.csv", base_csv),
        ("quoted.csv", quoted_csv),
        ("limits.csv", boundary_csv),
        (
            "bad.csv",
            SPEND_CSV_HEADER
            + "\ngood,video,2024-01-05,1,2,3\n"
            + "\n".join(malformed_lines),
        ),
        ("only bad.csv", SPEND_CSV_HEADER + SPEND_CSV_HEADER),
        ("only bad.csv", SPEND_CSV_HEADER + SPEND_CSV_HEADER),
        ("emptied.csv", base_csv),
        ("emptied.csv", ""),
        ("header.csv", 'not " a header'),
        ("no header.csv", "\nc,search_engine,2013-05-01,1,2,3\n"),
    )
    same_timestamp_rows = [
        (101, "tie.csv", NOON, base_csv),
        (100, "tie.csv", NOON, quoted_csv),
    ]
    return [
        *sequential_rows,
        *same_timestamp_rows,
        (102, "tie.csv", NOON - timedelta(days=1), boundary_csv),
    ]


def _make_revenue_file_rows() -> list[tuple]:
    valid_csv = 'year,month,revenue\n2024,1,10.5\n"2024","13",-1e3\r\n19,0,2.5E-1\n,,\n2031,7,4\n-999999999,007,""'
    malformed_csv = "h\n2024,1,pending\n2024,May,1\n2024,1,NaN\n2024,1,1d\n2024,1\n2024,1,1,5\n1234567890,1,1\n"
    return make_delivery_rows(
        ("a.csv", valid_csv),
        ("a.csv", valid_csv),
        ("a.csv", valid_csv + "\n"),
        ("b.csv", malformed_csv),
        ("c.csv", ""),
    )


def _make_spend_rows() -> list[tuple]:
    rng = random.Random(1)
    campaigns = [
        "brand",
        "Brand",
        "brand ",
        "caf\u00e9",
        "cafe\u0301",
        "🎿",
        "\uff5e",
        "",
        None,
        *"abcdefgh",
    ]
    base_rows = [
        (
            rng.choice(campaigns),
            channel,
            date(2019 + month // 12, month % 12 + 1, rng.randint(1, 28)),
        )
        + (
            rng.choice([None, 0, 5, 70]),
            rng.randint(100, 30_000),
            rng.choice([None, 0, 900]),
        )
        for month in range(61)
        for channel in SPEND_COLUMNS
        for _ in range(2)
    ]
    tied_rows = [
        (campaign, "video", date(2024, 1, 31), 1, 50, 2) for campaign in campaigns
    ]
    edge_cases = [
        *(
            ("gap", channel, date(2024, 2, 29), 1, None if channel == "email" else 9, 1)
            for channel in SPEND_COLUMNS
        ),
        *(
            ("other", channel, date(2024, 3, 1), 1, 7, 1)
            for channel in ("radio", "Video", " video", "", None)
        ),
        *(
            ("credit", channel, date(2024, 4, 1), 0, -1_500, 0)
            for channel in SPEND_COLUMNS
        ),
        *(
            ("zero", channel, date(2024, month, 1), 0, 0, 0)
            for channel in SPEND_COLUMNS
            for month in (5, 6, 7, 8)
        ),
        ("typo", "video", date(2023, 12, 31), 1, 10**20, 1),
        ("typo", "video", date(2023, 12, 31), 1, -(10**20), 1),
        ("old", "email", date(1969, 12, 31), 1, 1, 1),
        ("old", "email", date(1970, 1, 1), 1, 2, 1),
        ("undated", "video", None, 1, 3, 1),
    ]
    return [*base_rows, *base_rows[:3], *tied_rows, *edge_cases, *[(None,) * 6] * 3]


def _make_revenue_rows() -> list[tuple]:
    rng = random.Random(2)
    base_rows = [
        (2019 + month // 12, month % 12 + 1, rng.uniform(-50, 9e5))
        for month in range(65)
        for _ in range(2)
    ]
    edge_cases = [
        (2024, 6, math.nan),
        (2024, 6, 1.0),
        (2024, 7, None),
        (2024, 13, 2.0),
        (2024, 0, 0.0),
        (19, 1, -0.0),
    ]
    return [
        *base_rows,
        *base_rows[:2],
        *edge_cases,
        (None, None, 5.0),
        (2024, None, math.nan),
        (None, 1, math.inf),
    ]


def _make_budget_rows() -> list[tuple]:
    return [
        *[("June", 35, 50, 30, 85, 8.0)] * 2,
        ("June", 5, None, 0, -5, 7.5),
        ("June", 5, 10, 15, 20, math.nan),
        ("June", 5, 10, 15, 20, math.inf),
        ("June", None, None, None, None, 1.0),
        ("January", 35, 50, 30, 85, 8.0),
        ("December", 37, 15_000, 1, 2, None),
        *(
            (month, 10, 20, 30, 40, 99.0)
            for month in ("june", "Jun", "July ", "JULY", "", None, "🎿", "\uff5e")
        ),
        *[("July", 10, 20, 30, 40, 8.5)] * 2,
        ("July", 15_000, 0, 37, -5, 0.0),
        ("July", 10, None, 30, 40, 9.5),
        ("July", 0, 0, 0, 0, None),
    ]


def _make_outcome_rows() -> list[tuple]:
    rng = random.Random(3)

    def make_row(market_id: int | None, **overrides: float | None) -> tuple:
        values = {"year": 2024, "month": rng.randint(1, 5)} | {
            name: rng.randint(0, 10**5) for name in SPEND_COLUMNS
        }
        a, b, c, d = ((values | overrides)[name] or 0 for name in SPEND_COLUMNS)
        revenue = (
            2e5
            + 6 * a
            + 4 * b
            + 3 * c
            + 2 * d
            + a * b / 5e4
            - a * a / 4e4
            + rng.gauss(0, 3e4)
        )
        return market_id, *(values | {"revenue": revenue} | overrides).values()

    rows = [
        *(make_row(1) for _ in range(120)),
        *(make_row(2, video=0) for _ in range(30)),
        *(make_row(3) for _ in range(29)),
        *(make_row(4, revenue=812_345.1) for _ in range(31)),
        *(
            make_row(2**60 + 1, video=5_000, email=spend, social_media=2 * spend)
            for spend in range(0, 40_000, 1_000)
        ),
        *(make_row(None) for _ in range(5)),
        *(
            make_row(1, **{name: None})
            for name in ("year", "month", "revenue", *SPEND_COLUMNS)
        ),
        *(make_row(6, revenue=revenue) for revenue in (math.nan, math.inf, -math.inf)),
        *(make_row(7, revenue=revenue) for revenue in (-5e5, 9e6)),
        *[make_row(7, month=13)] * 3,
    ]
    return [(7 * i - 70, *values) for i, values in enumerate(rows)]


def _make_proposal_rows() -> list[tuple]:
    rng = random.Random(4)
    base_rows = [
        (
            100 - i,
            rng.choice([1, 2, 3, None]),
            NOON + timedelta(seconds=rng.randrange(3)),
        )
        + (
            *(5 * rng.randrange(21) for _ in range(4)),
            rng.choice([True, True, False, None]),
        )
        for i in range(40)
    ]
    valid_budgets = [(0, 0, 0, 0), (0, 0, 0, 0), (100, 100, 100, 100), (100, 0, 100, 0)]
    invalid_budgets = [
        (None, 5, 5, 5),
        (5, -5, 5, 5),
        (5, 5, 37, 5),
        (5, 5, 5, 105),
        (2**63 - 1, -(2**63), 5, 5),
    ]
    edge_cases = [
        (i, 4, NOON + timedelta(hours=i), *budget, True)
        for i, budget in enumerate(valid_budgets + invalid_budgets)
    ]
    return [*base_rows, *edge_cases, *base_rows[:5], *edge_cases[3:6]]


def _make_slider_move_rows() -> list[tuple]:
    rng = random.Random(5)
    labels = [
        "Search engine",
        "SOCIAL  media",
        " video",
        "Email",
        "e mail",
        "E-mail",
        "Search\u00a0engine",
        None,
    ]
    moves = [
        (
            1_000 - i,
            rng.choice([1, 1, 1, 2, 3]),
            NOON + timedelta(seconds=rng.randrange(20)),
        )
        + (rng.choice(labels), rng.choice([0, 5, 35, 60, 100, 37, -5, 105, None]))
        for i in range(200)
    ]
    return [*moves, *moves[:20], (1, 8, NOON, "Video", 5), (2, 9, NOON, "Radio", 5)]


def _make_model_rows() -> list[tuple]:
    def make_term(
        powers: tuple[int, ...], weight: float, mean: float = 0.0, scale: float = 1.0
    ) -> dict:
        power_fields = {
            f"{name}_power": power
            for name, power in zip(SPEND_COLUMNS, powers, strict=True)
        }
        return power_fields | {"mean": mean, "scale": scale, "weight": weight}

    linear_terms = [
        make_term((1, 0, 0, 0), 9e4, 5e4, 3e4),
        make_term((0, 0, 0, 1), 2.0),
        make_term((0, 0, 0, 1), 1.0),
    ]
    # Symmetric in two channels to force ties in searches. Ignores email, and predicts half-integer and negative values.
    current_terms = [
        *(make_term(powers, 8.0) for powers in ((1, 0, 0, 0), (0, 1, 0, 0))),
        *(
            make_term(powers, -1.0, 0.0, 20_000.0)
            for powers in ((2, 0, 0, 0), (0, 2, 0, 0))
        ),
        make_term((0, 0, 3, 0), 1.0, 0.0, 1e9),
        make_term((0, 0, 0, 0), 3.0, 0.5),
    ]
    edge_case_metrics = [
        None,
        "",
        '{"R2_train": 0.8, "R2_te',
        '{"R2_train": 0.8} and more',
        '{"R2_train": 0.8}]',
        '{"R2_train": 0.8}}',
        '[{"R2_train": 0.8}]',
        "{'R2_train': 0.8}",
        '{"r2_train": 0.8, "inner": {"R2_test": 0.7}}',
        '{"R2_train": "0.8", "R2_test": -1e-2}',
        '{"R2_train": [0.8], "R2_test": 1}',
        '{"R2_train": "NaN", "R2_test": true}',
    ]
    return [
        (
            11,
            "PREDICT_ROI",
            "v11",
            NOON,
            None,
            '{"R2_train": 0.9, "R2_test": 0.8}',
            -100_000.0,
            current_terms,
        ),
        (
            9,
            "PREDICT_ROI",
            "v9",
            NOON,
            "Older",
            ' {\n"folds": 10, "R2_test": 0.5}\n',
            7e5,
            linear_terms,
        ),
        *(
            (20 + i, "predict_roi", f"v{i}", NOON, "", metrics_json, 1.0, linear_terms)
            for i, metrics_json in enumerate(edge_case_metrics)
        ),
    ]
