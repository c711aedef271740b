"""Names, schemas and storage layouts of all input and output tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from spendcast.channels import BUDGET_COLUMNS, SPEND_COLUMNS
from spendcast.functions.periods import PERIOD_COLUMNS


@dataclass(frozen=True)
class Table:
    """A table's schema and write semantics.

    If `columns` is empty, the schema is inferred from the data files. `max_lengths` limits string column lengths, in
    code points. `subfolders` lists the partition columns and is supported only for overwrite-only tables.

    A `key` enables upserts: for each key, the row with the highest `newest_by` is kept, with ties going to the latest
    write. With `replaced_by`, all rows that share the same values in those columns are replaced as a group.
    """

    name: str
    columns: Mapping[str, str]
    comment: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    subfolders: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    replaced_by: tuple[str, ...] = ()

    @property
    def resolved_on_read(self) -> bool:
        """Whether the table is merge-on-read, meaning its files may contain superseded rows."""
        return bool(self.key or self.replaced_by)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **extra_columns: str) -> Table:
        """Return a copy with columns added or retyped. Added columns read as null for rows written without them."""
        return replace(self, columns={**self.columns, **extra_columns})

    def too_long(self, column: str) -> str:
        """Return a SQL predicate matching values that exceed the column's maximum length, including trailing spaces."""
        return f"length({column}) > {self.max_lengths[column]}"


AMOUNT_TYPE = "decimal(38,0)"

_PERIOD_FIELDS = dict.fromkeys(PERIOD_COLUMNS, "int")
_SPEND_FIELDS = dict.fromkeys(SPEND_COLUMNS, "bigint")
_MONTHLY_SPEND_FIELDS = dict.fromkeys(SPEND_COLUMNS, AMOUNT_TYPE)
_BUDGET_FIELDS = dict.fromkeys(BUDGET_COLUMNS, "bigint")
_DELIVERY_FIELDS = {
    "delivery_id": "bigint",
    "file_path": "string",
    "arrived_at": "timestamp_ntz",
}
_LOAD_HISTORY_FIELDS = {
    **_DELIVERY_FIELDS,
    "content_hash": "string",
    "data_lines": "bigint",
    "bad_lines": "bigint",
    "status": "string",
}
_BAD_LINE_FIELDS = {
    "delivery_id": "bigint",
    "line_no": "int",
    "file_path": "string",
    "reason": "string",
    "raw_line": "string",
}
_POWERS_DDL = ", ".join(f"{name}_power: int" for name in SPEND_COLUMNS)
_MODEL_FIELDS = {
    "intercept": "double",
    "terms": f"array<struct<{_POWERS_DDL}, mean: double, scale: double, weight: double>>",
}
_FORECAST_FIELDS = {
    "proposal_id": "bigint",
    **_BUDGET_FIELDS,
    "predicted_revenue": "double",
    "roi": "double",
}
_VERSIONED_FORECAST_FIELDS = {
    **_BUDGET_FIELDS,
    "version_name": "string",
    "roi": "double",
}

# Base tables

CAMPAIGN_SPEND = Table(
    "campaign_spend",
    {
        "campaign": "string",
        "channel": "string",
        "date": "date",
        "total_clicks": AMOUNT_TYPE,
        "total_cost": AMOUNT_TYPE,
        "ads_served": AMOUNT_TYPE,
    },
    "Daily clicks, cost and ads served per campaign and channel",
    max_lengths={"campaign": 60, "channel": 60},
)
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    {**_PERIOD_FIELDS, "revenue": "double"},
    "Revenue postings, many per month",
)
BUDGETS = Table(
    "budget_allocations_and_roi",
    {"month": "string", **_BUDGET_FIELDS, "roi": "double"},
    "Saved budgets per channel, with the booked or forecast ROI of their month",
    max_lengths={"month": 30},
)
BASE_TABLES = (CAMPAIGN_SPEND, MONTHLY_REVENUE, BUDGETS)

# Other inputs

SPEND_FILES = Table(
    "spend_files",
    {**_DELIVERY_FIELDS, "csv_text": "string"},
    "Delivered CSV files of spend",
)
REVENUE_FILES = Table(
    "revenue_files", SPEND_FILES.columns, "Delivered CSV files of revenue"
)
SPEND_OUTCOMES = Table(
    "spend_outcomes",
    {
        "row_id": "bigint",
        "market_id": "bigint",
        **_PERIOD_FIELDS,
        **_SPEND_FIELDS,
        "revenue": "double",
    },
    "Labeled rows for training: one outlet's spend and revenue in one month",
)
BUDGET_PROPOSALS = Table(
    "budget_proposals",
    {
        "proposal_id": "bigint",
        "planner_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **_BUDGET_FIELDS,
        "saved": "boolean",
    },
    "Budgets sent in for a forecast; a proposal may be delivered more than once",
)
SLIDER_MOVES = Table(
    "slider_moves",
    {
        "move_id": "bigint",
        "planner_id": "bigint",
        "moved_at": "timestamp_ntz",
        "slider_label": "string",
        "budget": "bigint",
    },
    "Single slider changes in the planning app; a move may be delivered more than once",
)

# Ingestion

SPEND_LOADS = Table(
    "spend_load_history", _LOAD_HISTORY_FIELDS, "What became of each spend delivery"
)
REVENUE_LOADS = Table(
    "revenue_load_history", _LOAD_HISTORY_FIELDS, "What became of each revenue delivery"
)
SPEND_QUARANTINE = Table(
    "spend_bad_lines", _BAD_LINE_FIELDS, "Spend lines that fail the load"
)
REVENUE_QUARANTINE = Table(
    "revenue_bad_lines", _BAD_LINE_FIELDS, "Revenue lines that fail the load"
)
CORRECTED_SPEND = Table(
    "corrected_spend",
    {"file_path": "string", "delivery_id": "bigint", **CAMPAIGN_SPEND.columns},
    "The rows of each path's last good delivery",
    replaced_by=("file_path",),
)
SPEND_CORRECTION_HISTORY = Table(
    "spend_correction_history",
    _LOAD_HISTORY_FIELDS,
    "Deliveries applied to corrected_spend, or rejected",
)
SPEND_PER_FILE = Table(
    "spend_per_file",
    {
        "file_path": "string",
        **_PERIOD_FIELDS,
        "channel": "string",
        "total_cost": AMOUNT_TYPE,
    },
    "The monthly spend in each path's last good delivery",
    replaced_by=("file_path",),
)
REVENUE_PER_FILE = Table(
    "revenue_per_file",
    {"file_path": "string", **MONTHLY_REVENUE.columns},
    "The monthly revenue in each path's last good delivery",
    replaced_by=("file_path",),
)
SPEND_FILE_LOAD_STATUS = Table(
    "spend_file_verdicts",
    _LOAD_HISTORY_FIELDS,
    "Deliveries applied to spend_per_file, or rejected",
)
REVENUE_FILE_LOAD_STATUS = Table(
    "revenue_file_verdicts",
    _LOAD_HISTORY_FIELDS,
    "Deliveries applied to revenue_per_file, or rejected",
)

# Monthly tables

SPEND_EXPORT = Table(
    "spend_by_month",
    {**CAMPAIGN_SPEND.columns, **_PERIOD_FIELDS},
    "Daily spend, laid out by month",
    subfolders=PERIOD_COLUMNS,
)
SPEND_PER_MONTH = Table(
    "spend_per_month",
    {**_PERIOD_FIELDS, **_MONTHLY_SPEND_FIELDS},
    "Monthly spend, one column per channel",
)
SPEND_AND_REVENUE_PER_MONTH = Table(
    "spend_and_revenue_per_month",
    {**SPEND_PER_MONTH.columns, "revenue": "double"},
    "Monthly spend beside revenue",
)
FEATURES = Table(
    "marketing_budgets_features",
    {**_MONTHLY_SPEND_FIELDS, "revenue": "double"},
    "Complete months for training",
)
DERIVED_TABLES = (SPEND_PER_MONTH, SPEND_AND_REVENUE_PER_MONTH, FEATURES)

# Models

STORED_MODELS = Table(
    "stored_models",
    {
        "version_id": "bigint",
        "model_name": "string",
        "version_name": "string",
        "logged_at": "timestamp_ntz",
        "remark": "string",
        "metrics": "string",
        **_MODEL_FIELDS,
    },
    "Model versions with their parameters and logged metrics",
    key=("model_name", "version_name"),
)
MARKET_MODELS = Table(
    "market_models",
    {
        "market_id": "bigint",
        "row_count": "bigint",
        "r2": "double",
        "rmse": "double",
        "model_saved": "boolean",
        **_MODEL_FIELDS,
    },
    "Each market's scores, and the parameters of the models that were accepted",
)
TRAINING_REPORTS = Table(
    "training_reports",
    {
        "run": "bigint",
        "n_train": "bigint",
        "n_test": "bigint",
        "cv_r2": "double",
        "r2_train": "double",
        "threshold_train": "double",
        "r2_test": "double",
        "threshold_test": "double",
        "model_saved": "boolean",
        "version_name": "string",
    },
    "One report per run of continuous retraining, with the version that it published",
)
INCREMENTAL_FIT_METRICS = Table(
    "running_fits",
    {
        "n_train": "bigint",
        "n_test": "bigint",
        "r2_train": "double",
        "r2_test": "double",
        "passes": "boolean",
        "train_summary": "binary",
        "test_summary": "binary",
    },
    "After each batch of labeled rows, the scores and summaries of all rows so far",
)
MONTHLY_SCORES = Table(
    "monthly_model_scores",
    {
        **_PERIOD_FIELDS,
        "row_count": "bigint",
        "rmse": "double",
        "r2": "double",
        "needs_retraining": "boolean",
    },
    "The current model's accuracy per month",
)

# Planning

INVALID_PROPOSALS = Table(
    "invalid_proposals",
    {**BUDGET_PROPOSALS.columns, "reason": "string"},
    "Proposals that no slider setting gives",
)
STREAMED_INVALID_PROPOSALS = replace(
    INVALID_PROPOSALS, name="streamed_invalid_proposals"
)
PROPOSAL_FORECASTS = Table(
    "proposal_forecasts", _FORECAST_FIELDS, "The forecast of each valid proposal"
)
FORECAST_LOOKUP = Table(
    "forecast_lookup",
    {
        **_BUDGET_FIELDS,
        "predicted_revenue": "double",
        "roi": "double",
        "baseline_roi": "double",
        "change_pct": "double",
    },
    "The forecast of every slider setting",
)
LATEST_PLANS = Table(
    "latest_plans",
    {
        "planner_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "proposal_id": "bigint",
        **_VERSIONED_FORECAST_FIELDS,
    },
    "Each planner's latest saved proposal",
    key=("planner_id",),
    newest_by=("submitted_at", "proposal_id"),
)
LIVE_FORECASTS = Table(
    "live_forecasts",
    {
        "planner_id": "bigint",
        **_VERSIONED_FORECAST_FIELDS,
        "changed_in_batch": "bigint",
    },
    "Each planner's current sliders and their forecast",
    key=("planner_id",),
)
FORECAST_UPDATES = Table(
    "forecast_updates", LIVE_FORECASTS.columns, "Every change to live_forecasts"
)
STREAMED_FORECASTS = Table(
    "streamed_forecasts",
    {"proposal_id": "bigint", "planner_id": "bigint", **_VERSIONED_FORECAST_FIELDS},
    "The forecast of each valid proposal by the version that was the latest when it arrived",
)
UNFORECAST_PROPOSALS = replace(INVALID_PROPOSALS, name="unforecast_proposals")

_TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}


def table_named(name: str) -> Table:
    """Look up a table by name, case-insensitively. Tables not defined here infer their schema from their files."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no table name: use letters, digits and underscores, beginning with a letter"
        )
    return _TABLES_BY_NAME.get(name.lower(), Table(name.lower(), {}, ""))
