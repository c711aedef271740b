"""Validate and deduplicate budget proposals. Rows with the same `proposal_id` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS
from spendcast.functions.sliders import SLIDER_MAX, has_valid_slider_values


def filter_valid_proposals(proposals: DataFrame) -> DataFrame:
    """Return the ID and budgets of each distinct proposal with valid slider values."""
    return (
        proposals.filter(has_valid_slider_values())
        .select("proposal_id", *BUDGET_COLUMNS)
        .distinct()
    )


def invalid_proposals(proposals: DataFrame) -> DataFrame:
    """Return distinct invalid proposals with the first applicable `reason`: 'missing', 'out_of_range' or 'off_step'."""
    reason = (
        F.when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in BUDGET_COLUMNS)), "missing"
        )
        .when(
            (F.least(*BUDGET_COLUMNS) < 0) | (F.greatest(*BUDGET_COLUMNS) > SLIDER_MAX),
            "out_of_range",
        )
        .otherwise("off_step")
    )
    return (
        proposals.filter(~has_valid_slider_values())
        .distinct()
        .withColumn("reason", reason)
    )


def filter_saved_plans(proposals: DataFrame) -> DataFrame:
    """Keep valid proposals that are marked `saved` and have a non-null `planner_id`."""
    return proposals.filter(
        F.col("saved") & F.col("planner_id").isNotNull() & has_valid_slider_values()
    )


def latest_per_planner(plans: DataFrame) -> DataFrame:
    """Return each planner's most recently submitted plan, breaking ties by highest `proposal_id`."""
    latest = F.max_by(
        F.struct(*plans.columns), F.struct("submitted_at", "proposal_id")
    ).alias("plan")
    return plans.groupBy("planner_id").agg(latest).select("plan.*")
