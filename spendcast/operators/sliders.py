"""Derive budgets from slider move events. Rows with the same `move_id` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS, CHANNEL_CODES, CHANNELS
from spendcast.functions.sliders import label_to_code, is_valid_slider_value
from spendcast.operators.skew import find_skewed_keys, forward_fill, last_non_null

_MOVE_ORDER = ("moved_at", "move_id")


def filter_valid_moves(moves: DataFrame) -> DataFrame:
    """Keep the moves that set a known slider to a valid value, with that value in its channel's budget column."""
    with_code = moves.withColumn("code", label_to_code("slider_label"))
    values = (
        F.when(F.col("code") == channel.code, F.col("budget")).alias(channel.budget)
        for channel in CHANNELS
    )
    valid_moves = with_code.filter(
        is_valid_slider_value(F.col("budget")) & F.col("code").isin(*CHANNEL_CODES)
    )
    return valid_moves.select("planner_id", *_MOVE_ORDER, *values)


def latest_slider_values(moves: DataFrame) -> DataFrame:
    """Return each planner's latest slider values. Tolerates duplicate and late events, so it is safe for streaming."""
    return filter_valid_moves(moves).groupBy("planner_id").agg(*_last_values())


def current_budgets(moves: DataFrame) -> DataFrame:
    """Return `latest_slider_values` together with each planner's count of distinct valid moves."""
    distinct_moves = filter_valid_moves(moves).distinct()
    return distinct_moves.groupBy("planner_id").agg(
        *_last_values(), F.count("*").alias("move_count")
    )


def budgets_after_each_move(moves: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return each distinct valid move with the values of all sliders just after it, null for a slider not yet set."""
    skewed_planner_ids = [
        row.planner_id for row in find_skewed_keys(moves, "planner_id", tasks).collect()
    ]
    return forward_fill(
        filter_valid_moves(moves),
        "planner_id",
        _MOVE_ORDER,
        BUDGET_COLUMNS,
        skewed_planner_ids,
    )


def _last_values() -> list[Column]:
    return [last_non_null(name, _MOVE_ORDER) for name in BUDGET_COLUMNS]
