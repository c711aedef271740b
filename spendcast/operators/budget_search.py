"""Budget optimization: search for allocations that improve on the proposed ones.

Each search runs once over the fixed-size grid of slider settings, and proposals are joined to the results.
Revenues are signed predictions rounded to integers, so floating-point noise never decides between two budgets. All
`proposals` arguments must contain only valid proposals.
"""

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS, CHANNELS
from spendcast.functions.numeric import round_to_bigint
from spendcast.functions.sliders import (
    SLIDER_MAX,
    SLIDER_STEP,
    SLIDER_VALUES,
    total_budget,
)
from spendcast.operators.forecasts import budget_grid, predicted_revenue
from spendcast.regression.model import RevenueModel
from spendcast.session import create_literal_df


def best_mix_per_total(spark: SparkSession, model: RevenueModel) -> DataFrame:
    """Return the highest-revenue mix for each of the 81 totals, breaking ties by smallest budgets in column order."""
    best = F.min(F.struct((-F.col("revenue")).alias("negated"), *BUDGET_COLUMNS)).alias(
        "best"
    )
    best_mixes = _scored_grid(spark, model).groupBy("total_budget").agg(best)
    return (
        best_mixes.select("total_budget", "best.*")
        .withColumn("best_revenue", -F.col("negated"))
        .drop("negated")
    )


def shortfall_per_total(proposals: DataFrame, model: RevenueModel) -> DataFrame:
    """Return `best_mix_per_total` with each total's proposal count and mean revenue shortfall against the best mix."""
    proposal_stats = proposals.groupBy(total_budget().alias("total_budget")).agg(
        F.count("*").alias("proposed"),
        F.sum(_rounded_revenue(model).cast("decimal(38,0)")).alias("proposed_revenue"),
    )
    shortfall = F.col("best_revenue").cast("decimal(38,0)") * F.col("proposed") - F.col(
        "proposed_revenue"
    )
    return (
        best_mix_per_total(proposals.sparkSession, model)
        .join(proposal_stats, "total_budget", "left")
        .withColumn("proposal_count", F.zeroifnull("proposed"))
        .withColumn("mean_shortfall", shortfall.cast("double") / F.col("proposed"))
        .drop("proposed", "proposed_revenue")
    )


def find_cheapest_matching_budget(
    proposals: DataFrame, model: RevenueModel
) -> DataFrame:
    """For each proposal, return the best mix at the smallest total budget that matches or exceeds its revenue."""
    best_mixes = best_mix_per_total(proposals.sparkSession, model)
    sorted_mixes = sorted(best_mixes.collect())
    when_clauses = " ".join(
        f"WHEN proposal_revenue <= {row.best_revenue} THEN {row.total_budget}"
        for row in sorted_mixes[:-1]
    )
    matched = proposals.select(
        "proposal_id",
        _rounded_revenue(model).alias("proposal_revenue"),
        total_budget().alias("proposed_total"),
    ).withColumn(
        "total_budget",
        F.expr(f"CASE {when_clauses} ELSE {sorted_mixes[-1].total_budget} END"),
    )
    mix_lookup = create_literal_df(
        proposals.sparkSession, sorted_mixes, best_mixes.schema.toDDL()
    )
    return matched.join(F.broadcast(mix_lookup), "total_budget").select(
        "proposal_id",
        "proposal_revenue",
        *BUDGET_COLUMNS,
        F.col("best_revenue").alias("matched_revenue"),
        (F.col("proposed_total") - F.col("total_budget")).alias("budget_saved"),
    )


def marginal_gains(proposals: DataFrame, model: RevenueModel) -> DataFrame:
    """Return each channel's revenue gain from one more slider step (null at the maximum), and the best channel."""
    gains = {
        f"{name}_gain": F.when(
            F.col(name) < SLIDER_MAX,
            _rounded_revenue(model, **{name: SLIDER_STEP}) - F.col("revenue"),
        )
        for name in BUDGET_COLUMNS
    }
    best = F.coalesce(
        *(
            F.when(F.col(f"{channel.budget}_gain") == F.greatest(*gains), channel.code)
            for channel in CHANNELS
        )
    )
    grid = _scored_grid(proposals.sparkSession, model).withColumns(gains)
    return proposals.join(F.broadcast(grid), list(BUDGET_COLUMNS)).select(
        "proposal_id",
        F.col("revenue").alias("proposal_revenue"),
        *gains,
        best.alias("best_channel"),
    )


def rebalance(proposals: DataFrame, model: RevenueModel) -> DataFrame:
    """Rebalance by hill climbing: apply the best one-step transfer between channels until revenue stops improving.

    Transfers preserve the total budget, so the grid splits into 81 independent searches of at most 6,181 budgets each.
    """
    final_columns = [f"final_{name}" for name in BUDGET_COLUMNS]
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in (*BUDGET_COLUMNS, *final_columns, "start_revenue", "final_revenue")
    )
    grid = _scored_grid(proposals.sparkSession, model)
    local_optima = grid.groupBy("total_budget").applyInPandas(
        _hill_climb, f"{bigint_fields}, move_count int"
    )
    return proposals.join(F.broadcast(local_optima), list(BUDGET_COLUMNS)).select(
        "proposal_id",
        *(F.col(f"final_{name}").alias(name) for name in BUDGET_COLUMNS),
        "start_revenue",
        "final_revenue",
        "move_count",
    )


def _rounded_revenue(model: RevenueModel, **deltas: int) -> Column:
    return round_to_bigint(predicted_revenue(model, **deltas))


def _scored_grid(spark: SparkSession, model: RevenueModel) -> DataFrame:
    return budget_grid(spark).withColumns(
        {"total_budget": total_budget(), "revenue": _rounded_revenue(model)}
    )


def _hill_climb(same_total: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized hill climbing from every budget mix with the same total."""
    budgets = same_total[list(BUDGET_COLUMNS)]
    revenue = same_total["revenue"].to_numpy()
    successor = _find_best_neighbors(budgets.to_numpy() // SLIDER_STEP, revenue)
    current = np.arange(len(revenue))
    move_counts = np.zeros(len(revenue), np.int32)
    while (can_improve := successor[current] != current).any():
        move_counts += can_improve
        current = successor[current]
    final_budgets = {
        f"final_{name}": budgets[name].to_numpy()[current] for name in BUDGET_COLUMNS
    }
    return budgets.assign(
        **final_budgets,
        start_revenue=revenue,
        final_revenue=revenue[current],
        move_count=move_counts,
    )


def _find_best_neighbors(positions: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Return the index of each row's best neighbor, or its own index if none is better. Ties keep the first found."""
    num_channels = positions.shape[1]
    # Pad each axis with one sentinel slot. Index -1 wraps to it too, so it handles both ends of the slider range.
    row_lookup = np.full([len(SLIDER_VALUES) + 1] * num_channels, -1)
    row_lookup[tuple(positions.T)] = best = np.arange(len(revenue))
    for source, target in permutations(np.eye(num_channels, dtype=int), 2):
        neighbor = row_lookup[tuple((positions - source + target).T)]
        best = np.where(
            (neighbor >= 0) & (revenue[neighbor] > revenue[best]), neighbor, best
        )
    return best
