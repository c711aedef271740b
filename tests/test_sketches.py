"""Approximate queries must match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from spendcast.operators import profiling
from spendcast.plans import campaigns, scoring
from spendcast.sources.tables import CAMPAIGN_SPEND, STORED_MODELS
from spendcast.sources.warehouse import Warehouse
from tests import brute_force

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@pytest.fixture(params=["odd", "crowded", "huge"])
def spend(request, spark, odd):
    """Return edge-case rows, groups large enough to force sketch compaction, or costs beyond double precision."""
    if request.param == "odd":
        return odd.read(CAMPAIGN_SPEND).select(
            "campaign", "channel", "date", "total_cost"
        )
    if request.param == "huge":
        return spark.range(6_000).selectExpr(
            "'any' AS campaign",
            "array('email', 'video', 'social_media')[id % 3] AS channel",
            "DATE '2024-01-01' AS date",
            "CAST(array(1e17BD, -1e37BD, 9007199254738001BD)[id % 3] + 2 * id + 1 AS decimal(38,0)) AS total_cost",
        )
    return spark.range(0, 400_000, numPartitions=5).selectExpr(
        "string(pmod(hash(id), 90000)) AS campaign",
        "IF(id % 9 = 0, 'email', 'video') AS channel",
        "DATE '2023-12-20' + int(id % 70) AS date",
        "CAST(exp(pmod(hash(id, 1), 100000) / 5000) - 50 AS decimal(38,0)) AS total_cost",
    )


def assert_quantiles_near(estimates, values, slack=0):
    values = sorted(values)
    for name, quantile in QUANTILES.items():
        min_rank = bisect_left(values, estimates[name] - slack) + 1
        max_rank = bisect_right(values, estimates[name] + slack)
        assert min_rank <= max_rank, "the estimate isn't one of the values"
        rank_tolerance = 0.001 * len(values) + 1
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_cost_quantiles(spend):
    costs_by_group = defaultdict(list)
    for _, channel, day, cost in spend.collect():
        if channel in brute_force.SPEND_COLUMNS and day and cost is not None:
            costs_by_group[day.year, channel].append(cost)
    results = profiling.cost_quantiles(spend).collect()
    assert len(results) == len(costs_by_group)
    for row in results:
        group_costs = costs_by_group[row.year, row.channel]
        assert (row.row_count, row.min_cost, row.max_cost) == (
            len(group_costs),
            min(group_costs),
            max(group_costs),
        )
        assert_quantiles_near({name: int(row[name]) for name in QUANTILES}, group_costs)


def test_active_campaigns(spend):
    campaigns_by_group = defaultdict(list)
    for campaign, channel, day, _ in spend.collect():
        if channel in brute_force.SPEND_COLUMNS and day and campaign is not None:
            for period in (day.isoformat()[:7], day.isoformat()[:4], "all"):
                campaigns_by_group[channel, period].append(campaign)
    results = profiling.active_campaigns(spend).collect()
    assert len(results) == len(campaigns_by_group)
    for row in results:
        group_campaigns = campaigns_by_group[row.channel, row.period_name]
        assert row.row_count == len(group_campaigns)
        assert row.campaign_count == pytest.approx(len(set(group_campaigns)), rel=0.05)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_error_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = brute_force.read_labeled_outcomes(data_dir)
    versions = {
        row.version_id: row
        for row in Warehouse(spark, data_dir).read(STORED_MODELS).collect()
    }
    results = scoring.forecast_error_quantiles_approx(spark, data_dir).collect()
    assert sorted(row.version_id for row in results) == sorted(versions)
    for row in results:
        version = versions[row.version_id]
        errors = np.abs(
            brute_force.predict_from_stored_model(version.intercept, version.terms, pdf)
            - pdf.revenue
        )
        assert (row.row_count, row.mean_error, row.max_error) == pytest.approx(
            (len(pdf), errors.mean(), errors.max())
        )
        assert_quantiles_near(row, errors, slack=1e-6)


def test_sketches_handle_empty_input(spark, empty_dir):
    assert campaigns.cost_quantiles_approx(spark, empty_dir).isEmpty()
    assert campaigns.active_campaigns_approx(spark, empty_dir).isEmpty()
    assert scoring.forecast_error_quantiles_approx(spark, empty_dir).collect() == [
        (11, 0, *[None] * 5)
    ]
