"""Tests that results are independent of partitioning and that splitting skewed keys preserves them."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendcast.operators import sliders, splits
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.ranking import with_sort_position
from spendcast.operators.skew import (
    count_duplicates,
    find_skewed_keys,
    forward_fill,
    repartition_with_salt,
    with_duplicate_index,
)
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.markets import fit_markets, predict_by_market
from spendcast.session import create_literal_df
from spendcast.sources.model_store import ModelStore
from spendcast.sources.tables import SLIDER_MOVES, SPEND_OUTCOMES
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_sort_positions_are_consecutive_across_partitions(spark):
    ranked_df = with_sort_position(spark.range(5_000).repartition(3), F.desc("id"))
    assert ranked_df.select(F.spark_partition_id()).distinct().count() == 8
    assert ranked_df.collect() == [(4_999 - i, i + 1) for i in range(5_000)]
    assert ranked_df.where("id = 7").collect() == [(7, 4_993)]


@pytest.fixture(scope="module")
def keys():
    return pd.DataFrame({"row_id": range(-3, 130_000)})


@pytest.mark.parametrize("partitions", [1, 5, 37])
@pytest.mark.parametrize(
    ("split", "by_brute_force"),
    [
        (splits.split_exact, brute_force.exact_split),
        (splits.split_weighted_into_folds, brute_force.weighted_split),
    ],
)
def test_fold_assignment_is_independent_of_partitioning(
    spark, setting, keys, split, by_brute_force, partitions
):
    setting("spark.sql.shuffle.partitions", str(partitions))
    train, test = by_brute_force(keys)
    expected = {key: i % 10 for i, key in enumerate(train.row_id)} | dict.fromkeys(
        test.row_id
    )
    folds_df = split(spark.range(-3, 130_000, numPartitions=3).toDF("row_id")).select(
        "row_id", "fold"
    )
    assert dict(folds_df.collect()) == expected
    assert dict(folds_df.where("row_id < 50").collect()) == {
        key: expected[key] for key in range(-3, 50)
    }


def test_salting_splits_only_skewed_keys(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, id % 20, NULL) AS month", "id")
    salted_df = repartition_with_salt(df, "month").withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_month = dict(
        salted_df.groupBy("month").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_month.pop(None) > 2
    assert set(partitions_per_month.values()) == {1}
    assert salted_df.count() == 900_000


def test_count_duplicates_scales_partitions_with_row_count(spark):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    counts_df = count_duplicates(
        spark.range(1_000 * num_tasks, numPartitions=1), rows_per_task=1_000
    )
    partition_sizes = dict(
        counts_df.groupBy(F.spark_partition_id()).agg(F.sum("copies")).collect()
    )
    assert sum(partition_sizes.values()) == 1_000 * num_tasks
    assert max(partition_sizes.values()) < 1_200


def test_count_duplicates_aggregates_skewed_rows_separately(spark, capsys):
    counts_df = count_duplicates(
        spark.range(300_000).selectExpr("IF(id < 100000, id % 99000, NULL) AS value")
    )
    expected = {value: 2 if value < 1_000 else 1 for value in range(99_000)} | {
        None: 200_000
    }
    actual = counts_df.collect()
    assert len(actual) == len(expected) and dict(actual) == expected
    counts_df.explain()
    assert "Union" in capsys.readouterr().out


def test_duplicate_index_is_consecutive_across_chunks(spark):
    df = create_literal_df(
        spark, [("often",)] * 7 + [(None,)] * 3 + [("once",)], "value string"
    )
    expected = [
        (value, i)
        for value, count in (("often", 7), (None, 3), ("once", 1))
        for i in range(count)
    ]
    assert_same_rows(with_duplicate_index(df, piece_rows=3), expected)


def test_forward_fill_splits_skewed_keys_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), i, i if rng.random() < 0.003 else None)
        for i in range(4_000)
    ]
    last_value_by_key, expected = {}, []
    for key, i, value in rows:
        last_value_by_key[key] = last_value_by_key.get(key) if value is None else value
        expected.append((key, i, last_value_by_key[key]))

    df = create_literal_df(spark, rows, "key int, at int, value int")
    assert find_skewed_keys(df, "key", tasks=4).collect() == [(1, 3)]
    filled_df = forward_fill(df, "key", ["at"], ["value"], crowded=[1, 2])
    assert_same_rows(filled_df, expected)
    partition_sizes_df = (
        filled_df.withColumn("task", F.spark_partition_id())
        .where("key = 1")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1_500


def test_splitting_skewed_planners_preserves_budgets(odd):
    moves_df = odd.read(SLIDER_MOVES)
    assert_same_rows(
        sliders.budgets_after_each_move(moves_df, tasks=100),
        sliders.budgets_after_each_move(moves_df, tasks=1),
    )


def test_salting_skewed_markets_preserves_scores(odd):
    outcomes_df = filter_complete_rows(odd.read(SPEND_OUTCOMES), "market_id")
    basis = PolynomialBasis.of_degree()
    salted_df, unsalted_df = (
        fit_markets(outcomes_df, basis, tasks=tasks).drop("intercept", "terms")
        for tasks in (100, 1)
    )
    assert_same_rows(salted_df, unsalted_df)


def test_salting_skewed_markets_preserves_predictions(odd):
    outcomes_df = odd.read(SPEND_OUTCOMES)
    global_model = ModelStore(odd).load().model
    models_df = fit_markets(
        filter_complete_rows(outcomes_df, "market_id"), PolynomialBasis.of_degree()
    )
    assert_same_rows(
        *(
            predict_by_market(outcomes_df, models_df, global_model, tasks=tasks)
            for tasks in (100, 1)
        )
    )


def test_fit_markets_handles_more_markets_than_one_task_can_buffer(spark, setting):
    setting("spark.sql.shuffle.partitions", "1")
    df = spark.range(27_000).selectExpr(
        "id AS row_id", "id DIV 3 AS market_id", "id AS video", "id % 2 AS revenue"
    )
    models_df = fit_markets(df, PolynomialBasis.of_degree(1, ["video"]), min_rows=4)
    assert models_df.groupBy("row_count").count().collect() == [(3, 9_000)]
