"""Expanding-window backtest of monthly retraining."""

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.periods import PERIOD_COLUMNS
from spendcast.regression import aggregation
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.summary import Summary
from spendcast.session import checkpoint_reliably

MIN_TRAINING_ROWS = 100

_MONTH_RANGE_COUNT = 8


def rolling_backtest(
    df: DataFrame, basis: PolynomialBasis, min_training_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Evaluate each month of complete rows with a model fitted on all earlier months, given enough training rows.

    Monthly summaries are computed in one scan and range-partitioned by month. The partitions are backtested in
    parallel, each starting from the cumulative summary of the preceding partitions.
    """
    partitioned_df = aggregation.summarize(
        df, PERIOD_COLUMNS, basis
    ).repartitionByRange(_MONTH_RANGE_COUNT, *PERIOD_COLUMNS)
    monthly_df = checkpoint_reliably(
        partitioned_df.select(F.spark_partition_id().alias("stretch"), "*")
    )
    partition_totals_df = aggregation.merge_within_partitions(
        monthly_df, ["stretch"], basis
    )
    prefix_summaries = list(
        accumulate(
            aggregation.collect_summaries(
                partition_totals_df, basis, _MONTH_RANGE_COUNT
            ),
            initial=Summary.empty(basis),
        )
    )

    def backtest_partition(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        train_summaries = list(prefix_summaries)
        for (partition_id, year, month), test_summary in aggregation.merge_sorted(
            batches, basis
        ):
            train_summary = train_summaries[partition_id]
            if train_summary.count >= max(min_training_rows, 1):
                model = train_summary.fit()
                yield year, month, train_summary.count, test_summary.count, test_summary.rmse(
                    model
                ), test_summary.r2(
                    model
                )
            train_summaries[partition_id] = train_summary + test_summary

    return monthly_df.sortWithinPartitions(*PERIOD_COLUMNS).mapInPandas(
        lambda batches: aggregation.batch_records(backtest_partition(batches)),
        "year int, month int, n_train bigint, n_test bigint, rmse double, r2 double",
    )
