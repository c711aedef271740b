"""Distributed aggregation of labeled rows. Each task pre-aggregates its partition, so only summaries are shuffled.

A summary DataFrame has the key columns followed by `row_count` and `factor`. Keys must be integers, and the input's
keys, features and label must be non-null.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.sketches import merge_share
from spendcast.regression.basis import LABEL, PolynomialBasis
from spendcast.regression.summary import Summary

_MAX_GROUPS_IN_MEMORY = 4_096


def summarize_partitions(
    df: DataFrame,
    keys: Sequence[str],
    basis: PolynomialBasis,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute partial summaries by key within each partition, without a shuffle. `weight_col` holds row weights."""

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        empty_summary = Summary.empty(basis)
        summaries: dict[tuple, Summary] = {}
        for pdf in batches:
            terms = basis.expand(pdf[list(basis.features)].to_numpy())
            matrix = np.column_stack([np.ones(len(pdf)), terms, pdf[LABEL]])
            if weight_col:
                matrix *= np.sqrt(pdf[[weight_col]].to_numpy())
            for key, indices in pdf.groupby(list(keys)).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                summaries[key] = summaries.get(key, empty_summary).with_rows(
                    len(indices), matrix[indices]
                )
            if len(summaries) > _MAX_GROUPS_IN_MEMORY:
                yield from _serialize_summaries(summaries.items())
                summaries = {}
        yield from _serialize_summaries(summaries.items())

    numeric_cols = (
        F.col(name).cast("double")
        for name in (*basis.features, LABEL, weight_col)
        if name
    )
    projected_df = df.select(
        *(F.col(key).cast("bigint") for key in keys), *numeric_cols
    )
    return projected_df.mapInPandas(summarize_partition, _summary_schema(keys))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    basis: PolynomialBasis,
    weight_col: str | None = None,
) -> DataFrame:
    """Aggregate to at most 64 summaries per key, so no single task merges the partials from every input partition."""
    partials_df = summarize_partitions(df, keys, basis, weight_col)
    return merge_within_partitions(
        partials_df.repartition(*keys, merge_share()), keys, basis
    )


def merge_within_partitions(
    summaries_df: DataFrame, keys: Sequence[str], basis: PolynomialBasis
) -> DataFrame:
    """Merge summaries by key within each partition."""
    sorted_df = summaries_df.select(*keys, "row_count", "factor").sortWithinPartitions(
        *keys
    )
    return sorted_df.mapInPandas(
        lambda batches: _serialize_summaries(merge_sorted(batches, basis)),
        _summary_schema(keys),
    )


def collect_summaries(
    summaries_df: DataFrame, basis: PolynomialBasis, group_count: int
) -> list[Summary]:
    """Collect and merge the summaries of groups 0 to `group_count - 1` on the driver. Each is about 1 KB."""
    totals = [Summary.empty(basis)] * group_count
    for group, count, factor in summaries_df.collect():
        totals[group] += Summary.from_bytes(basis, count, factor)
    return totals


def summarize_all(df: DataFrame, basis: PolynomialBasis) -> Summary:
    """Return the summary of all rows."""
    return collect_summaries(
        summarize(df.withColumn("part", F.lit(0)), ["part"], basis), basis, 1
    )[0]


def merge_sorted(
    batches: Iterable[pd.DataFrame], basis: PolynomialBasis
) -> Iterator[tuple[tuple, Summary]]:
    """Merge summaries within a task, one key at a time. The input must be sorted by key."""
    records = (
        record for pdf in batches for record in pdf.itertuples(index=False, name=None)
    )
    for key, partials in groupby(records, key=lambda record: record[:-2]):
        yield key, reduce(
            Summary.__add__,
            (Summary.from_bytes(basis, *record[-2:]) for record in partials),
        )


def batch_records(records: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Batch a task's output records into pandas DataFrames of bounded size, preserving Python types."""
    return (
        pd.DataFrame(batch, dtype=object)
        for batch in batched(records, _MAX_GROUPS_IN_MEMORY)
    )


def _serialize_summaries(
    summaries: Iterable[tuple[tuple, Summary]],
) -> Iterator[pd.DataFrame]:
    return batch_records(
        (*key, summary.count, summary.to_bytes()) for key, summary in summaries
    )


def _summary_schema(keys: Sequence[str]) -> str:
    return ", ".join(
        [*(f"{key} bigint" for key in keys), "row_count bigint", "factor binary"]
    )
