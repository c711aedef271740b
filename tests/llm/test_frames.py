"""Test that salted joins return the same rows as unsalted joins."""

import pytest
from pyspark.sql import functions as F

from spendcast.llm.frames import salted_join
from spendcast.operators.skew import find_skewed_keys
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_skewed_key_and_preserves_matches(
    spark, large_table_plans, setting, how
):
    setting("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(0, 9000, 1, 2).selectExpr(
        "if(id % 3 = 0, -5, nullif(id, 1)) AS key", "id"
    )
    lookup_rows = [
        (-5, "one"),
        (-5, "two"),
        (None, "never"),
        *((key, "own") for key in range(100, 9000)),
    ]
    lookup_df = create_literal_df(spark, lookup_rows, "key long, pieces string")
    joined_df = salted_join(
        skewed_df, lookup_df, find_skewed_keys(skewed_df, "key"), how
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )
