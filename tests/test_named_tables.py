"""Tests for accessing tables and models by name from the catalog, SQL and jobs."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendcast.jobs.appending import (
    append_valid_rows,
    build_length_report,
    read_quarantined_rows,
)
from spendcast.jobs.loading import SPEND_FEED, load_files
from spendcast.jobs.refresh import refresh_derived_tables
from spendcast.jobs.scoring import score_table
from spendcast.jobs.setup import (
    SEED_BUDGETS,
    initialize_base_tables,
    create_seed_budgets,
)
from spendcast.operators import budgets
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel
from spendcast.session import create_literal_df
from spendcast.sources import tables
from spendcast.sources.model_store import ModelStore, UnknownModelError
from spendcast.sources.sql import run_sql
from spendcast.sources.tables import BUDGETS, CAMPAIGN_SPEND, table_named
from tests.compare import assert_same_rows
from tests.stops import run_with_failing_write

SUM_MODEL = RevenueModel(
    PolynomialBasis.of_degree(1),
    0.0,
    (0.0,) * 4,
    (1.0,) * 4,
    (1000.0, 100.0, 10.0, 1.0),
)


def test_writes_are_visible_in_both_catalog_and_warehouse(spark, odd, target):
    spend_files_df = odd.read(tables.SPEND_FILES)
    initialize_base_tables(
        spend_files_df.filter("delivery_id = 1"),
        odd.read(tables.REVENUE_FILES),
        target,
        database="named",
    )
    spark.sql(
        "INSERT INTO named.BUDGET_ALLOCATIONS_AND_ROI VALUES ('May', 1, 2, 3, 4, 0.5)"
    )
    assert budgets.history(target.read(BUDGETS))[0].filter("roi = 0.5").count() == 4
    target.append(BUDGETS, create_seed_budgets(spark))
    assert (
        spark.table("named.budget_allocations_and_roi").count()
        == target.read(BUDGETS).count()
        == 13
    )

    initial_count = spark.table("named.campaign_spend").count()
    load_files(spend_files_df, SPEND_FEED, target)
    assert (
        spark.table("named.campaign_spend").count()
        == target.read(CAMPAIGN_SPEND).count()
        > initial_count
    )
    refresh_derived_tables(
        odd.read(CAMPAIGN_SPEND), odd.read(tables.MONTHLY_REVENUE), target
    )
    for table in tables.DERIVED_TABLES:
        assert_same_rows(
            spark.table(f"named.{table.name.upper()}").select(*table.columns),
            target.read(table),
        )


def test_run_sql_uses_latest_data_and_model_version(spark, target):
    def predict_july_revenue():
        select_clause = "SELECT Predict_Roi(searchengine, socialmedia, video, email).predicted_revenue"
        return run_sql(
            target,
            f"{select_clause} FROM Budget_Allocations_And_Roi WHERE month = ?",
            ["July"],
            store,
        )

    store = ModelStore(target)
    store.publish(SUM_MODEL)
    target.overwrite(BUDGETS, create_seed_budgets(spark))
    assert predict_july_revenue().isEmpty()
    columns = "email, video, socialmedia, searchengine, month, roi"
    run_sql(
        target,
        f"insert into BUDGET_ALLOCATIONS_AND_ROI ({columns}) VALUES (4, 3, 2, 1, ?, NULL)",
        ["July"],
    )
    assert_same_rows(predict_july_revenue(), [(1234.0,)])
    store.publish(replace(SUM_MODEL, intercept=0.5))
    target.append(BUDGETS, target.read(BUDGETS))
    assert_same_rows(predict_july_revenue(), [(1234.5,)] * 2)
    run_sql(
        target,
        f"INSERT OVERWRITE {BUDGETS.name} SELECT DISTINCT * FROM {BUDGETS.name} WHERE month != 'July'",
    )
    assert_same_rows(target.read(BUDGETS), SEED_BUDGETS)


def test_insert_does_not_modify_read_only_warehouse(odd, target):
    source = odd.working_copy(BUDGETS)
    with pytest.raises(FileNotFoundError):
        run_sql(
            [target, source],
            f"INSERT INTO {BUDGETS.name} VALUES ('May', 1, 1, 1, 1, 1)",
        )
    with pytest.raises(PySparkException):
        run_sql(
            [target, source],
            f"INSERT INTO `{BUDGETS.name}` VALUES ('May', 1, 1, 1, 1, 1)",
        )
    assert_same_rows(source.read(BUDGETS), odd.read(BUDGETS))


def test_all_write_paths_enforce_column_length_limit(spark, target):
    target.overwrite(BUDGETS, create_seed_budgets(spark))
    target.register("limited", [BUDGETS])
    padded_df = create_seed_budgets(spark).withColumn(
        "month", F.expr("IF(month = 'May', rpad(month, 31), month)")
    )
    writes = [
        lambda: target.append(BUDGETS, padded_df),
        lambda: target.overwrite(BUDGETS, padded_df),
        lambda: run_sql(
            target,
            f"INSERT INTO {BUDGETS.name} VALUES (rpad('May', 31), 1, 1, 1, 1, 1)",
        ),
        lambda: spark.sql(
            f"INSERT INTO limited.{BUDGETS.name} VALUES (repeat('x', 31), 1, 1, 1, 1, 1)"
        ),
    ]
    for write in writes:
        with pytest.raises((PySparkException, Py4JJavaError), match="30"):
            write()
        assert_same_rows(target.read(BUDGETS), SEED_BUDGETS)


def test_rows_exceeding_length_limit_are_quarantined_without_truncation(spark, target):
    campaign_channel_pairs = [
        ("😀" * 60, None),
        ("", ""),
        ("x" * 60 + " ", "video"),
        ("x" * 61, "y" * 61),
    ]
    rows = [(*pair, None, None, None, None) for pair in campaign_channel_pairs]
    input_df = create_literal_df(spark, rows, CAMPAIGN_SPEND.ddl)
    append_valid_rows(
        input_df.select(*reversed(input_df.columns)), CAMPAIGN_SPEND, target
    )
    assert_same_rows(target.read(CAMPAIGN_SPEND), rows[:2])
    expected = [(*rows[2], ["campaign"]), (*rows[3], ["campaign", "channel"])]
    assert_same_rows(read_quarantined_rows(CAMPAIGN_SPEND, target), expected)
    report_df = build_length_report(CAMPAIGN_SPEND, target).drop("table_name")
    assert_same_rows(report_df, [("campaign", 60, 2, 2, 60), ("channel", 60, 1, 2, 0)])


def test_scoring_preserves_input_columns_and_validates_before_writing(spark, target):
    def score(source="Plans", into="scored", **model_options):
        score_table(target, source, target, into, store, **model_options)

    store = ModelStore(target)
    store.publish(SUM_MODEL)
    store.publish(replace(SUM_MODEL, intercept=0.5))
    spend_exprs = "4Y AS email, 3.0D AS video, 2BD AS social_media, 1L AS Search_Engine"
    plans_df = spark.sql(f"SELECT {spend_exprs}, array(1) AS `a note`")
    target.overwrite(table_named("plans"), plans_df)
    target.overwrite(table_named("texts"), plans_df.withColumn("video", F.lit("3")))
    for invalid_call, expected_error in (
        (lambda: score("unknown"), FileNotFoundError),
        (lambda: score("texts"), ValueError),
        (lambda: score(into="PLANS"), ValueError),
        (lambda: score(into="../elsewhere"), ValueError),
        (lambda: score(model_name="unknown"), UnknownModelError),
        (lambda: score(version="v3"), UnknownModelError),
    ):
        with pytest.raises(expected_error):
            invalid_call()
    assert not target.exists(table_named("scored"))

    score(version="v1")
    assert run_with_failing_write(score, 1)
    assert_same_rows(
        run_sql(target, "SELECT * FROM SCORED"),
        [(4, 3.0, 2, 1, [1], "PREDICT_ROI", "v1", 1234.0)],
    )
    score()
    assert_same_rows(
        run_sql(target, "SELECT version_name, predicted_revenue FROM scored"),
        [("v2", 1234.5)],
    )
    assert target.read(table_named("scored")).dtypes[:5] == plans_df.dtypes
