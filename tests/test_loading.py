"""Tests for exactly-once file loading from delivery tables and folders. All file contents are synthetic."""

import gzip
import os
from functools import partial

import pytest

from spendcast.jobs import loading
from spendcast.jobs.loading import SPEND_FEED, BadFilesError
from spendcast.jobs.setup import SEED_BUDGETS, initialize_base_tables
from spendcast.plans import loading_sql
from spendcast.session import create_literal_df
from spendcast.sources import csv_folder
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    CORRECTED_SPEND,
    SPEND_CORRECTION_HISTORY,
    SPEND_FILES,
)
from tests import small_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import inject_failure_at_each_write


def make_spend_csv(*campaigns):
    return small_tables.SPEND_CSV_HEADER + "".join(
        f"{name},video,2024-01-05,1,10,100\n" for name in campaigns
    )


def create_deliveries_df(spark, *files):
    return create_literal_df(
        spark, small_tables.make_delivery_rows(*files), SPEND_FILES.ddl
    )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_campaign_names(warehouse, table=CAMPAIGN_SPEND):
    return sorted(
        row.campaign for row in warehouse.read(table, missing_ok=True).collect()
    )


def test_redelivered_files_are_loaded_exactly_once(spark, target):
    files = [
        ("a", make_spend_csv("x", "x")),
        ("bad", make_spend_csv("y") + "footer"),
        ("a", make_spend_csv("x", "x")),
    ]
    status_df = loading.load_files(
        create_deliveries_df(spark, *files), SPEND_FEED, target
    )
    assert_same_rows(
        status_df.select("delivery_id", "status"),
        [(1, "loaded"), (2, "rejected"), (3, "repeated")],
    )
    assert loading.load_files(
        create_deliveries_df(spark, *files), SPEND_FEED, target
    ).isEmpty()

    next_status_df = loading.load_files(
        create_deliveries_df(spark, *files, *files[:2], ("a", make_spend_csv("z"))),
        SPEND_FEED,
        target,
    )
    assert_same_rows(
        next_status_df.select("delivery_id", "status"),
        [(4, "repeated"), (5, "repeated"), (6, "loaded")],
    )
    assert read_campaign_names(target) == ["x", "x", "z"]


def test_strict_load_writes_nothing_if_any_line_is_malformed(spark, target):
    files_df = create_deliveries_df(
        spark,
        ("good.csv", make_spend_csv("x")),
        ("bad.csv", make_spend_csv("y") + "footer"),
    )
    with pytest.raises(BadFilesError, match="bad.csv"):
        loading.load_files(files_df, SPEND_FEED, target, strict=True)
    assert read_campaign_names(target) == []
    assert loading.read_load_history(SPEND_FEED, target).isEmpty()

    loading.load_files(
        files_df.filter("file_path = 'good.csv'"), SPEND_FEED, target, strict=True
    )
    assert read_campaign_names(target) == ["x"]


def test_load_recovers_from_write_failure_without_data_loss_or_duplicates(
    spark, tmp_path
):
    files_df = create_deliveries_df(
        spark, ("a", make_spend_csv("x")), ("b", make_spend_csv("y"))
    )

    def load(warehouse, deliveries_df=files_df):
        loading.load_files(deliveries_df, SPEND_FEED, warehouse)

    for warehouse in inject_failure_at_each_write(
        spark, tmp_path, load, lambda wh: load(wh, files_df.limit(1))
    ):
        assert read_campaign_names(warehouse) == ["x"]
        load(warehouse)
        assert read_campaign_names(warehouse) == ["x", "y"]
        assert loading.read_load_history(SPEND_FEED, warehouse).count() == 2


def test_load_folder_loads_new_and_modified_files(target, tmp_path):
    files = {
        "2024/a b%20+é.csv": make_spend_csv("x"),
        "year=1/empty [1].csv": "",
        "bad.csv": "h\nfooter",
    }
    folder = write_files(tmp_path / "in box", files)
    status_df = loading.load_folder(folder, SPEND_FEED, target)
    assert_same_rows(
        status_df.select("file_path", "status"),
        zip(files, ["loaded", "loaded", "rejected"]),
    )

    write_files(
        tmp_path / "in box",
        {"bad.csv": make_spend_csv("mended"), "new.csv": make_spend_csv("new")},
    )
    loading.load_folder(folder, SPEND_FEED, target, strict=True)
    assert read_campaign_names(target) == ["mended", "new", "x"]


@pytest.mark.parametrize("name", ["a.csv", "*.csv"])
def test_load_folder_rejects_file_path_or_glob(target, tmp_path, name):
    folder = write_files(tmp_path / "drop", {"a.csv": make_spend_csv("x")})
    with pytest.raises(NotADirectoryError):
        loading.load_folder(f"{folder}/{name}", SPEND_FEED, target)


def test_subfolders_are_listed_in_parallel(spark, tmp_path):
    files = {
        f"{month}/{day}.csv": make_spend_csv("a")
        for month in range(12)
        for day in range(3)
    }
    deliveries_df = csv_folder.read_deliveries(
        spark, write_files(tmp_path / "in", files)
    )
    file_partitions = deliveries_df.selectExpr(
        "file_path", "spark_partition_id()"
    ).collect()
    assert sorted(path for path, _ in file_partitions) == sorted(files)
    assert len({partition_id for _, partition_id in file_partitions}) == min(
        12, spark.sparkContext.defaultParallelism
    )


def test_skips_unchanged_old_files_but_loads_new_backdated_files(
    target, tmp_path, monkeypatch
):
    def spy_read_blocks(deliveries, original=csv_folder.read_blocks):
        opened_paths.extend(row.file_path for row in deliveries.collect())
        return original(deliveries)

    opened_paths = []
    monkeypatch.setattr(csv_folder, "read_blocks", spy_read_blocks)
    for name, mtime in (("old", 1e9), ("new", 1.6e9), ("backdated", 0.5e9)):
        write_files(tmp_path / "drop", {name: make_spend_csv(name)})
        os.utime(tmp_path / "drop" / name, (mtime, mtime))
        loading.load_folder(str(tmp_path / "drop"), SPEND_FEED, target)
    assert (
        read_campaign_names(target)
        == sorted(opened_paths)
        == ["backdated", "new", "old"]
    )


def test_load_status_by_file_name_encoding_and_compression(target, tmp_path):
    compressed = gzip.compress(make_spend_csv("packed", "packed").encode())
    valid_files = {
        "_late.csv": make_spend_csv("underscore").encode(),
        "_old/.late.CSV": make_spend_csv("dot").encode(),
        "packed.csv.gz": compressed,
        "empty.csv": b"",
        "latin header.csv": "coût\nheader,,,,,".encode("latin-1"),
    }
    invalid_files = {
        "latin.csv": make_spend_csv("fine", "café").encode("latin-1"),
        "wide.csv": "header".encode("utf-16"),
        "cut off.csv.gz": compressed[:-12],
        "not packed.csv.gz": make_spend_csv("plain").encode(),
        "packed but not named so.csv": compressed,
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", ".a.csv.crc", "_temporary/0/part.csv"],
        make_spend_csv("ignored").encode(),
    )
    folder = write_files(tmp_path / "drop", valid_files | invalid_files | ignored_files)
    status_df = loading.load_folder(folder, SPEND_FEED, target).select(
        "file_path", "status"
    )
    assert dict(status_df.collect()) == dict.fromkeys(
        valid_files, "loaded"
    ) | dict.fromkeys(invalid_files, "rejected")
    assert read_campaign_names(target) == [
        "dot",
        "header",
        "packed",
        "packed",
        "underscore",
    ]
    loading.quarantine_bad_lines(
        csv_folder.read_deliveries(target.spark, folder), SPEND_FEED, target
    )
    reasons_df = target.read(SPEND_FEED.quarantine).select("file_path", "reason")
    assert_same_rows(reasons_df, [(name, "encoding") for name in invalid_files])


@pytest.mark.parametrize("bytes_per_block", [7, 500])
def test_parallel_block_reads_preserve_lines_and_line_numbers(
    spark, target, tmp_path, monkeypatch, bytes_per_block
):
    campaigns = [f"é{number}" for number in range(100)]
    text = make_spend_csv(*campaigns).replace("\n", "\r\n")
    files = {
        "good.csv": text[:-2],
        "good.csv.gz": gzip.compress(text.encode()),
        "bad.csv": f"{text}\nfooter",
    }
    deliveries_df = csv_folder.read_deliveries(
        spark, write_files(tmp_path / "drop", files)
    )
    monkeypatch.setattr(
        csv_folder,
        "read_blocks",
        partial(csv_folder.read_blocks, bytes_per_block=bytes_per_block),
    )
    blocks_df = csv_folder.read_blocks(deliveries_df.filter("file_path = 'good.csv'"))
    assert blocks_df.selectExpr("spark_partition_id()").distinct().count() > 2
    loading.load_files(deliveries_df, SPEND_FEED, target)
    assert read_campaign_names(target) == sorted(campaigns * 2)
    loading.quarantine_bad_lines(deliveries_df, SPEND_FEED, target)
    assert_same_rows(
        target.read(SPEND_FEED.quarantine).select("line_no", "raw_line"),
        [(103, "footer")],
    )


def test_large_batches_of_new_deliveries_are_filtered_by_timestamp(
    odd, odd_dir, target, monkeypatch
):
    monkeypatch.setattr(loading, "_MOST_IDS_IN_A_FILTER", 2)
    monkeypatch.setattr(loading, "_MOST_DELIVERIES_TO_BROADCAST", 2)
    for predicate in ("delivery_id % 2 = 0", "true"):
        loading.load_files(odd.read(SPEND_FILES).filter(predicate), SPEND_FEED, target)
    assert_matches_sql(
        loading.summarize_loads_by_path(target),
        loading_sql.LOAD_TOTALS_PER_PATH,
        odd_dir,
    )


def test_setup_overwrites_data_and_registers_tables_with_comments(
    spark, target, tmp_path
):
    spend_dir = write_files(
        tmp_path / "spend",
        {"a.csv": make_spend_csv("x", "y"), "b.csv": "h\nfooter", "c.csv": ""},
    )
    revenue_dir = write_files(
        tmp_path / "revenue", {"a.csv": "year,month,revenue\n2024,1,2.5\n"}
    )
    loading.load_files(
        create_deliveries_df(spark, ("earlier.csv", make_spend_csv("earlier"))),
        SPEND_FEED,
        target,
    )
    expected_totals = [
        ("campaign_spend", 2, 2, 1, 20.0),
        ("monthly_revenue", 1, 1, 0, 2.5),
        ("budget_allocations_and_roi", 6, 0, 0, 57.156),
    ]
    for _ in range(2):
        assert_same_rows(
            initialize_base_tables(spend_dir, revenue_dir, target, database="ads"),
            expected_totals,
        )
        assert_same_rows(spark.table("ads.budget_allocations_and_roi"), SEED_BUDGETS)
    assert spark.table("ads.campaign_spend").dtypes == list(
        CAMPAIGN_SPEND.columns.items()
    )
    assert (
        "budgets"
        in spark.catalog.getTable("ads.budget_allocations_and_roi").description
    )


@pytest.mark.parametrize("runs", [(0, 1, 2), (2, 1, 0, 1)])
def test_corrections_are_independent_of_delivery_batching(odd, odd_dir, target, runs):
    deliveries_df = odd.read(SPEND_FILES)
    for run in runs:
        loading.apply_corrections(
            deliveries_df.filter(f"delivery_id % 3 = {run}"), target
        )
    assert_matches_sql(
        target.read(CORRECTED_SPEND), loading_sql.CORRECTED_SPEND, odd_dir
    )
    rejected_df = target.read(SPEND_CORRECTION_HISTORY).filter("status = 'rejected'")
    assert sorted(row.delivery_id for row in rejected_df.collect()) == [5, 9, 10, 11]


def test_corrections_recover_from_write_failure(spark, tmp_path):
    initial_files = [
        ("kept", make_spend_csv("kept")),
        ("fixed", make_spend_csv("wrong")),
        ("emptied", make_spend_csv("gone")),
    ]
    files_df = create_deliveries_df(
        spark,
        *initial_files,
        ("fixed", make_spend_csv("right")),
        ("emptied", ""),
        ("kept", "h\nspoilt"),
    )

    def run_job(warehouse, deliveries_df=files_df):
        loading.apply_corrections(deliveries_df, warehouse)

    for warehouse in inject_failure_at_each_write(
        spark, tmp_path, run_job, lambda wh: run_job(wh, files_df.limit(3))
    ):
        assert read_campaign_names(warehouse, CORRECTED_SPEND) in (
            ["gone", "kept", "wrong"],
            ["kept", "right"],
        )
        run_job(warehouse)
        assert read_campaign_names(warehouse, CORRECTED_SPEND) == ["kept", "right"]
