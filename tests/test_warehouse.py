"""Tests for warehouse table reads and writes, and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendcast.session import create_literal_df, get_checkpoint_dir
from spendcast.sources import storage, warehouse
from spendcast.sources.sql import run_sql
from spendcast.sources.tables import Table
from spendcast.sources.warehouse import Warehouse
from tests import small_tables
from tests.compare import assert_same_rows
from tests.stops import run_with_failing_write, run_without_publishing

COLUMNS = {"id": "int", "value": "string"}
PLAIN_TABLE = Table("plain", COLUMNS, "")
GROUPED_TABLE = Table("grouped", COLUMNS, "", replaced_by=("id",))
KEYED_TABLE = Table("keyed", COLUMNS, "", key=("id",))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, PLAIN_TABLE.ddl)


def read_raw_rows(target, table):
    """Return the row count of the table's current data files, including superseded rows."""
    return (
        target.spark.read.option("recursiveFileLookup", True)
        .parquet(target.path(table))
        .count()
    )


@pytest.mark.parametrize(
    "table", [PLAIN_TABLE, GROUPED_TABLE, KEYED_TABLE], ids=lambda table: table.name
)
def test_overwrite_replaces_all_rows_and_matches_columns_by_name(
    target, frame, setting, table
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert target.read(table, missing_ok=True).dtypes == list(COLUMNS.items())
    target.overwrite(table, frame(*((row_id, "old") for row_id in range(20))))
    target.overwrite(
        table, frame((1, "new")).select("value", F.lit(0).alias("extra"), "id")
    )
    assert_same_rows(target.read(table), [(1, "new")])
    target.create(table)
    assert target.read(table).isEmpty()


def test_append_once_is_idempotent(target, frame):
    target.append_once(PLAIN_TABLE, frame((1, "first try")), 1)
    target.append_once(PLAIN_TABLE, frame((1, "second try")), 1)
    target.append(PLAIN_TABLE, frame((2, "appended")))
    assert_same_rows(target.read(PLAIN_TABLE), [(1, "first try"), (2, "appended")])
    assert_same_rows(target.read_batches(PLAIN_TABLE, 2, 2), [(2, "appended")])
    with pytest.raises(ValueError, match="can't follow"):
        target.append_once(PLAIN_TABLE, frame(), 4)


def test_append_does_not_scan_all_previous_batches(target, frame, monkeypatch):
    target.create(PLAIN_TABLE)
    for batch_id in range(1, 3001):
        Path(target.path(PLAIN_TABLE), f"batch-{batch_id:010d}").mkdir()
    calls = []
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args, original=storage.exists: calls.append(args) or original(*args),
    )
    assert target.append(PLAIN_TABLE, frame((1, "new"))) == 3001
    assert len(calls) < 30


def test_upsert_defers_compaction_until_deltas_exceed_base_size(
    target, frame, monkeypatch
):
    monkeypatch.setattr(warehouse, "_BATCHES_BETWEEN_COMPACTIONS", 1)
    base_rows = [(row_id, f"old {row_id}") for row_id in (None, *range(20_000))]
    target.overwrite(KEYED_TABLE, frame(*base_rows))
    target.upsert(
        KEYED_TABLE,
        frame((None, "new"), (0, "new")).withColumn("id", F.col("id").cast("bigint")),
    )
    assert_same_rows(
        target.read(KEYED_TABLE), [(None, "new"), (0, "new"), *base_rows[2:]]
    )
    assert (target.generation(KEYED_TABLE), read_raw_rows(target, KEYED_TABLE)) == (
        1,
        len(base_rows) + 2,
    )

    upsert_rows = [(row_id, f"newer {row_id}") for row_id in range(1, 40_000)]
    target.upsert(KEYED_TABLE, frame(*upsert_rows))
    assert_same_rows(
        target.read(KEYED_TABLE), [(None, "new"), (0, "new"), *upsert_rows]
    )
    assert (target.generation(KEYED_TABLE), read_raw_rows(target, KEYED_TABLE)) == (
        2,
        len(upsert_rows) + 2,
    )


def test_key_lookup_avoids_full_table_shuffle(target, frame, capsys):
    for value in ("old", "new"):
        target.upsert(KEYED_TABLE, frame((1, value), (2, value)))
    matched_df = target.read(KEYED_TABLE).join(
        F.broadcast(frame((1, None))), "id", "left_semi"
    )
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert_same_rows(matched_df, [(1, "new")])


def test_replace_rows_writes_only_new_rows(target, frame):
    def replace(keys, *rows):
        target.replace_rows(
            GROUPED_TABLE, frame(*((key, None) for key in keys)), frame(*rows)
        )

    replace([1], (1, "untouched"))
    replace([2, 3], (2, "wrong"), (2, "also wrong"), (3, "withdrawn"))
    replace([2, 3, 4], (2, "right"), (4, "new"))
    assert_same_rows(
        target.read(GROUPED_TABLE), [(1, "untouched"), (2, "right"), (4, "new")]
    )
    assert (target.generation(GROUPED_TABLE), read_raw_rows(target, GROUPED_TABLE)) == (
        1,
        6,
    )


@pytest.mark.parametrize(
    "stop", [run_without_publishing, lambda job: run_with_failing_write(job, 1)]
)
def test_failed_write_leaves_table_unchanged(target, frame, stop):
    def update():
        target.update(PLAIN_TABLE, lambda df: df.withColumn("value", F.upper("value")))

    stop(lambda: target.overwrite(PLAIN_TABLE, frame((0, "never"))))
    with pytest.raises(FileNotFoundError):
        target.read(PLAIN_TABLE)
    target.overwrite(PLAIN_TABLE, frame((1, "a")))
    target.append(PLAIN_TABLE, frame((2, "b")))
    for job in (
        update,
        lambda: target.append(PLAIN_TABLE, frame((0, "never"))),
        lambda: target.create(PLAIN_TABLE),
    ):
        stop(job)
        assert_same_rows(target.read(PLAIN_TABLE), [(1, "a"), (2, "b")])
    assert not run_with_failing_write(update, 2)
    assert_same_rows(target.read(PLAIN_TABLE), [(1, "A"), (2, "B")])


def test_input_tables_are_read_only(target, frame):
    small_tables.write(Path(target.root), [(KEYED_TABLE, [(1, "given")])])
    frame((1, "given")).write.partitionBy("value").parquet(target.path(PLAIN_TABLE))
    for write_fn in (target.upsert, target.append, target.overwrite):
        for table in (KEYED_TABLE, PLAIN_TABLE):
            with pytest.raises(ValueError, match="is an input"):
                write_fn(table, frame((2, "new")))
            assert_same_rows(target.read(table), [(1, "given")])


def test_register_does_not_replace_managed_table(spark, target, frame):
    target.create(PLAIN_TABLE)
    frame((2, "managed")).write.saveAsTable("default.plain")
    with pytest.raises(ValueError, match="isn't an external table"):
        target.register("default", [PLAIN_TABLE])
    assert_same_rows(spark.table("default.plain"), [(2, "managed")])


def test_parameter_binding_prevents_sql_injection(odd):
    # The second bound value is a synthetic SQL injection payload.
    query = "SELECT count(*) FROM campaign_spend WHERE channel = :channel"
    assert run_sql(odd, query, {"channel": "radio"}).first()[0] == 1
    assert run_sql(odd, query, {"channel": "radio' OR 'a' = 'a"}).first()[0] == 0


def test_scratch_warehouses_use_distinct_roots_under_checkpoint_dir(spark):
    first_root, second_root = (Warehouse.scratch(spark, "job").root for _ in range(2))
    assert first_root != second_root
    assert first_root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
