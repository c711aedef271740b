"""A directory of Parquet tables with atomic writes.

A table is stored at `<root>/<name>.parquet`. It is either a read-only input (a Parquet file or directory) or a table
managed by the warehouse:

    campaign_spend.parquet/generation-0000000002/batch-0000000001/part-....parquet

Every write goes to a hidden staging directory and is committed by a rename. An overwrite creates the next *generation*,
and only the latest is read; an append adds the next *batch* to it. Readers and streams therefore never see a partial
write, and committed files are immutable. Nothing is deleted; a retention policy may remove staging directories and
older generations.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import new_working_dir
from spendcast.sources import catalog, storage
from spendcast.sources.tables import Table, table_named

# By default, a file stream silently ignores new files whose timestamp is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"
_BATCHES_BETWEEN_COMPACTIONS = 32
_GENERATION = "generation"
_WRITE_BATCH_COLUMN = "written_in_batch"
_REPLACED = "replaced"


class Warehouse:
    """Reads and writes the tables under a root directory. Requires atomic directory renames and one writer per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Return a new, empty warehouse under the cluster's shared directory."""
        return cls(spark, new_working_dir(spark, label))

    def working_copy(self, table: Table) -> Warehouse:
        """Return a scratch warehouse with a copy of one table, for jobs that must not modify the original."""
        scratch_warehouse = Warehouse.scratch(self.spark, table.name)
        scratch_warehouse.overwrite(table, self.read(table))
        return scratch_warehouse

    def path(self, table: Table) -> str:
        """Return the path of the table's current data."""
        return self._path(table, self.generation(table))

    def generation(self, table: Table) -> int:
        """Return the table's current generation number, or 0 for an input or a missing table."""
        latest_name = storage.find_last_file_name(
            self.spark, f"{self._path(table, 0)}/{_GENERATION}-*"
        )
        return int(latest_name.rpartition("-")[2]) if latest_name else 0

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table is an input or has at least one committed write."""
        folder = self._path(table, 0)
        return (
            storage.is_file(self.spark, folder)
            or storage.find_last_file_name(self.spark, f"{folder}/[^_.]*") is not None
        )

    def read(self, table: Table, *, missing_ok: bool = False) -> DataFrame:
        """Read a table with its declared schema. With `missing_ok`, a missing table returns an empty DataFrame."""
        if generation := self.generation(table):
            return self._read_generation(table, self._path(table, generation))
        if self.exists(table):
            return self._scan(table, self._path(table, 0), nested=False)
        if missing_ok:
            return self._no_rows(table)
        raise FileNotFoundError(f"{self._path(table, 0)} is missing or half written")

    def read_batches(
        self, table: Table, first_batch: int, last_batch: int
    ) -> DataFrame:
        """Read batches `first_batch` through `last_batch` (inclusive) of a table. All of them must exist."""
        folder = self.path(table)
        return self._scan(
            table,
            *(
                _batch_path(folder, batch_id)
                for batch_id in range(first_batch, last_batch + 1)
            ),
        )

    def read_attached(
        self, table: Table, attachment: Table, batch_id: int | None = None
    ) -> DataFrame:
        """Read an attachment from one batch of a table, or from all batches if `batch_id` is None."""
        pattern = _attached_path(
            _batch_path(self.path(table), batch_id), attachment.name
        )
        return self._scan(
            attachment,
            *([pattern] if storage.find_last_file_name(self.spark, pattern) else []),
        )

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table's existing and new files, regardless of their modification time.

        The stream fails if the table is overwritten while it runs. `get_stream_generation` returns the generation it reads.
        """
        generation = self.generation(table)
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if generation:
            current_dir = _generation_name(generation)
            next_dir = _generation_name(generation + 1)
            df = reader.option("recursiveFileLookup", True).parquet(
                f"{self._path(table, 0)}/{{{current_dir},{next_dir}}}"
            )
            is_replaced = F.col("_metadata.file_path").contains(f"/{next_dir}/")
            replaced_error = F.raise_error(
                f"{table.name} was replaced; start the stream again to follow its new rows"
            )
            df = df.filter(F.when(is_replaced, replaced_error).otherwise(True))
        elif storage.is_file(self.spark, self._path(table, 0)):
            # The file stream source accepts a directory or a glob pattern, but not a single file.
            df = reader.parquet(f"{self.root}/{{{table.name}.parquet}}")
        else:
            df = reader.parquet(self._path(table, 0))
        return df.select(
            *(
                F.col(name).alias(name, metadata={_GENERATION: generation})
                for name in table.columns
            )
        )

    def register(self, database: str, tables: Iterable[Table] = ()) -> None:
        """Register the given tables, and every table written here afterwards, in a Spark catalog database."""
        storage.write_text_file(self.spark, f"{self.root}/_database", database)
        for table in tables:
            self._announce(table)

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing data."""
        self.overwrite(table, self._no_rows(table))

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table, matching columns by name. The old rows remain visible until the write commits."""

        def write_staged(staging_dir: str) -> None:
            self._write_files(
                table,
                rows,
                _batch_path(staging_dir, 0) if table.resolved_on_read else staging_dir,
                0,
            )

        self._add_generation(table, write_staged)

    def update(self, table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the table's rows and atomically overwrite the table with the result."""
        self.overwrite(table, transform(self.read(table)))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Append rows as the next batch and return its ID. `attachments`, such as a report, are committed with it."""

        def write_staged(staging_dir: str, batch_id: int) -> None:
            self._write_files(table, rows, staging_dir, batch_id)
            for name, attachment_df in (attachments or {}).items():
                storage.writer(attachment_df).parquet(_attached_path(staging_dir, name))

        if not (generation := self.generation(table)):
            self._add_generation(
                table, lambda staging_dir: write_staged(_batch_path(staging_dir, 1), 1)
            )
            return 1
        folder = self._path(table, generation)
        batch_id = self._last_batch(folder) + 1
        staging_dir = _staging_path(folder)
        write_staged(staging_dir, batch_id)
        storage.publish(self.spark, staging_dir, _batch_path(folder, batch_id))
        self._announce(table, moved=False)
        return batch_id

    def append_once(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Idempotently append rows as batch `batch_id` (1-based), skipping the write if it is already committed."""
        last_batch_id = self.last_batch(table)
        if batch_id > last_batch_id + 1:
            raise ValueError(
                f"Batch {batch_id} can't follow batch {last_batch_id} of {table.name}, which must have been replaced"
            )
        if batch_id > last_batch_id:
            self.append(table, rows)

    def last_batch(self, table: Table) -> int:
        """Return the ID of the last batch appended to the current generation, or 0 if there is none."""
        return self._last_batch(self.path(table))

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert into a keyed table. Keys must be unique within `rows`, and only these rows are written."""
        self._compact_if_due(table, self.append(table, rows))

    def replace_rows(
        self, table: Table, group_keys: DataFrame, rows: DataFrame
    ) -> None:
        """Atomically delete the rows that match `group_keys` on the table's `replaced_by` columns and insert `rows`.

        Only the new rows and the group keys are written; deleted rows are filtered out on read.
        """
        attachments = (
            {_REPLACED: group_keys.select(*table.replaced_by)}
            if self.generation(table)
            else None
        )
        self._compact_if_due(table, self.append(table, rows, attachments))

    def _path(self, table: Table, generation: int) -> str:
        folder = f"{self.root}/{table.name}.parquet"
        return f"{folder}/{_generation_name(generation)}" if generation else folder

    def _last_batch(self, folder: str) -> int:
        """Find the last batch ID by exponential search. IDs are contiguous, so no full directory listing is needed."""

        def is_missing(batch_id: int) -> bool:
            return not storage.exists(self.spark, _batch_path(folder, batch_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _read_generation(self, table: Table, folder: str) -> DataFrame:
        if not table.resolved_on_read or not self._has_several_batches(folder):
            return self._scan(table, folder, nested=not table.subfolders)
        df = self._scan(table.with_columns(**{_WRITE_BATCH_COLUMN: "bigint"}), folder)
        if table.key:
            latest_record = F.max_by(
                F.struct(*table.columns),
                F.struct(*table.newest_by, _WRITE_BATCH_COLUMN),
            )
            # Select key columns from the grouping, not the struct, so filters and semi-joins can be pushed down.
            columns = (
                name if name in table.key else f"newest.{name}"
                for name in table.columns
            )
            return (
                df.groupBy(*table.key)
                .agg(latest_record.alias("newest"))
                .select(*columns)
            )
        tombstone_table = Table(
            _REPLACED, {name: table.columns[name] for name in table.replaced_by}, ""
        )
        replaced_in = F.regexp_extract(F.input_file_name(), r".*/batch-(\d+)/", 1).cast(
            "bigint"
        )
        tombstones = self.read_attached(table, tombstone_table).withColumn(
            "replaced_in", replaced_in
        )
        key_conditions = [
            df[name].eqNullSafe(tombstones[name]) for name in table.replaced_by
        ]
        is_older = df[_WRITE_BATCH_COLUMN] < tombstones.replaced_in
        return df.join(tombstones, [*key_conditions, is_older], "left_anti").drop(
            _WRITE_BATCH_COLUMN
        )

    def _has_several_batches(self, folder: str) -> bool:
        return (
            sum(
                storage.exists(self.spark, _batch_path(folder, batch_id))
                for batch_id in range(3)
            )
            > 1
        )

    def _scan(self, table: Table, *paths: str, nested: bool = True) -> DataFrame:
        if not paths:
            return self._no_rows(table)
        reader = self.spark.read.option("recursiveFileLookup", nested)
        if not table.columns:
            return reader.parquet(*paths)
        return reader.schema(table.ddl).parquet(*paths).select(*table.columns)

    def _no_rows(self, table: Table) -> DataFrame:
        null_columns = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")

    def _add_generation(
        self, table: Table, write_staged: Callable[[str], None]
    ) -> None:
        generation = self.generation(table)
        staging_dir = _staging_path(self._path(table, 0))
        if not generation and self.exists(table):
            raise ValueError(
                f"{self._path(table, 0)} is an input, not a table written here; change a working copy"
            )
        write_staged(staging_dir)
        storage.publish(self.spark, staging_dir, self._path(table, generation + 1))
        self._announce(table)

    def _write_files(
        self, table: Table, rows: DataFrame, path: str, batch_id: int
    ) -> None:
        rows = _conform_to_schema(rows, table)
        if table.resolved_on_read:
            rows = rows.withColumn(_WRITE_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        storage.writer(rows).partitionBy(*table.subfolders).parquet(path)

    def _compact_if_due(self, table: Table, batch_id: int) -> None:
        """Compact only when the deltas are larger than the base, keeping amortized write cost proportional to the change."""
        if batch_id % _BATCHES_BETWEEN_COMPACTIONS == 0:
            folder = self.path(table)
            base_path = _batch_path(folder, 0)
            base_bytes = (
                storage.size(self.spark, base_path)
                if storage.exists(self.spark, base_path)
                else 0
            )
            if storage.size(self.spark, folder) > 2 * base_bytes:
                self.overwrite(table, self.read(table))

    def _announce(self, table: Table, *, moved: bool = True) -> None:
        """Sync the table's catalog entry. Merge-on-read tables are skipped because their files contain superseded rows."""
        database = storage.read_text_file(self.spark, f"{self.root}/_database")
        if not database or table.resolved_on_read:
            return
        if not moved and self.spark.catalog.tableExists(f"{database}.{table.name}"):
            self.spark.catalog.refreshTable(f"{database}.{table.name}")
        else:
            declared = table_named(table.name)
            catalog.register_external_table(
                self.spark,
                database,
                declared if declared.columns else table,
                self.path(table),
            )


def get_stream_generation(stream: DataFrame) -> int:
    """Return the source table's generation for a stream created by `read_stream`, or 0 for any other stream."""
    return max(field.metadata.get(_GENERATION, 0) for field in stream.schema)


def _generation_name(generation: int) -> str:
    return f"{_GENERATION}-{generation:010d}"


def _batch_path(folder: str, batch_id: int | None) -> str:
    return (
        f"{folder}/batch-*" if batch_id is None else f"{folder}/batch-{batch_id:010d}"
    )


def _attached_path(batch_folder: str, name: str) -> str:
    return f"{batch_folder}/_attached/{name}"


def _staging_path(folder: str) -> str:
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns. A string that exceeds its column's maximum length fails the write."""

    def length_checked_expr(name: str) -> str:
        if name not in table.max_lengths:
            return name
        error_message = (
            f"{table.name}.{name} holds at most {table.max_lengths[name]} characters"
        )
        return f"IF({table.too_long(name)}, raise_error('{error_message}'), {name})"

    columns = [
        f"CAST({length_checked_expr(name)} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return rows.selectExpr(*columns) if columns else rows
