"""Load delivered CSV files into typed tables."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.csv_text import CsvFormat
from spendcast.operators import csv_files
from spendcast.operators.csv_files import DELIVERY_KEY
from spendcast.session import cached, create_literal_df
from spendcast.sources import csv_folder, tables
from spendcast.sources.tables import Table
from spendcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
REPEATED = "repeated"

_MOST_IDS_IN_A_FILTER = 10_000
_MOST_DELIVERIES_TO_BROADCAST = 200_000


class Feed(NamedTuple):
    """Configuration for a CSV feed: its target, load history and quarantine tables, and its CSV options."""

    table: Table
    history: Table
    quarantine: Table
    delimiter: str = ","
    header_lines: int = 1

    @property
    def csv(self) -> CsvFormat:
        """The CSV format of the feed's files."""
        return CsvFormat(self.table.columns, self.delimiter, self.header_lines)

    @property
    def loaded_rows(self) -> Table:
        """The target table, extended with each row's source file path."""
        return self.table.with_columns(file_path="string")


SPEND_FEED = Feed(tables.CAMPAIGN_SPEND, tables.SPEND_LOADS, tables.SPEND_QUARANTINE)
REVENUE_FEED = Feed(
    tables.MONTHLY_REVENUE, tables.REVENUE_LOADS, tables.REVENUE_QUARANTINE
)


class CorrectionConfig(NamedTuple):
    """Configuration for storing a feed's latest valid delivery per path, optionally aggregated by `summarize`."""

    feed: Feed
    table: Table
    history: Table
    summarize: Callable[[DataFrame], DataFrame] = lambda df: df


SPEND_CORRECTION_CONFIG = CorrectionConfig(
    SPEND_FEED, tables.CORRECTED_SPEND, tables.SPEND_CORRECTION_HISTORY
)


class BadFilesError(ValueError):
    """Raised when a strict load finds a file with an invalid line."""


def load_folder(
    folder: str, feed: Feed, target: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Load all CSV files under a folder; see `load_files`."""
    return load_files(
        csv_folder.read_deliveries(target.spark, folder), feed, target, strict=strict
    )


def load_files(
    deliveries: DataFrame, feed: Feed, target: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Atomically append each new file to the feed's table and return this run's load history entries.

    A delivery with the same path and content as an earlier one is skipped and recorded as repeated. A file with an
    invalid line is rejected; with `strict`, it fails the run and nothing is loaded.

    Load results are committed in the same batch as the rows, so an interrupted run writes neither data nor history.
    """
    earlier = read_load_history(feed, target) if target.last_batch(feed.table) else None
    with (
        _parse_and_validate(deliveries, feed.csv, earlier) as (parsed, validated),
        cached(_mark_duplicate_deliveries(validated, earlier)) as load_results,
    ):
        delivery_count = _report_load_results(load_results, feed.history, strict)
        if not delivery_count:
            if not target.exists(feed.table):
                target.create(feed.table)
            return create_literal_df(target.spark, [], feed.history.ddl)
        rows = _get_delivery_rows(
            load_results.filter(F.col("status") == LOADED), parsed, delivery_count
        )
        batch = target.append(
            feed.loaded_rows, rows, {feed.history.name: load_results.hint("rebalance")}
        )
    return target.read_attached(feed.table, feed.history, batch)


def read_load_history(feed: Feed, target: Warehouse) -> DataFrame:
    """Return the load result of every delivery since the feed's table was created."""
    return target.read_attached(feed.table, feed.history)


def summarize_loads_by_path(target: Warehouse) -> DataFrame:
    """Return delivery counts, file counts, rows loaded and total cost for each path in the spend feed."""
    file_stats = (
        read_load_history(SPEND_FEED, target)
        .groupBy("file_path")
        .agg(F.count("*").alias("delivery_count"), *file_count_aggs())
    )
    row_stats = (
        target.read(SPEND_FEED.loaded_rows, missing_ok=True)
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_loaded"), F.sum("total_cost").alias("total_cost"))
    )
    return file_stats.join(row_stats, "file_path", "left").fillna({"rows_loaded": 0})


def file_count_aggs() -> list[Column]:
    """Return the `files_loaded` and `files_rejected` aggregate expressions for a load history."""
    return [
        F.count_if(F.col("status") == status).alias(f"files_{status}")
        for status in (LOADED, REJECTED)
    ]


def quarantine_bad_lines(deliveries: DataFrame, feed: Feed, target: Warehouse) -> None:
    """Overwrite the feed's quarantine table with every line that would fail the load, once per distinct file."""
    blocks = _read_delivery_blocks(deliveries)
    invalid_lines = csv_files.bad_lines(blocks, feed.csv)
    if "csv_text" not in deliveries.columns:
        invalid_lines = csv_folder.with_contiguous_line_numbers(invalid_lines, blocks)
    target.overwrite(feed.quarantine, _filter_to_distinct_files(invalid_lines, blocks))


def parse_well_formed_rows(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Parse every well-formed line into a typed row, ignoring length limits and invalid lines in the same file."""
    blocks = _read_delivery_blocks(deliveries)
    rows = csv_files.select_valid_rows(
        csv_files.parse_lines(blocks, replace(feed.csv, max_text_length=None))
    )
    return _filter_to_distinct_files(rows, blocks).select(*feed.table.columns)


def apply_corrections(
    deliveries: DataFrame,
    target: Warehouse,
    config: CorrectionConfig = SPEND_CORRECTION_CONFIG,
) -> DataFrame:
    """Replace each path's rows with those from its latest valid delivery, and return this run's load results.

    Deliveries are ordered by `arrived_at` and `delivery_id`, regardless of how they are batched into runs. A valid
    file with no data lines deletes its path's rows, and a rejected file changes nothing.
    """
    feed, table, history, summarize = config
    earlier = target.read(history) if target.exists(history) else None
    with _parse_and_validate(deliveries, feed.csv, earlier) as (parsed, validated):
        delivery_count = _report_load_results(validated, history, strict=False)
        if earlier is not None and not delivery_count:
            return earlier.limit(0)
        all_results = validated if earlier is None else validated.unionByName(earlier)
        latest_valid = _get_latest_valid_deliveries(all_results).join(
            validated, DELIVERY_KEY, "left_semi"
        )
        target.replace_rows(
            table,
            latest_valid,
            summarize(_get_delivery_rows(latest_valid, parsed, delivery_count)),
        )
        batch = target.append(history, validated.hint("rebalance"))
    return target.read_batches(history, batch, batch)


@contextmanager
def _parse_and_validate(
    deliveries: DataFrame, csv: CsvFormat, earlier: DataFrame | None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Read and parse the text once, yielding the cached parsed lines and validation results for new deliveries."""
    with cached(
        csv_files.parse_lines(
            _read_delivery_blocks(_filter_pending_deliveries(deliveries, earlier)), csv
        )
    ) as parsed:
        file_stats = csv_files.compute_file_stats(parsed)
        if earlier is not None:
            file_stats = file_stats.join(earlier, DELIVERY_KEY, "left_anti")
        status = F.when(F.col("bad_lines") > 0, REJECTED).otherwise(LOADED)
        with cached(file_stats.withColumn("status", status)) as file_stats:
            yield parsed, file_stats


def _filter_pending_deliveries(
    deliveries: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Filter out processed deliveries. A join would shuffle their text; predicate pushdown lets the scan skip it."""
    if earlier is None:
        return deliveries
    pending = deliveries.drop("csv_text").join(earlier, DELIVERY_KEY, "left_anti")
    if "csv_text" not in deliveries.columns:
        return pending
    ids = [
        f"{row.delivery_id}L"
        for row in pending.select("delivery_id").take(_MOST_IDS_IN_A_FILTER + 1)
    ]
    if len(ids) <= _MOST_IDS_IN_A_FILTER:
        return deliveries.filter(f"delivery_id IN ({', '.join(ids) or 'NULL'})")
    (min_arrived_at,) = pending.agg(F.min("arrived_at").cast("string")).first()
    return deliveries.filter(
        F.col("arrived_at") >= F.lit(min_arrived_at).cast("timestamp_ntz")
    )


def _read_delivery_blocks(deliveries: DataFrame) -> DataFrame:
    return (
        csv_files.split_into_blocks
        if "csv_text" in deliveries.columns
        else csv_folder.read_blocks
    )(deliveries)


def _mark_duplicate_deliveries(
    validated: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    new_files = csv_files.deduplicate_deliveries(validated)
    if earlier is not None:
        known_files = earlier.filter(F.col("status") != REPEATED)
        new_files = new_files.join(
            known_files, ["file_path", "content_hash"], "left_anti"
        )
    flagged = validated.join(
        new_files.select(*DELIVERY_KEY, F.lit(True).alias("is_new")),
        DELIVERY_KEY,
        "left",
    )
    return flagged.withColumn(
        "status", F.when(F.col("is_new"), F.col("status")).otherwise(REPEATED)
    ).drop("is_new")


def _filter_to_distinct_files(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    return lines.join(
        csv_files.deduplicate_deliveries(csv_files.hash_files(blocks)),
        DELIVERY_KEY,
        "left_semi",
    )


def _get_delivery_rows(
    selected: DataFrame, parsed: DataFrame, max_selected_count: int
) -> DataFrame:
    selected = selected.select(*DELIVERY_KEY)
    if max_selected_count <= _MOST_DELIVERIES_TO_BROADCAST:
        selected = F.broadcast(selected)
    return csv_files.select_valid_rows(parsed).join(selected, DELIVERY_KEY, "left_semi")


def _get_latest_valid_deliveries(load_results: DataFrame) -> DataFrame:
    latest_delivery_id = F.max_by(
        "delivery_id", F.struct("arrived_at", "delivery_id")
    ).alias("delivery_id")
    return (
        load_results.filter(F.col("status") == LOADED)
        .groupBy("file_path")
        .agg(latest_delivery_id)
    )


def _report_load_results(load_results: DataFrame, history: Table, strict: bool) -> int:
    """Log a warning for rejected files, or raise if `strict`. Return the number of deliveries."""
    rejected_path = F.when(F.col("status") == REJECTED, F.col("file_path"))
    delivery_count, rejected_count, example_path = load_results.agg(
        F.count("*"), F.count(rejected_path), F.min(rejected_path)
    ).first()
    if rejected_count and strict:
        raise BadFilesError(
            f"Nothing was loaded: {rejected_count} files have bad lines, among them {example_path}"
        )
    if rejected_count:
        log.warning(
            "Rejected %d files with bad lines, among them %s; %s lists all",
            rejected_count,
            example_path,
            history.name,
        )
    return delivery_count
