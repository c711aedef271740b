"""Jobs that keep the monthly tables and the training table in sync with the base tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.jobs.loading import (
    REVENUE_FEED,
    SPEND_FEED,
    CorrectionConfig,
    apply_corrections,
    load_files,
)
from spendcast.operators import monthly
from spendcast.operators.skew import repartition_with_salt
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    FEATURES,
    REVENUE_FILE_LOAD_STATUS,
    REVENUE_PER_FILE,
    SPEND_AND_REVENUE_PER_MONTH,
    SPEND_EXPORT,
    SPEND_FILE_LOAD_STATUS,
    SPEND_PER_FILE,
    SPEND_PER_MONTH,
    Table,
)
from spendcast.sources.warehouse import Warehouse

# The training table plus the row key used to assign months to splits.
KEYED_FEATURES = FEATURES.with_columns(row_id="bigint")

# Monthly spend table for the incremental jobs. Each row records its last merge action and the last batch it includes.
MERGED_SPEND = SPEND_PER_MONTH.with_columns(merge_action="string", last_load="bigint")


def save_spend_per_month(
    spend: DataFrame, target: Warehouse, table: Table = SPEND_PER_MONTH
) -> None:
    """Rebuild the monthly spend table from daily spend."""
    target.overwrite(table, monthly.spend_per_month(spend))


def save_spend_and_revenue(revenue: DataFrame, target: Warehouse) -> None:
    """Rebuild `spend_and_revenue_per_month` from the last completed build of the monthly spend table."""
    target.overwrite(
        SPEND_AND_REVENUE_PER_MONTH,
        monthly.with_revenue(target.read(SPEND_PER_MONTH), revenue),
    )


def refresh_monthly_tables(
    spend: DataFrame, revenue: DataFrame, target: Warehouse
) -> None:
    """Rebuild both monthly tables, spend first. Intended to be scheduled every 3 minutes."""
    save_spend_per_month(spend, target)
    save_spend_and_revenue(revenue, target)


def save_features(
    spend_and_revenue: DataFrame, target: Warehouse, *, keep_key: bool = False
) -> None:
    """Rebuild the training table from monthly spend and revenue. With `keep_key`, splits are keyed by month."""
    target.overwrite(
        KEYED_FEATURES if keep_key else FEATURES,
        monthly.training_months(spend_and_revenue),
    )


def rebuild_features(
    spend: DataFrame, revenue: DataFrame, target: Warehouse, *, keep_key: bool = False
) -> None:
    """Rebuild the training table directly from the spend and revenue base tables."""
    save_features(
        monthly.with_revenue(monthly.spend_per_month(spend), revenue),
        target,
        keep_key=keep_key,
    )


def refresh_derived_tables(
    spend: DataFrame, revenue: DataFrame, target: Warehouse
) -> None:
    """Rebuild both monthly tables and then the training table, in dependency order."""
    refresh_monthly_tables(spend, revenue, target)
    save_features(target.read(SPEND_AND_REVENUE_PER_MONTH), target, keep_key=True)


def start_incremental_spend(spend: DataFrame, target: Warehouse) -> None:
    """Initialize `spend_per_month` for incremental merges. `spend` must include every batch loaded into the target."""
    merge_metadata = {
        "merge_action": F.lit("kept"),
        "last_load": F.lit(target.last_batch(CAMPAIGN_SPEND)),
    }
    target.overwrite(
        MERGED_SPEND, monthly.spend_per_month(spend).withColumns(merge_metadata)
    )


def merge_spend_files(deliveries: DataFrame, target: Warehouse) -> None:
    """Load new spend files and merge them into the affected months, without rereading older spend.

    The last merged batch number is committed in the same write as the totals, so an interrupted run cannot
    double-count a file.
    """
    existing = target.read(MERGED_SPEND, missing_ok=True)
    month_count, last_merged = existing.agg(F.count("*"), F.max("last_load")).first()
    if not target.exists(MERGED_SPEND) or (month_count and last_merged is None):
        raise RuntimeError(
            f"{target.path(MERGED_SPEND)} wasn't built for merging; start it with a full build"
        )

    load_files(deliveries, SPEND_FEED, target)
    last_loaded = target.last_batch(CAMPAIGN_SPEND)
    new_spend = monthly.spend_per_month(
        target.read_batches(CAMPAIGN_SPEND, (last_merged or 0) + 1, last_loaded)
    )
    updates = monthly.merge_monthly_spend(existing, new_spend).withColumn(
        "last_load", F.lit(last_loaded)
    )
    latest = F.max_by(F.struct(*existing.columns), "last_load").alias("newest")
    target.overwrite(
        MERGED_SPEND,
        existing.unionByName(updates)
        .groupBy(*PERIOD_COLUMNS)
        .agg(latest)
        .select("newest.*"),
    )


def refresh_from_corrected_files(
    spend_files: DataFrame, revenue_files: DataFrame, target: Warehouse
) -> None:
    """Apply new deliveries as corrections keyed by file path, then refresh both monthly tables, spend first.

    Only per-file monthly totals are stored. The monthly tables are recomputed from these rather than adjusted by
    subtraction, so replaced rows cannot leave behind a zero in place of a null, an empty month or a rounding error.
    """

    def aggregate_spend(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            "file_path", *period_columns("date"), monthly.model_channel()
        )
        return grouped.agg(F.sum("total_cost").alias("total_cost"))

    def aggregate_revenue(df: DataFrame) -> DataFrame:
        return df.groupBy("file_path", *PERIOD_COLUMNS).agg(
            F.sum("revenue").alias("revenue")
        )

    apply_corrections(
        spend_files,
        target,
        CorrectionConfig(
            SPEND_FEED, SPEND_PER_FILE, SPEND_FILE_LOAD_STATUS, aggregate_spend
        ),
    )
    apply_corrections(
        revenue_files,
        target,
        CorrectionConfig(
            REVENUE_FEED, REVENUE_PER_FILE, REVENUE_FILE_LOAD_STATUS, aggregate_revenue
        ),
    )
    target.overwrite(
        SPEND_PER_MONTH, monthly.pivot_channels(target.read(SPEND_PER_FILE))
    )
    save_spend_and_revenue(target.read(REVENUE_PER_FILE), target)


def export_spend(spend: DataFrame, target: Warehouse) -> None:
    """Rebuild `spend_by_month`, a Parquet export of all spend partitioned by year and month."""
    target.overwrite(
        SPEND_EXPORT,
        repartition_with_salt(
            spend.select("*", *period_columns("date")), *PERIOD_COLUMNS
        ),
    )
