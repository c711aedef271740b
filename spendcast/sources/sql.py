"""Run SQL against warehouse tables and stored models without a metastore."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spendcast.sources.model_store import ModelStore
from spendcast.sources.tables import Table, table_named
from spendcast.sources.warehouse import Warehouse

SqlParams = Mapping[str, object] | Sequence[object] | None

_INSERT_PATTERN = re.compile(
    r"\s*INSERT\s+(?P<mode>INTO|OVERWRITE)\s+(?:TABLE\s+)?(?P<name>\w+)(?![\w.])",
    re.IGNORECASE,
)


def run_sql(
    warehouses: Warehouse | Sequence[Warehouse],
    query: str,
    params: SqlParams = None,
    models: ModelStore | None = None,
) -> DataFrame:
    """Run a query or an INSERT. Table names resolve case-insensitively to the first warehouse that contains them.

    With `models`, `predict_roi(search_engine, social_media, video, email).predicted_revenue` calls the latest version
    of the model with that name. Names are resolved for each statement, so all earlier writes are visible.
    `params` are bound to `:name` or `?` markers and are never parsed as SQL, even if they contain quotes. An INSERT
    writes only to the first warehouse.
    """
    warehouses = [warehouses] if isinstance(warehouses, Warehouse) else warehouses
    primary_warehouse = warehouses[0]
    identifiers = set(re.findall(r"\b[a-z]\w*", query.lower(), re.ASCII))
    for table in map(table_named, identifiers):
        if source_warehouse := next(
            (warehouse for warehouse in warehouses if warehouse.exists(table)), None
        ):
            # The no-op filter makes the view read-only, so inserts can't bypass the warehouse.
            source_warehouse.read(table).filter("true").createOrReplaceTempView(
                table.name
            )
    if models:
        models.register_functions(identifiers)
    if insert_match := _INSERT_PATTERN.match(query):
        table = table_named(insert_match["name"])
        staged_df = _stage_insert_rows(
            primary_warehouse, table, query[insert_match.end() :], params
        )
        write = (
            primary_warehouse.append
            if insert_match["mode"].upper() == "INTO"
            else primary_warehouse.overwrite
        )
        write(table, staged_df)
        return staged_df.selectExpr("count(*) AS rows_inserted")
    return primary_warehouse.spark.sql(query, params)


def _stage_insert_rows(
    warehouse: Warehouse, table: Table, insert_body: str, params: SqlParams
) -> DataFrame:
    """Insert into an empty staging table and return its rows, so the target gets a single validated, atomic write."""
    spark = warehouse.spark
    staging = Warehouse.scratch(warehouse.spark, "insert")
    view_name = f"inserted_{uuid.uuid4().hex}"
    staging.overwrite(
        staging_table := Table(table.name, {}, ""), warehouse.read(table).limit(0)
    )
    spark.read.parquet(staging.path(staging_table)).createTempView(view_name)
    try:
        spark.sql(f"INSERT INTO {view_name} {insert_body}", params)
    finally:
        spark.catalog.dropTempView(view_name)
    return staging.read(staging_table)
