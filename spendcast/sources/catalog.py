"""Register tables in the Spark catalog so `spark.table` and SQL queries can reference them by name."""

from pyspark.sql import SparkSession

from spendcast.session import new_working_dir
from spendcast.sources import storage
from spendcast.sources.tables import Table


def register_external_table(
    spark: SparkSession, database: str, table: Table, path: str
) -> None:
    """Create or replace an external table, with its schema and comment, over a table's current data directory.

    The catalog stores only metadata, and SQL inserts write to the same location that the library reads.
    Length-limited string columns are VARCHAR, which rejects longer values after trimming excess trailing spaces, as in
    standard SQL. Other applications that have already read the table need REFRESH TABLE to see later writes.
    """
    qualified_name = f"{database}.{table.name}"
    if not spark.catalog.databaseExists(database):
        params = {"name": database, "location": new_working_dir(spark, "catalog")}
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location", params
        )
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} isn't an external table, so replacing it would delete its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": qualified_name})
    varchar_table = table.with_columns(
        **{column: f"varchar({length})" for column, length in table.max_lengths.items()}
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) {f'({varchar_table.ddl})' if table.columns and not table.subfolders else ''}"
        f" USING parquet OPTIONS (recursiveFileLookup {not table.subfolders}) COMMENT :comment LOCATION :location",
        {
            "name": qualified_name,
            "comment": table.comment,
            "location": storage.qualify_path(spark, path),
        },
    )
    if table.subfolders:
        spark.catalog.recoverPartitions(qualified_name)
