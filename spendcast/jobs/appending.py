"""Append typed rows to a table whose string columns have length limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.sources.tables import Table
from spendcast.sources.warehouse import Warehouse


def append_valid_rows(df: DataFrame, table: Table, target: Warehouse) -> None:
    """Append rows within the table's length limits, and quarantine the rest intact in the same commit.

    A plain write would fail on the first string that is too long. Values are never truncated.
    """
    violations = F.array_compact(
        F.array(
            *(F.when(F.expr(table.too_long(name)), name) for name in table.max_lengths)
        )
    )
    typed = df.select(
        *(F.col(name).cast(sql_type) for name, sql_type in table.columns.items())
    )
    validated = typed.withColumn("too_long", violations)
    is_valid = F.size("too_long") == 0
    target.append(
        table,
        validated.filter(is_valid),
        {_get_quarantine_table(table).name: validated.filter(~is_valid)},
    )


def read_quarantined_rows(table: Table, target: Warehouse) -> DataFrame:
    """Return a table's quarantined rows, with the columns that exceeded their limit listed in `too_long`."""
    return target.read_attached(table, _get_quarantine_table(table))


def build_length_report(table: Table, target: Warehouse) -> DataFrame:
    """Report each length-limited column's limit, violation count, stored row count and total length in code points."""
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, {limit} AS max_length, length({name}) AS length)"
        for name, limit in table.max_lengths.items()
    )
    # Start with a placeholder row, neither stored nor quarantined, so an empty table still produces a report.
    combined = target.spark.range(1).select()
    for is_stored, df in (
        (True, target.read(table)),
        (False, read_quarantined_rows(table, target)),
    ):
        combined = combined.unionByName(
            df.withColumn("is_held", F.lit(is_stored)), allowMissingColumns=True
        )
    return (
        combined.selectExpr("is_held", f"inline(array({column_structs}))")
        .groupBy(F.lit(table.name).alias("table_name"), "column_name", "max_length")
        .agg(
            F.expr("count_if(length > max_length) AS too_long"),
            F.expr("count_if(is_held) AS row_count"),
            F.expr("zeroifnull(sum(length) FILTER (WHERE is_held)) AS total_length"),
        )
    )


def _get_quarantine_table(table: Table) -> Table:
    return Table(
        "overlong_rows",
        {**table.columns, "too_long": "array<string>"},
        "Rows with text over a limit",
    )
