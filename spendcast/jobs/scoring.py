"""Batch scoring of a named table with a stored model."""

from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spendcast.channels import SPEND_COLUMNS
from spendcast.sources.model_store import MODEL_NAME, ModelStore
from spendcast.sources.tables import table_named
from spendcast.sources.warehouse import Warehouse


def score_table(
    source: Warehouse,
    source_name: str,
    target: Warehouse,
    target_name: str,
    store: ModelStore,
    model_name: str = MODEL_NAME,
    version: str | None = None,
) -> None:
    """Overwrite the target table with all source rows plus `model_name`, `version_name` and `predicted_revenue`.

    The source can be any table with the four numeric spend columns. Nothing is written if a table, a spend column or
    the model cannot be found.
    """
    source_table = table_named(source_name)
    target_table = table_named(target_name)
    if target_table.columns or source.path(source_table) == target.path(target_table):
        raise ValueError(
            f"Scores can't replace {target_table.name}, which is their source or belongs to another job"
        )
    source_df = source.read(source_table)
    numeric_columns = {
        field.name.lower()
        for field in source_df.schema
        if isinstance(field.dataType, NumericType)
    }
    if missing := [name for name in SPEND_COLUMNS if name not in numeric_columns]:
        raise ValueError(f"{source_table.name} lacks the numeric columns {missing}")
    stored = store.load(model_name, version)
    tagged_df = source_df.withColumns(
        {
            "model_name": F.lit(stored.model_name),
            "version_name": F.lit(stored.version_name),
        }
    )
    target.overwrite(target_table, stored.model.transform(tagged_df))
