"""A registry of named, versioned models, backed by the `stored_models` table."""

import json
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spendcast.functions.json_text import parse_object
from spendcast.regression.model import RevenueModel
from spendcast.session import create_literal_df
from spendcast.sources.tables import STORED_MODELS
from spendcast.sources.warehouse import Warehouse

# The model name that the planning app looks up.
MODEL_NAME = "PREDICT_ROI"


class UnknownModelError(LookupError):
    """Raised when the requested model name or version doesn't exist."""


class VersionExistsError(ValueError):
    """Raised when publishing a model version that already exists."""


class StoredModel(NamedTuple):
    """A model version loaded from the store."""

    version_id: int
    model_name: str
    version_name: str
    model: RevenueModel


class ModelStore:
    """The model registry for a warehouse. Each version is a single row, so it is written atomically."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def versions(self) -> DataFrame:
        """Return all stored versions with their parameters."""
        return self.warehouse.read(STORED_MODELS, missing_ok=True)

    def listing(self) -> DataFrame:
        """List all versions with any parseable scores. `is_latest` marks the version that a model name resolves to."""
        versions_df = self.versions()
        scores = parse_object(F.col("metrics"), "R2_train double, R2_test double")
        version_stats_df = versions_df.groupBy("model_name").agg(
            F.count("*").alias("version_count"), F.max("version_id").alias("latest_id")
        )
        return versions_df.join(version_stats_df, "model_name").select(
            "version_id",
            "model_name",
            "version_name",
            "remark",
            scores["R2_train"].alias("r2_train"),
            scores["R2_test"].alias("r2_test"),
            "version_count",
            (F.col("version_id") == F.col("latest_id")).alias("is_latest"),
        )

    def load(self, name: str = MODEL_NAME, version: str | None = None) -> StoredModel:
        """Load a model version, defaulting to the most recently published one."""
        versions_df = self._named(name)
        stored_model = _get_latest_version(
            versions_df
            if version is None
            else versions_df.filter(F.col("version_name") == version)
        )
        if stored_model is None:
            raise UnknownModelError(
                f"No model {name!r}"
                + ("" if version is None else f" with version {version!r}")
            )
        return stored_model

    def load_previous(self, current: StoredModel) -> StoredModel | None:
        """Load the previous version of the same model, or return None if there is none."""
        return _get_latest_version(
            self._named(current.model_name).filter(
                F.col("version_id") < current.version_id
            )
        )

    def load_each(self) -> Iterator[StoredModel]:
        """Return an iterator that lazily loads every stored version."""
        return map(_row_to_stored_model, self.versions().toLocalIterator())

    def register_functions(self, names: Iterable[str]) -> None:
        """Register the latest version of each named model as a SQL function. Names are case-insensitive.

        If model names differ only in case, the first in sort order is used, so uppercase takes precedence.
        """
        matching_df = self.versions().filter(
            F.lower("model_name").isin(*(name.lower() for name in names))
        )
        latest_rows = (
            matching_df.groupBy("model_name")
            .agg(F.max_by(F.struct("*"), "version_id").alias("row"))
            .collect()
        )
        for name, row in sorted(latest_rows, reverse=True):
            _row_to_stored_model(row).model.register_function(
                self.warehouse.spark, name
            )

    def publish(
        self,
        model: RevenueModel,
        name: str = MODEL_NAME,
        version: str | None = None,
        metrics: Mapping[str, float | None] | None = None,
        comment: str | None = None,
        *,
        replace: bool = False,
    ) -> str:
        """Publish a model as the latest version and return the version name, auto-incremented by default (v1, v2, ...).

        Raises `VersionExistsError` if the version already exists, unless `replace` is set.
        """
        name_matches = F.col("model_name") == name
        max_version_id, max_version_number, version_exists = (
            self.versions()
            .agg(
                F.max("version_id"),
                F.max(
                    F.when(
                        name_matches,
                        F.regexp_extract("version_name", r"^v(\d+)\z", 1).try_cast(
                            "bigint"
                        ),
                    )
                ),
                F.bool_or(name_matches & (F.col("version_name") == version)),
            )
            .first()
        )
        if version_exists and not replace:
            raise VersionExistsError(
                f"Model {name!r} already has a version {version!r}"
            )
        version = version or f"v{(max_version_number or 0) + 1}"
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        metadata = (
            (max_version_id or 0) + 1,
            name,
            version,
            now,
            comment,
            json.dumps(dict(metrics or {})),
        )
        row = (*metadata, model.intercept, model.to_terms())
        self.warehouse.upsert(
            STORED_MODELS,
            create_literal_df(self.warehouse.spark, [row], STORED_MODELS.ddl),
        )
        return version

    def _named(self, name: str) -> DataFrame:
        return self.versions().filter(F.col("model_name") == name)


def _get_latest_version(versions_df: DataFrame) -> StoredModel | None:
    row = versions_df.orderBy(F.desc("version_id")).first()
    return _row_to_stored_model(row) if row else None


def _row_to_stored_model(row: Row) -> StoredModel:
    model = RevenueModel.from_terms(row.intercept, row.terms)
    return StoredModel(row.version_id, row.model_name, row.version_name, model)
