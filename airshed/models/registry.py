"""Model registry: a table of named, versioned models with their metrics and artifact paths."""

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from airshed.errors import NotFound
from airshed.models.bundle import Model, SavedModels
from airshed.operators.joins import salted_join
from airshed.operators.series import POSITION, Series
from airshed.session import get_first_record, materialize
from airshed.sources.keyed_table import TableSpec
from airshed.workspace import Workspace

Entry = dict[str, Any]

REGISTRY = TableSpec(
    name="model_registry",
    description="Registered models with their hold-out scores",
    schema=(
        "name string, version bigint, run_id bigint, trained_at timestamp, model string, rmse double, "
        "mae double, r2_score double, mape double, training_days bigint, description string, path string"
    ),
    key=("name", "version"),
)

WINNER_SCHEMA = (
    "name string, run_id bigint, trained_at timestamp, data_source string, duration_days bigint, "
    "model string, rmse double, mae double, r2 double, mape double, path string"
)


class ModelRegistry:
    """A workspace's model registry, created on first use."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.table(REGISTRY)

    def register(self, best_models: DataFrame) -> None:
        """Register each new run's best model as the next version of its name, ordered by training time.

        ``best_models`` must match :data:`WINNER_SCHEMA`. Runs that are already registered are skipped.
        """
        registry_df = self._table.read()
        new_runs = materialize(
            best_models.join(registry_df, ["name", "run_id"], "left_anti")
        )
        numbered_runs = (
            Series.of(new_runs, "name", ["trained_at", "run_id"])
            .scan({"position": POSITION})
            .rows()
        )
        summary_expr = (
            "concat_ws(', ', model, 'trained on ' || duration_days || ' days')"
        )
        entries = _with_latest_version(numbered_runs, registry_df).selectExpr(
            "*",
            "coalesce(latest_version, 0) + position + 1 AS version",
            "r2 AS r2_score",
            "duration_days AS training_days",
            f"concat_ws(' of ', {summary_expr}, data_source) AS description",
        )
        self._table.upsert(entries)

    def entries(self) -> DataFrame:
        """Return all entries, with ``is_latest`` flagging the highest version of each name."""
        registry_df = self._table.read()
        joined_df = _with_latest_version(registry_df, registry_df)
        return joined_df.withColumn("is_latest", expr("version = latest_version")).drop(
            "latest_version"
        )

    def fetch(self, name: str, version: int | None = None) -> Entry:
        """Return the entry for ``name`` and ``version``, defaulting to the latest version."""
        entry = self._highest(
            name, lit(True) if version is None else col("version") == version
        )
        if entry is None:
            version_label = "any version" if version is None else f"version {version}"
            raise NotFound(f"the registry does not have {version_label} of {name!r}")
        return entry

    def has(self, name: str) -> bool:
        """Return whether any version of ``name`` is registered."""
        return self._highest(name, lit(True)) is not None

    def find_run(self, name: str, run_id: int) -> Entry | None:
        """Return the entry registered by the given run, if any."""
        return self._highest(name, col("run_id") == run_id)

    def serving_at(self, name: str, as_of: datetime) -> Entry | None:
        """Return the highest version of ``name`` trained before ``as_of``, if any."""
        return self._highest(name, col("trained_at") < as_of)

    def load(self, entry: Entry) -> Model:
        """Load an entry's model, including its scaler and feature order."""
        return self.files(entry).load(entry["model"])

    def files(self, entry: Entry) -> SavedModels:
        """Read the models saved by an entry's run: the registered model and any other candidates."""
        if entry["path"] is None:
            raise NotFound(
                f"version {entry['version']} of {entry['name']!r} was registered without files"
            )
        return SavedModels.read(self._table.spark, entry["path"])

    def _highest(self, name: str, condition: Column) -> Entry | None:
        matches = self._table.read().filter((col("name") == name) & condition)
        return get_first_record(matches.orderBy(desc("version")))


def _with_latest_version(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    latest_versions = registry_df.groupBy("name").agg(
        F.max("version").alias("latest_version")
    )
    return salted_join(df, latest_versions, ["name"], ["run_id"], "left")
