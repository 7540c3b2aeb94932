"""Storage layout for tables, exports, reports, models and streaming checkpoints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.session import run_concurrently
from airshed.sources.csv_files import TIME_ORDER, read_csv, write_csv
from airshed.sources.folders import (
    Location,
    get_current_revision,
    publish,
    create_scratch_folder,
    list_superseded_revisions,
)
from airshed.sources.keyed_table import KeyedTable, TableSpec


@dataclass(frozen=True)
class Workspace:
    """A root folder on shared storage with four subfolders.

    ``tables/`` holds keyed tables, ``outputs/`` the outputs that each run fully replaces, ``models/`` the artifacts
    of every training run, and ``streams/`` the streaming checkpoints. ``period_days`` is the number of days per
    partition for tables created in this workspace.
    """

    spark: SparkSession
    path: str
    period_days: int = TableSpec.period_days

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the shared checkpoint folder. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "workspace").path)

    def table(self, spec: TableSpec, period_days: int | None = None) -> KeyedTable:
        """Get or create the table for ``spec``. A new table uses ``period_days``, or the workspace default if unset."""
        spec = replace(spec, period_days=period_days or self.period_days)
        return KeyedTable.create_if_absent(self._part("tables"), spec)

    def existing_table(self, name: str, version: int = 1) -> KeyedTable:
        """Open a table, raising an error if it does not exist."""
        return KeyedTable(self._part("tables"), name, version)

    def output(self, name: str) -> Location:
        """Return the folder that holds an output's revisions."""
        return self._part("outputs") / name

    def models(self) -> Location:
        """Return the folder with one revision per training run. The registry still references older revisions."""
        return self._part("models")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return (self._part("streams") / name).path

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Publish the named reports as Parquet, writing them concurrently."""
        write_actions = (
            partial(publish, self.output(name), df.write.parquet)
            for name, df in reports.items()
        )
        run_concurrently(self.spark, write_actions)

    def read_report(self, name: str) -> DataFrame:
        """Read the current revision of a Parquet report."""
        return self.spark.read.parquet(get_current_revision(self.output(name)).path)

    def export_csv(
        self, name: str, df: DataFrame, order: Sequence[str] = TIME_ORDER
    ) -> DataFrame:
        """Publish ``df`` as sorted CSV with headers, and return a DataFrame backed by the published files."""
        revision = publish(self.output(name), lambda path: write_csv(df, path, order))
        return read_csv(self.spark, revision.path, df.schema)

    def read_export(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current revision of a CSV export."""
        return read_csv(
            self.spark, get_current_revision(self.output(name)).path, schema
        )

    def superseded(self) -> list[str]:
        """List all superseded table and output folders. The library never deletes them itself."""
        tables_root = self._part("tables")
        paths = []
        for name in tables_root.names():
            for version in (tables_root / name).names():
                paths += self.existing_table(
                    name, int(version.removeprefix("v"))
                ).superseded()
        for name in self._part("outputs").names():
            paths += list_superseded_revisions(self.output(name))
        return paths

    def _part(self, name: str) -> Location:
        return Location(self.spark, self.path) / name
