"""Base views over the input tables, shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.ingest import load_readings
from airshed.operators import assembly, observations
from airshed.operators.series import Series
from airshed.sources.csv_lines import scan_history
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace


def load_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each (city, timestamp), for row-level processing."""
    return observations.deduplicate_readings(read_input(spark, data_dir, "readings"))


def load_all_series(spark: SparkSession, data_dir: str) -> Series:
    """Load each city's current readings as a time series, including placeholders."""
    return observations.build_current_series(read_input(spark, data_dir, "readings"))


def load_real_series(spark: SparkSession, data_dir: str) -> Series:
    """Load each city's current real readings (those with pollution data) as a time series."""
    return observations.build_real_series(read_input(spark, data_dir, "readings"))


def load_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files, deduplicated by (city, timestamp)."""
    return assembly.deduplicate_history(
        scan_history(read_input(spark, data_dir, "history_lines"))
    )


def load_combined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and merge it with the current real readings."""
    return assembly.merge_history(
        load_history_rows(spark, data_dir), load_current_rows(spark, data_dir)
    )


def create_populated_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace and load the current readings into its observations table."""
    workspace = Workspace.scratch(spark)
    load_readings(workspace, read_input(spark, data_dir, "readings"))
    return workspace
