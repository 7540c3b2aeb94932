"""Queries that build and maintain the stored datasets."""

from datetime import UTC, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airshed.jobs import history, ingest, polls
from airshed.jobs.tables import (
    OBSERVATIONS,
    WHOLE_INDEX_OBSERVATIONS,
    observation_table,
)
from airshed.operators import assembly
from airshed.operators.observations import compact_log, real_rows, to_observations
from airshed.operators.profile import summarize_merge_quality
from airshed.plans import feeds
from airshed.plans.views import (
    load_combined_rows,
    load_current_rows,
    load_history_rows,
    create_populated_workspace,
)
from airshed.schema import KEY, MEASURES
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace

SCAN_START = datetime(2025, 1, 15, tzinfo=UTC)
SCAN_END = datetime(2025, 2, 25, tzinfo=UTC)
WRITE_BATCHES = 3
LOAD_CUT = datetime(2025, 2, 20, tzinfo=UTC)


def upsert_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the readings log to the latest record per key, with each key's write count."""
    return compact_log(read_input(spark, data_dir, "readings"))


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed polls into the observation table and return its contents."""
    return polls.ingest_new_files(
        create_populated_workspace(spark, data_dir), data_dir
    ).read()


def versioned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union three tables: readings loaded newest first, a new version from the feeds, and polls only."""
    workspace = Workspace.scratch(spark)
    read_source = partial(read_input, spark, data_dir)
    base_table = OBSERVATIONS
    rebuilt_table = observation_table(OBSERVATIONS.name, 2)
    live_table = observation_table("live")
    is_recent = col("ingested_at") >= LOAD_CUT
    for batch_filter in (is_recent, ~is_recent):
        ingest.load_readings(
            workspace, read_source("readings").filter(batch_filter), base_table
        )
    ingest.backfill_weather(
        workspace,
        read_source("weather_archives"),
        read_source("pollution_polls"),
        target=rebuilt_table,
    )
    for target in (rebuilt_table, live_table):
        polls.ingest_new_files(workspace, data_dir, target)

    def read_labelled_table(name: str, version: int) -> DataFrame:
        label_cols = (
            lit(name).alias("table_name"),
            lit(version).cast("bigint").alias("version"),
        )
        return workspace.existing_table(name, version).read().select(*label_cols, "*")

    return reduce(
        DataFrame.union,
        (
            read_labelled_table(table.name, table.version)
            for table in (base_table, rebuilt_table, live_table)
        ),
    )


def patch_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly placeholders a backfill would write, with current pollution on each city's latest row."""
    weather_df = feeds.weather_archive_explode(spark, data_dir)
    pollution_df = feeds.pollution_decode(spark, data_dir)
    return assembly.build_backfill_observations(
        weather_df, pollution_df, ingest.BACKFILL_DAYS
    )


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30 days of archived weather as placeholder rows and return the observation table."""
    input_dfs = (
        read_input(spark, data_dir, feed)
        for feed in ("weather_archives", "pollution_polls")
    )
    return ingest.backfill_weather(
        create_populated_workspace(spark, data_dir), *input_dfs
    ).read()


def measurement_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 measurements used for the hourly history, with their AQI band and source page."""
    measurements_df = feeds.measurement_flatten(spark, data_dir)
    sites_df = read_input(spark, data_dir, "sites")
    filtered_df = assembly.filter_measurements(
        measurements_df, sites_df, history.HISTORY_MONTHS * history.DAYS_PER_MONTH
    )
    return assembly.add_aqi_bands(filtered_df).select(
        "response_id", "position", *KEY, "pm2_5", "aqi"
    )


def history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90 days of hourly history per city from station measurements and read it back from CSV."""
    input_dfs = (
        read_input(spark, data_dir, table) for table in ("measurement_pages", "sites")
    )
    return history.build_history(Workspace.scratch(spark), *input_dfs)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history files with real live readings. Live rows take precedence on matching keys."""
    workspace = Workspace.scratch(spark)
    history_df = history.read_history_files(
        workspace, read_input(spark, data_dir, "history_lines")
    )
    return history.merge_history(
        workspace, history_df, load_current_rows(spark, data_dir)
    )


def merge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the merged data per city: source breakdown, time span, AQI range and missing values."""
    return summarize_merge_quality(load_combined_rows(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all real observations to CSV and read them back."""
    real_df = real_rows(load_current_rows(spark, data_dir))
    return Workspace.scratch(spark).export_csv("observations", to_observations(real_df))


def csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files into a CSV dataset, then upsert the readings, which have a different schema."""
    workspace = Workspace.scratch(spark)
    history.upsert_csv(workspace, "readings", load_history_rows(spark, data_dir))
    return history.upsert_csv(
        workspace,
        "readings",
        load_current_rows(spark, data_dir).drop("reading_id", "ingested_at"),
    )


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings in batches into a keyed table with an integer AQI, replaying the last batch."""
    workspace = Workspace.scratch(spark)
    readings_df = read_input(spark, data_dir, "readings")
    min_id, max_id = (
        readings_df.agg(F.min("reading_id"), F.max("reading_id")).fillna(0).first()
    )
    bounds = [
        min_id + (max_id + 1 - min_id) * batch // WRITE_BATCHES
        for batch in range(WRITE_BATCHES + 1)
    ]
    batches = [
        readings_df.filter(col("reading_id").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
    for batch in [*batches, batches[-1]]:
        ingest.load_readings(
            workspace, batch, WHOLE_INDEX_OBSERVATIONS, whole_index=True
        )
    return workspace.table(WHOLE_INDEX_OBSERVATIONS).read()


def feature_table_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = SCAN_START,
    end: datetime | None = SCAN_END,
) -> DataFrame:
    """Read the stored observations within inclusive time bounds, pruning partitions outside that range."""
    table = create_populated_workspace(spark, data_dir).existing_table(
        OBSERVATIONS.name, OBSERVATIONS.version
    )
    return table.read(start, end).select(*KEY, *MEASURES)
