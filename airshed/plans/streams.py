"""Queries that replay an input table as a stream and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.tables import OBSERVATIONS
from airshed.models.bundle import SavedModels
from airshed.streaming import polls, readings
from airshed.streaming.runner import replay
from airshed.workspace import Workspace


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both poll feeds into an empty observations table and return its contents."""
    workspace = Workspace.scratch(spark)
    feed_streams = (
        replay(spark, data_dir, feed) for feed in ("weather_polls", "pollution_polls")
    )
    polls.ingest_polls(workspace, *feed_streams).awaitTermination()
    return workspace.table(OBSERVATIONS).read()


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return hourly means per city, updated for late-arriving and corrected readings."""
    workspace = Workspace.scratch(spark)
    readings.maintain_hourly_means(
        workspace, replay(spark, data_dir, "readings")
    ).awaitTermination()
    return workspace.table(readings.HOURLY_MEANS).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each city's final health category and alert level."""
    workspace = Workspace.scratch(spark)
    readings.maintain_alerts(
        workspace, replay(spark, data_dir, "readings")
    ).awaitTermination()
    return workspace.table(readings.CITY_ALERTS).read()


def stream_trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each city's final trailing averages, peak and trend."""
    workspace = Workspace.scratch(spark)
    readings.maintain_trends(
        workspace, replay(spark, data_dir, "readings")
    ).awaitTermination()
    return workspace.table(readings.CITY_TRENDS).read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's stored forecast, overwritten whenever the stream delivers readings for that city."""
    workspace = Workspace.scratch(spark)
    model = SavedModels.read(spark, data_dir).load()
    readings.maintain_forecasts(
        workspace, replay(spark, data_dir, "readings"), model
    ).awaitTermination()
    return workspace.table(readings.CITY_FORECASTS).read()
