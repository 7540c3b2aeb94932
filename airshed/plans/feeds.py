"""Queries that decode the raw feeds and history files."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.history import report_refused_lines
from airshed.jobs.ingest import quarantine
from airshed.operators import assembly
from airshed.schema import COORDINATES, MEASURES
from airshed.sources import csv_lines, feeds
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace


def weather_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid weather response into a typed reading with a UTC timestamp."""
    return feeds.decode_weather(_read_parsed_feed(spark, data_dir, "weather_polls"))


def pollution_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid pollution response into a typed reading. Missing measures become 0; explicit nulls are kept."""
    return feeds.decode_pollution(_read_parsed_feed(spark, data_dir, "pollution_polls"))


def weather_pollution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the weather and pollution feeds into one raw reading per poll and add city coordinates."""
    polls_df = assembly.join_polls(
        weather_decode(spark, data_dir), pollution_decode(spark, data_dir)
    )
    enriched_df = assembly.add_coordinates(
        polls_df, read_input(spark, data_dir, "sites")
    )
    return enriched_df.select(*assembly.POLL_KEY, *COORDINATES, "timestamp", *MEASURES)


def incomplete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls that produce no reading and identify which feed lacks a valid response."""
    weather, pollution = (
        _read_parsed_feed(spark, data_dir, feed)
        for feed in ("weather_polls", "pollution_polls")
    )
    return assembly.find_incomplete_polls(weather, pollution)


def weather_archive_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid weather archive into one row per hour."""
    return feeds.decode_archives(_read_parsed_feed(spark, data_dir, "weather_archives"))


def measurement_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the measurement pages into one row per well-formed station measurement."""
    return feeds.decode_pages(_read_parsed_feed(spark, data_dir, "measurement_pages"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from all four feeds and read them back with their rejection reasons."""
    parsed_feeds = {
        feed: _read_parsed_feed(spark, data_dir, feed) for feed in feeds.PARSERS
    }
    return quarantine(Workspace.scratch(spark), parsed_feeds).read().drop("payload")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all history files into one typed table in UTC and report rejected line counts."""
    lines_df = read_input(spark, data_dir, "history_lines")
    report_refused_lines(Workspace.scratch(spark), lines_df)
    return csv_lines.scan_history(lines_df)


def csv_refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid history file lines with their rejection reasons."""
    return csv_lines.refused_lines(read_input(spark, data_dir, "history_lines"))


def _read_parsed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feeds.PARSERS[feed](read_input(spark, data_dir, feed))
