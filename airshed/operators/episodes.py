"""Gaps-and-islands detection of health alert episodes and collection outages in each city's series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from airshed.functions import clock, scales
from airshed.operators.series import WindowClauses, Series, last_non_null
from airshed.operators.status import add_health_status
from airshed.session import materialize

# Maximum gap between consecutive alerting readings in the same episode.
MAX_GAP_HOURS = 3


def find_alert_episodes(
    series: Series, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Sessionise consecutive alerting readings at most ``max_gap_hours`` apart into one row per episode.

    A non-alerting reading ends an episode; readings whose AQI is null or below the scale are ignored. Ties for
    the peak go to the earliest reading. ``is_latest`` flags an episode that includes the city's latest reading.
    """
    max_gap_micros = max_gap_hours * clock.SECONDS_PER_HOUR * clock.MICROS_PER_SECOND

    def mark_episode_start(over: WindowClauses) -> dict[str, str]:
        gap_sql = f"unix_micros(timestamp) - unix_micros(lag(timestamp) {over.ordered})"
        return {
            "started_at": f"if(lag(alert) {over.ordered} IS NULL OR {gap_sql} > {max_gap_micros}, timestamp, NULL)"
        }

    with_status = series.transform(
        lambda df: add_health_status(df.filter(col("aqi") >= min(scales.INDEX_RANGE)))
    )
    with_starts = with_status.with_totals({"newest": "max(timestamp)"}).look_back(
        ["alert"], 1, mark_episode_start
    )
    alerts = (
        with_starts.scan({"started_at": last_non_null("started_at")})
        .rows()
        .filter("alert IS NOT NULL")
    )
    peak_sort_key = struct(-col("epa_aqi"), "timestamp")
    return alerts.groupBy("city", "started_at").agg(
        F.max("timestamp").alias("ended_at"),
        count("*").alias("n_readings"),
        avg("epa_aqi").alias("mean_epa_aqi"),
        F.max("epa_aqi").alias("peak_epa_aqi"),
        min_by("timestamp", peak_sort_key).alias("peak_at"),
        min_by("alert", peak_sort_key).alias("alert"),
        bool_or(col("timestamp") == col("newest")).alias("is_latest"),
    )


def collection_outages(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per city and run of consecutive UTC hours in which an expected real reading is missing.

    Readings are expected from a city's first reading (or the earliest overall, for a site with none) through
    the latest hour overall. ``n_empty_hours`` counts hours without even a placeholder, and ``ongoing`` flags
    outages that reach the latest hour. Readings are aggregated by hour before sorting, so high-frequency cities
    do not cause data skew.
    """
    by_hour = observations.groupBy("city", clock.epoch_hour("timestamp").alias("hour"))
    hourly_df = materialize(
        by_hour.agg((count_if(scales.has_pollution_data()) > 0).alias("covered"))
    )
    min_hour, max_hour = (
        lit(hour).cast("bigint")
        for hour in hourly_df.agg(F.min("hour"), F.max("hour")).first()
    )

    # Each covered hour ends the preceding outage. Add a covered sentinel after the last hour to end ongoing ones.
    cities = hourly_df.select("city").union(sites.select("city")).distinct()
    with_sentinels = hourly_df.union(cities.select("city", max_hour + 1, lit(True)))
    hour = col("hour")
    city_window = Window.partitionBy("city").orderBy("hour")
    numbered_df = with_sentinels.withColumns(
        {
            "place": row_number().over(city_window),
            "own_first": F.min(hour).over(city_window),
        }
    )
    expected_start = when(col("own_first") > max_hour, min_hour).otherwise(
        col("own_first")
    )
    gaps = numbered_df.filter("covered").select(
        "city",
        hour,
        (hour - coalesce(lag(hour).over(city_window) + 1, expected_start)).alias(
            "n_hours"
        ),
        (col("place") - lag("place", default=0).over(city_window) - 1).alias(
            "n_reported"
        ),
    )
    return gaps.filter("n_hours > 0").select(
        "city",
        clock.from_epoch_hour(hour - col("n_hours")).alias("first_hour"),
        clock.from_epoch_hour(hour - 1).alias("last_hour"),
        "n_hours",
        (col("n_hours") - col("n_reported")).alias("n_empty_hours"),
        (hour > max_hour).alias("ongoing"),
    )
