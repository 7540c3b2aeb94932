"""Build observations from decoded feeds and merge historical data with live data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from airshed.errors import AirshedError
from airshed.functions import clock
from airshed.functions.scales import pm25_band
from airshed.operators.hourly import hourly_means, with_empty_hours
from airshed.operators.joins import salted_join
from airshed.operators.keyed import keep_last, upsert
from airshed.operators.observations import (
    real_rows,
    to_observations,
    add_constant_columns,
)
from airshed.schema import COORDINATES, KEY, MEASURES, POLLUTION, WEATHER

POLL_KEY = ("city", "fetched_at")

# Stations only report PM2.5. For historical rows, PM10 is estimated as a multiple of PM2.5 and the other
# measures are imputed with these typical values.
DEFAULT_COVARIATES = {
    "temperature": 25.0,
    "humidity": 60.0,
    "pressure": 1015.0,
    "wind_speed": 5.0,
    "co": 200.0,
    "no2": 20.0,
    "so2": 10.0,
    "o3": 50.0,
}
PM10_PER_PM25 = 1.5
HISTORY_SOURCE = "station_measurements"


def join_polls(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Inner join the latest decoded response from each feed to produce one raw reading per poll.

    The feeds' timestamps may differ; the reading uses the pollution feed's timestamp.
    """
    latest_weather = keep_last(weather, POLL_KEY, ["response_id"]).select(
        *POLL_KEY, *WEATHER
    )
    latest_pollution = keep_last(pollution, POLL_KEY, ["response_id"]).select(
        *POLL_KEY, "timestamp", *POLLUTION
    )
    return latest_weather.join(latest_pollution, list(POLL_KEY)).select(
        *POLL_KEY, "timestamp", *MEASURES
    )


def add_coordinates(polls: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each city's coordinates, which are null for a city without a site."""
    return salted_join(
        polls, sites.select("city", *COORDINATES), ["city"], ["fetched_at"], "left"
    )


def build_poll_observations(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Build one observation per (city, timestamp) from its latest complete poll, retaining ``fetched_at``."""
    return to_observations(
        keep_last(join_polls(weather, pollution), KEY, ["fetched_at"]),
        keep=["fetched_at"],
    )


def find_incomplete_polls(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Return polls that produced no reading, with the ``missing`` feed: weather, pollution or both.

    The inputs are parsed responses, where a null ``reason`` marks a valid response.
    """
    responses = weather.selectExpr(
        *POLL_KEY, "reason IS NULL AS weather", "false AS pollution"
    ).unionByName(
        pollution.selectExpr(
            *POLL_KEY, "false AS weather", "reason IS NULL AS pollution"
        )
    )
    has_weather = bool_or("weather")
    has_pollution = bool_or("pollution")
    missing_feed = when(~has_weather & ~has_pollution, "both").when(
        ~has_weather, "weather"
    )
    polls = responses.groupBy(*POLL_KEY).agg(
        missing_feed.when(~has_pollution, "pollution").alias("missing"),
    )
    return polls.filter(col("missing").isNotNull())


def build_backfill_observations(
    archive_df: DataFrame, pollution: DataFrame, days: int
) -> DataFrame:
    """Build placeholder observations from the last ``days`` days of archived weather.

    Overlapping downloads are deduplicated, keeping the latest. Each city's latest hour is updated with its
    latest pollution reading, if any, so that the series ends on a real observation.
    """
    recent_df = archive_df.filter(
        clock.within_days_before("timestamp", "fetched_at", days)
    )
    hourly_df = keep_last(recent_df, KEY, ["response_id", "position"]).select(
        *KEY, *WEATHER
    )
    placeholders = add_constant_columns(hourly_df, dict.fromkeys(POLLUTION, 0.0))
    return to_observations(
        patch_latest_rows(placeholders, pollution), ratio_guard="unit"
    )


def patch_latest_rows(df: DataFrame, pollution: DataFrame) -> DataFrame:
    """Update each city's latest row with its latest pollution reading, including null values."""
    latest_pollution = keep_last(pollution, ["city"], ["fetched_at", "response_id"])
    latest_keys = df.groupBy("city").agg(F.max("timestamp").alias("timestamp"))
    patches = latest_keys.join(
        latest_pollution.select("city", struct(*POLLUTION).alias("patch")), "city"
    )
    patched_columns = {
        column: expr(f"if(patch IS NULL, {column}, patch.{column})")
        for column in POLLUTION
    }
    return (
        df.join(patches, list(KEY), "left").withColumns(patched_columns).drop("patch")
    )


def filter_measurements(
    measurements: DataFrame, sites: DataFrame, days: int, parameter: str = "pm25"
) -> DataFrame:
    """Filter to measurements of ``parameter`` in configured cities, taken up to ``days`` days before download.

    The join key includes the country to exclude cities with the same name in other countries.
    """
    condition = (col("parameter") == parameter) & clock.within_days_before(
        "timestamp", "fetched_at", days
    )
    join_keys = ["city", "country"]
    return salted_join(
        measurements.filter(condition),
        sites.select(*join_keys),
        join_keys,
        ["position"],
        "left_semi",
    )


def add_aqi_bands(pm25_df: DataFrame) -> DataFrame:
    """Rename ``value`` to ``pm2_5`` and add its band (1 to 5) as ``aqi``."""
    return pm25_df.withColumnRenamed("value", "pm2_5").withColumn(
        "aqi", pm25_band(col("pm2_5"))
    )


def build_hourly_history(pm25_df: DataFrame) -> DataFrame:
    """Resample PM2.5 measurements to hourly observations. The AQI is the mean of the measurements' bands."""
    hourly_df = with_empty_hours(hourly_means(add_aqi_bands(pm25_df))).withColumn(
        "pm10", PM10_PER_PM25 * col("pm2_5")
    )
    observations = to_observations(
        add_constant_columns(hourly_df, DEFAULT_COVARIATES), ratio_guard="unit"
    )
    return add_constant_columns(observations, {"source": HISTORY_SOURCE})


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate by (city, timestamp), keeping the last line of the latest CSV file containing the key."""
    return keep_last(history, KEY, ["file_id", "line_no"]).drop("file_id", "line_no")


def merge_history(history: DataFrame, live: DataFrame | None) -> DataFrame:
    """Upsert real live rows into the history on their common columns, labelling each row's ``data_source``.

    Keys must be unique in each input. A live row fully replaces the history row with the same key, but live
    placeholders are ignored. If ``live`` is None, only the history is returned.
    """
    common_columns = [
        column for column in history.columns if live is None or column in live.columns
    ]
    if not set(KEY) <= set(common_columns):
        raise AirshedError(
            "history and live rows must both have the columns city and timestamp"
        )
    historical_df = add_constant_columns(
        history.select(*common_columns), {"data_source": "historical"}
    )
    if live is None:
        return historical_df
    realtime_df = add_constant_columns(
        real_rows(live).select(*common_columns), {"data_source": "realtime"}
    )
    return upsert(historical_df, realtime_df, KEY)
