"""Transformations that build current observations from the readings log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, max_by

from airshed.functions import clock, derived
from airshed.functions.parsing import nan_to_null
from airshed.functions.scales import has_pollution_data
from airshed.operators.joins import salted_join
from airshed.operators.keyed import keep_last
from airshed.operators.series import Series
from airshed.schema import CALENDAR, COORDINATES, KEY, MEASURES, OBSERVATION_COLUMNS

# A city with fewer real rows than this keeps its placeholders for training.
MIN_REAL_ROWS = 50


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in any measure and coordinate columns that are present."""
    input_columns = set(rows.columns)
    return rows.withColumns(
        {c: nan_to_null(c) for c in (*MEASURES, *COORDINATES) if c in input_columns}
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest record for each (city, timestamp) and replace NaN with null."""
    return nan_as_null(keep_last(readings, KEY, ["reading_id"]))


def build_current_series(readings: DataFrame) -> Series:
    """Return :func:`deduplicate_readings` as per-city series, using one shuffle to group and deduplicate."""
    return Series.of(readings).deduplicate("reading_id").transform(nan_as_null)


def real_rows(rows: DataFrame) -> DataFrame:
    """Filter to rows that have pollution data."""
    return rows.filter(has_pollution_data())


def build_real_series(readings: DataFrame) -> Series:
    """Build per-city series of the deduplicated readings that have pollution data."""
    return build_current_series(readings).transform(real_rows)


def drop_placeholders_if_enough_rows(
    series: Series, min_real_rows: int = MIN_REAL_ROWS
) -> Series:
    """Drop placeholders for cities with at least ``min_real_rows`` real rows. Adds the count ``n_real``."""
    with_counts = series.with_totals(
        {"n_real": "count(if(nanvl(aqi, 0) > 0, 1, NULL))"}
    )
    return with_counts.transform(
        lambda rows: rows.filter(has_pollution_data() | (col("n_real") < min_real_rows))
    )


def compact_log(readings: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_readings` and add ``n_writes``, the distinct write count per key.

    Rows with the same ID are exact duplicates, so the latest record can be selected column by column, nulls
    included, in the same hash aggregate as the count. The first shuffle is by key and ID, which spreads hot keys.
    """
    latest_values = [
        max_by(column, "reading_id").alias(column)
        for column in readings.columns
        if column not in KEY
    ]
    return nan_as_null(
        readings.groupBy(*KEY).agg(
            *latest_values, count_distinct("reading_id").alias("n_writes")
        )
    )


def add_row_features(
    rows: DataFrame, ratio_guard: derived.RatioGuard = "zero"
) -> DataFrame:
    """Add the UTC calendar columns, the PM2.5/PM10 ratio and the temperature-humidity interaction."""
    return rows.withColumns(
        {
            **clock.calendar_columns("timestamp"),
            "pm_ratio": derived.pm_ratio(col("pm2_5"), col("pm10"), ratio_guard),
            "temp_humidity_interaction": derived.temp_humidity(
                col("temperature"), col("humidity")
            ),
        }
    )


def to_observations(
    rows: DataFrame, ratio_guard: derived.RatioGuard = "zero", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the 21 observation columns followed by ``keep``. Missing measure columns are added as nulls."""
    missing_columns = {
        measure: lit(None).cast("double")
        for measure in set(MEASURES) - set(rows.columns)
    }
    complete_df = rows.withColumns(missing_columns) if missing_columns else rows
    return add_row_features(complete_df, ratio_guard).selectExpr(
        *OBSERVATION_COLUMNS, *keep
    )


def add_constant_columns(
    rows: DataFrame, values: Mapping[str, float | str]
) -> DataFrame:
    """Add or replace columns with literal values."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def cast_for_store(observations: DataFrame) -> DataFrame:
    """Cast the AQI and calendar columns to bigint, replacing null and NaN with 0 and truncating toward zero."""
    integer_columns = [
        column for column in ("aqi", *CALENDAR) if column in observations.columns
    ]
    return observations.withColumns(
        {c: coalesce(nan_to_null(c), lit(0)).cast("bigint") for c in integer_columns}
    )


def add_local_calendar(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the calendar columns in each city's local time, defaulting to UTC if its offset is unknown."""
    joined_df = salted_join(
        rows,
        sites.select("city", "utc_offset_seconds"),
        ["city"],
        ["timestamp"],
        "left",
    )
    local_time = clock.add_seconds("timestamp", col("utc_offset_seconds"))
    return joined_df.fillna({"utc_offset_seconds": 0}).withColumns(
        clock.calendar_columns(local_time)
    )


def compare_derived_variants(rows: DataFrame) -> DataFrame:
    """Return every variant of the PM ratio and the temperature-humidity interaction for comparison."""
    pm_cols = (col("pm2_5"), col("pm10"))
    weather_cols = (col("temperature"), col("humidity"))
    return rows.select(
        *KEY,
        derived.pm_ratio(*pm_cols, "zero").alias("pm_ratio_zero"),
        derived.pm_ratio(*pm_cols, "unit").alias("pm_ratio_unit"),
        derived.pm_ratio(*pm_cols, "epsilon").alias("pm_ratio_epsilon"),
        derived.temp_humidity(*weather_cols).alias("interaction"),
        derived.temp_humidity(*weather_cols, divisor=100).alias("interaction_serving"),
    )
