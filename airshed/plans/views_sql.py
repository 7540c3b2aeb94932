"""DuckDB SQL for the views and expressions that several queries share."""

from collections.abc import Iterable

from airshed.schema import MEASURES


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``{c}`` in the template and join the results."""
    return separator.join(template.format(c=column) for column in columns)


def calendar_sql(timestamp_expr: str) -> str:
    """Build SQL that derives the six calendar columns from a timestamp in UTC."""
    utc = f"timezone('UTC', {timestamp_expr})"
    return f"""
        hour({utc}) AS hour, isodow({utc}) - 1 AS day_of_week, day({utc}) AS day, month({utc}) AS month,
        (isodow({utc}) >= 6)::BIGINT AS is_weekend, (hour({utc}) IN (7, 8, 9, 17, 18, 19))::BIGINT AS is_rush_hour
    """


def hour_start_sql(timestamp_expr: str) -> str:
    """Build SQL that truncates a timestamp to the hour in UTC."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp_expr})))"


def observations(source_sql: str, pm_ratio_expr: str) -> str:
    """Build SQL for the 21 observation columns of the source query, using the given PM2.5/PM10 ratio expression."""
    return f"""
        SELECT city, timestamp, {MEASURE_LIST}, {calendar_sql("timestamp")},
               {pm_ratio_expr} AS pm_ratio, temperature * humidity AS temp_humidity_interaction
        FROM ({source_sql})
    """


def unpivot_sql(source_sql: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots the given columns into (``measure``, ``value``) rows, keeping nulls."""
    structs = format_per_column("struct_pack(measure := '{c}', value := {c})", columns)
    return f"SELECT city, timestamp, unnest([{structs}], recursive := true) FROM ({source_sql})"


MEASURE_LIST = ", ".join(MEASURES)
ZERO_GUARDED_RATIO = "CASE WHEN pm2_5 IS NULL OR pm10 IS NULL THEN NULL WHEN pm10 > 0 THEN pm2_5 / pm10 ELSE 0 END"
UNIT_GUARDED_RATIO = "pm2_5 / CASE WHEN pm10 = 0 THEN 1 ELSE pm10 END"
DURATION_DAYS = "(epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 86400000000"

CURRENT_ROWS = f"""
    SELECT city, timestamp, reading_id, ingested_at,
           {format_per_column("CASE WHEN NOT isnan({c}) THEN {c} END AS {c}", (*MEASURES, "latitude", "longitude"))}
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY reading_id DESC) = 1
"""

REAL_ROWS = f"SELECT * FROM ({CURRENT_ROWS}) WHERE aqi > 0"

OBSERVATIONS = observations(CURRENT_ROWS, ZERO_GUARDED_RATIO)

HOURLY_MEANS = f"""
    SELECT city, hour AS timestamp, count(*) AS n_readings, avg(pm2_5) AS pm2_5, avg(aqi) AS aqi
    FROM (SELECT *, {hour_start_sql("timestamp")} AS hour FROM ({REAL_ROWS}))
    GROUP BY city, hour
"""
