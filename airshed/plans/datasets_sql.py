"""DuckDB reference SQL for the queries in :mod:`airshed.plans.datasets`."""

from airshed.plans.feeds_sql import (
    COMPLETE_POLLS,
    CSV_SCAN,
    MEASUREMENT_FLATTEN,
    POLLUTION_DECODE,
    WEATHER_ARCHIVE_EXPLODE,
)
from airshed.plans.views_sql import (
    CURRENT_ROWS,
    MEASURE_LIST,
    OBSERVATIONS,
    REAL_ROWS,
    UNIT_GUARDED_RATIO,
    DURATION_DAYS,
    ZERO_GUARDED_RATIO,
    format_per_column,
    hour_start_sql,
    observations,
)
from airshed.schema import MEASURES, POLLUTION, WEATHER


def _upsert_sql(target_sql: str, updates_sql: str) -> str:
    return f"""
        SELECT * FROM ({target_sql}) ANTI JOIN ({updates_sql}) USING (city, timestamp)
        UNION ALL BY NAME SELECT * FROM ({updates_sql})
    """


_DAYS_BEFORE_FETCH = (
    "timezone('UTC', fetched_at)::DATE - timezone('UTC', timestamp)::DATE"
)

UPSERT_KEEP_LAST = f"""
    SELECT * FROM ({CURRENT_ROWS})
    JOIN (SELECT city, timestamp, count(DISTINCT reading_id) AS n_writes FROM readings GROUP BY ALL)
    USING (city, timestamp)
"""

POLL_OBSERVATIONS = observations(
    f"SELECT * FROM ({COMPLETE_POLLS}) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, timestamp)",
    ZERO_GUARDED_RATIO,
)

HOURLY_INGEST = _upsert_sql(OBSERVATIONS, POLL_OBSERVATIONS)

_BACKFILLED_HOURS = f"""
    WITH hours AS (
        SELECT * FROM ({WEATHER_ARCHIVE_EXPLODE}) WHERE {_DAYS_BEFORE_FETCH} BETWEEN 0 AND 30
        QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY response_id DESC, position DESC) = 1
    ),
    latest AS (
        SELECT * FROM ({POLLUTION_DECODE})
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT h.city, h.timestamp, {format_per_column("h.{c}", WEATHER)}, {format_per_column("if(p.city IS NULL, 0, p.{c}) AS {c}", POLLUTION)}
    FROM (SELECT *, max(timestamp) OVER (PARTITION BY city) AS newest FROM hours) h
    LEFT JOIN latest p ON p.city = h.city AND h.timestamp = h.newest
"""

PATCH_LATEST_ROW = observations(_BACKFILLED_HOURS, UNIT_GUARDED_RATIO)

WEATHER_BACKFILL = _upsert_sql(
    OBSERVATIONS,
    f"""
    SELECT n.* FROM ({PATCH_LATEST_ROW}) n
    LEFT JOIN ({REAL_ROWS}) s ON s.city = n.city AND s.timestamp = n.timestamp
    WHERE s.city IS NULL OR n.aqi > 0
    """,
)

VERSIONED_INGEST = f"""
    SELECT 'observations' AS table_name, 1::BIGINT AS version, * FROM ({OBSERVATIONS})
    UNION ALL SELECT 'observations', 2, * FROM ({_upsert_sql(PATCH_LATEST_ROW, POLL_OBSERVATIONS)})
    UNION ALL SELECT 'live', 1, * FROM ({POLL_OBSERVATIONS})
"""

MEASUREMENT_FILTER = f"""
    SELECT response_id, position, city, timestamp, value AS pm2_5,
           1e0 + (value > 12)::INT + (value > 35)::INT + (value > 55)::INT + (value > 150)::INT AS aqi
    FROM ({MEASUREMENT_FLATTEN}) SEMI JOIN sites USING (city, country)
    WHERE parameter = 'pm25' AND {_DAYS_BEFORE_FETCH} BETWEEN 0 AND 90
"""

_HISTORY_GRID = f"""
    WITH means AS (
        SELECT city, {hour_start_sql("timestamp")} AS hour, avg(pm2_5) AS pm2_5, avg(aqi) AS aqi
        FROM ({MEASUREMENT_FILTER}) GROUP BY ALL
    ),
    grid AS (SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM means GROUP BY 1)
    SELECT city, hour AS timestamp, pm2_5, 1.5 * pm2_5 AS pm10, aqi, 25e0 AS temperature, 60e0 AS humidity,
           1015e0 AS pressure, 5e0 AS wind_speed, 200e0 AS co, 20e0 AS no2, 10e0 AS so2, 50e0 AS o3
    FROM grid LEFT JOIN means USING (city, hour)
"""

HISTORY_BUILD = f"SELECT *, 'station_measurements' AS source FROM ({observations(_HISTORY_GRID, UNIT_GUARDED_RATIO)})"

_HISTORY_ROWS = f"""
    SELECT city, timestamp, {MEASURE_LIST}, source FROM ({CSV_SCAN})
    QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY file_id DESC, line_no DESC) = 1
"""

HISTORY_MERGE = _upsert_sql(
    f"SELECT city, timestamp, {MEASURE_LIST}, 'historical' AS data_source FROM ({_HISTORY_ROWS})",
    f"SELECT city, timestamp, {MEASURE_LIST}, 'realtime' AS data_source FROM ({REAL_ROWS})",
)

MERGE_QUALITY_REPORT = f"""
    SELECT city, count(*) AS n_rows,
           count(*) FILTER (data_source = 'historical') AS n_historical,
           count(*) FILTER (data_source = 'realtime') AS n_realtime,
           100 * n_historical / n_rows AS historical_pct, 100 * n_realtime / n_rows AS realtime_pct,
           min(timestamp) AS first_at, max(timestamp) AS last_at, {DURATION_DAYS} AS duration_days,
           duration_days >= 90 AS meets_3_month_requirement,
           min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
           {format_per_column("count(*) - count({c})", MEASURES, " + ")} AS missing_values
    FROM ({HISTORY_MERGE}) GROUP BY city
"""

CSV_EXPORT = f"SELECT * FROM ({OBSERVATIONS}) WHERE aqi > 0"

CSV_UPSERT = _upsert_sql(
    _HISTORY_ROWS, f"SELECT * EXCLUDE (reading_id, ingested_at) FROM ({CURRENT_ROWS})"
)

FEATURE_TABLE_WRITE = (
    f"SELECT * REPLACE (trunc(coalesce(aqi, 0))::BIGINT AS aqi) FROM ({OBSERVATIONS})"
)

FEATURE_TABLE_SCAN = f"""
    SELECT city, timestamp, {MEASURE_LIST} FROM ({CURRENT_ROWS})
    WHERE timestamp BETWEEN TIMESTAMPTZ '2025-01-15 00:00:00+00' AND TIMESTAMPTZ '2025-02-25 00:00:00+00'
"""
