"""DuckDB SQL for the queries of :mod:`airshed.plans.features`."""

from collections.abc import Sequence

from airshed.plans.views_sql import (
    CURRENT_ROWS,
    HOURLY_MEANS,
    MEASURE_LIST,
    OBSERVATIONS,
    REAL_ROWS,
    UNIT_GUARDED_RATIO,
    ZERO_GUARDED_RATIO,
    calendar_sql,
    format_per_column,
    observations,
)
from airshed.schema import (
    MEASURES,
    MODEL_FEATURES,
    OBSERVATION_COLUMNS,
    POLLUTION,
    WEATHER,
)

_CITY_WINDOW = "PARTITION BY city ORDER BY timestamp"
_FORWARD_FILL = (
    f"last_value({{c}} IGNORE NULLS) OVER ({_CITY_WINDOW} ROWS UNBOUNDED PRECEDING)"
)
_BACKWARD_FILL = f"last_value({{c}} IGNORE NULLS) OVER ({_CITY_WINDOW} DESC ROWS UNBOUNDED PRECEDING)"
_MODEL_COLUMNS = ("aqi", *MODEL_FEATURES)


def _select_list_sql(expressions: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def _lag_exprs(columns: Sequence[str], lags: Sequence[int]) -> dict[str, str]:
    return {
        f"{c}_lag_{lag}": f"lag({c}, {lag}) OVER ({_CITY_WINDOW})"
        for c in columns
        for lag in lags
    }


def _change_features_sql(source_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (carried), aqi - lag(aqi) OVER ({_CITY_WINDOW}) AS aqi_change_rate,
               (carried / nullif(lag(carried) OVER ({_CITY_WINDOW}), 0) - 1) * 100 AS aqi_change_rate_pct
        FROM (SELECT *, {_FORWARD_FILL.format(c="aqi")} AS carried FROM ({source_sql}))
    """


_FULL_WINDOW_MEANS = {
    f"{c}_rolling_mean_{size}": f"({format_per_column(f'lag({c}, {{c}}) OVER ({_CITY_WINDOW})', range(size)[::-1], ' + ')}) / {size}"
    for c in ("pm2_5", "pm10", "aqi")
    for size in (3, 6)
}


def serving_features_sql(real_rows_sql: str) -> str:
    """Build SQL that computes the serving features from the given query."""
    return f"""
        SELECT city, timestamp, {format_per_column(f"coalesce({_FORWARD_FILL}, 0)::DOUBLE AS {{c}}", _MODEL_COLUMNS)}
        FROM (
            SELECT *, {_select_list_sql(_lag_exprs(("pm2_5", "pm10", "aqi"), (1, 3, 6)) | _FULL_WINDOW_MEANS)},
                   aqi - aqi_lag_1 AS aqi_change_rate, 100 * (aqi - aqi_lag_1) / aqi_lag_1 AS aqi_change_rate_pct
            FROM ({observations(real_rows_sql, ZERO_GUARDED_RATIO)})
        )
    """


_ALL_LAGS = _lag_exprs((*POLLUTION, *WEATHER), (1, 3, 6, 12, 24))
_ALL_ROLLING = {
    f"{c}_rolling_{stat}_{size}": f"{agg_func}({c}) OVER ({_CITY_WINDOW} ROWS {size - 1} PRECEDING)"
    for c in (*POLLUTION, *WEATHER)
    for size in (3, 6, 12, 24)
    for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
}

OBSERVATION_FEATURES = OBSERVATIONS

LOCAL_CALENDAR_FEATURES = f"""
    SELECT city, timestamp, shift AS utc_offset_seconds, {calendar_sql("timestamp + to_seconds(shift)")}
    FROM (
        SELECT DISTINCT city, timestamp, coalesce(utc_offset_seconds, 0) AS shift
        FROM readings LEFT JOIN sites USING (city)
    )
"""

DERIVED_FEATURE_VARIANTS = f"""
    SELECT city, timestamp, {ZERO_GUARDED_RATIO} AS pm_ratio_zero, {UNIT_GUARDED_RATIO} AS pm_ratio_unit,
           pm2_5 / nullif(pm10 + 0.001, 0) AS pm_ratio_epsilon,
           temperature * humidity AS interaction, temperature * humidity / 100 AS interaction_serving
    FROM ({CURRENT_ROWS})
"""

REAL_ROWS_WITH_FLOOR = f"""
    SELECT city, timestamp, {MEASURE_LIST}, count(*) FILTER (aqi > 0) OVER (PARTITION BY city) AS n_real
    FROM ({CURRENT_ROWS}) QUALIFY aqi > 0 OR n_real < 50
"""

HOURLY_RESAMPLE = f"""
    WITH means AS ({HOURLY_MEANS}),
    grid AS (
        SELECT city, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
        FROM means GROUP BY city
    )
    SELECT city, timestamp, coalesce(n_readings, 0) AS n_readings, pm2_5, aqi
    FROM grid LEFT JOIN means USING (city, timestamp)
"""

CLOCK_WINDOW_FEATURES = f"""
    WITH means AS ({HOURLY_MEANS}),
    past AS (
        SELECT a.city, a.timestamp, a.aqi, b.aqi AS earlier, (epoch(a.timestamp) - epoch(b.timestamp)) / 3600 AS age
        FROM means a JOIN means b
        ON a.city = b.city AND epoch(b.timestamp) BETWEEN epoch(a.timestamp) - 167 * 3600 AND epoch(a.timestamp)
    )
    SELECT city, timestamp, aqi, max(earlier) FILTER (age = 1) AS aqi_1h_ago,
           max(earlier) FILTER (age = 24) AS aqi_24h_ago, avg(earlier) FILTER (age < 24) AS mean_24h,
           max(earlier) FILTER (age < 24) AS max_24h, count(*) FILTER (age < 24) AS hours_24h, avg(earlier) AS mean_168h
    FROM past GROUP BY city, timestamp, aqi
"""

LAG_FEATURES = (
    f"SELECT city, timestamp, {_select_list_sql(_ALL_LAGS)} FROM ({REAL_ROWS})"
)

ROLLING_FEATURES = (
    f"SELECT city, timestamp, {_select_list_sql(_ALL_ROLLING)} FROM ({REAL_ROWS})"
)

ROLLING_MEAN_FULL = (
    f"SELECT city, timestamp, {_select_list_sql(_FULL_WINDOW_MEANS)} FROM ({REAL_ROWS})"
)

CHANGE_FEATURES = f"""
    SELECT city, timestamp, aqi, aqi_change_rate, aqi_change_rate_pct,
           CASE WHEN aqi_change_rate IS NULL THEN NULL WHEN previous = 0 THEN 0
                ELSE 100 * aqi_change_rate / previous END AS aqi_change_pct_guarded
    FROM (SELECT *, lag(aqi) OVER ({_CITY_WINDOW}) AS previous FROM ({_change_features_sql(CURRENT_ROWS)}))
"""

_BOTH_FILLS = f"coalesce({_FORWARD_FILL}, {_BACKWARD_FILL}, 0) AS {{c}}_training, coalesce({_FORWARD_FILL}, 0) AS {{c}}_serving"

FILL_CHAIN = f"SELECT city, timestamp, {format_per_column(_BOTH_FILLS, MEASURES)} FROM ({CURRENT_ROWS})"

_WIDE_COLUMNS = (
    *OBSERVATION_COLUMNS[2:],
    *_ALL_LAGS,
    *_ALL_ROLLING,
    "aqi_change_rate",
    "aqi_change_rate_pct",
)

TRAINING_FEATURES = f"""
    SELECT city, timestamp, {format_per_column(f"coalesce({_FORWARD_FILL}, {_BACKWARD_FILL}) AS {{c}}", _WIDE_COLUMNS)}
    FROM (
        SELECT *, {_select_list_sql(_ALL_LAGS | _ALL_ROLLING)}
        FROM ({_change_features_sql(observations(REAL_ROWS_WITH_FLOOR, ZERO_GUARDED_RATIO))})
    )
"""

DESIGN_MATRIX = f"""
    SELECT city, timestamp,
           CASE WHEN row_number() OVER ({_CITY_WINDOW} DESC) <= ceil(count(*) OVER (PARTITION BY city) / 5)
                THEN 'test' ELSE 'train' END AS split,
           {format_per_column("coalesce({c}, 0)::DOUBLE AS {c}", _MODEL_COLUMNS)}
    FROM (SELECT * FROM ({TRAINING_FEATURES}) WHERE aqi IS NOT NULL)
"""

_SCALER = (
    "avg({c}) AS {c}_mean, if(min({c}) = max({c}), 1, stddev_pop({c})) AS {c}_divisor"
)

STANDARD_SCALE = f"""
    WITH design AS ({DESIGN_MATRIX}),
    scaler AS (SELECT {format_per_column(_SCALER, MODEL_FEATURES)} FROM design WHERE split = 'train')
    SELECT city, timestamp, split, aqi,
           {format_per_column("({c} - (SELECT {c}_mean FROM scaler)) / (SELECT {c}_divisor FROM scaler) AS {c}", MODEL_FEATURES)}
    FROM design WHERE EXISTS (FROM design WHERE split = 'train')
"""

SERVING_FEATURES = serving_features_sql(REAL_ROWS)

INCREMENTAL_FEATURE_REFRESH = SERVING_FEATURES
