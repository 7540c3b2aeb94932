"""DuckDB SQL for the queries of :mod:`airshed.plans.statistics`."""

from collections.abc import Sequence

from airshed.plans.views_sql import (
    CURRENT_ROWS,
    REAL_ROWS,
    DURATION_DAYS,
    hour_start_sql,
    unpivot_sql,
)
from airshed.schema import MEASURES, POLLUTANTS, POLLUTION


def histogram_sql(source_sql: str, group_by: str) -> str:
    """Build SQL for a 30-bin histogram of the source query's ``value`` column per group."""
    return f"""
        WITH known AS (SELECT * FROM ({source_sql}) WHERE value IS NOT NULL),
        ranges AS (
            SELECT {group_by}, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
            FROM known GROUP BY {group_by}
        ),
        binned AS (
            SELECT {group_by}, value, least(floor(30 * (value - lo) / (hi - lo)) + 1, 30) AS bin
            FROM known JOIN ranges USING ({group_by})
        )
        SELECT {group_by}, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_start,
               lo + bin * (hi - lo) / 30 AS bin_end, count(value) AS n
        FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges) LEFT JOIN binned USING ({group_by}, bin)
        GROUP BY {group_by}, bin, lo, hi
    """


def _value_pairs_sql(left_columns: Sequence[str], right_columns: Sequence[str]) -> str:
    return f"""
        SELECT city, a.measure AS measure_a, b.measure AS measure_b,
               if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM ({unpivot_sql(REAL_ROWS, left_columns)}) a JOIN ({unpivot_sql(REAL_ROWS, right_columns)}) b USING (city, timestamp)
    """


def _iqr_fences_sql(columns: Sequence[str]) -> str:
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (
            SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS median,
                   quantile_cont(value, 0.75) OVER w AS q3
            FROM ({unpivot_sql(REAL_ROWS, columns)}) WINDOW w AS (PARTITION BY city, measure)
        )
    """


def _mean_aqi_sql(group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) AS n_rows, avg(aqi) AS avg_aqi
        FROM (SELECT *, timezone('UTC', timestamp) AS utc FROM ({REAL_ROWS})) GROUP BY ALL
    """


_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

DATASET_SUMMARY = f"""
    SELECT city, count(*) AS n_rows, min(timestamp) AS first_at, max(timestamp) AS last_at,
           {DURATION_DAYS} AS duration_days,
           CASE WHEN duration_days >= 90 THEN 'meets_target' WHEN duration_days >= 30 THEN 'short'
                ELSE 'insufficient' END AS coverage,
           count(real_aqi) AS n_real, n_rows - n_real AS n_placeholder, 100 * n_real / n_rows AS real_pct,
           min(real_aqi) AS min_aqi, max(real_aqi) AS max_aqi, avg(real_aqi) AS mean_aqi
    FROM (SELECT *, if(aqi > 0, aqi, NULL) AS real_aqi FROM ({CURRENT_ROWS})) GROUP BY city
"""

COLLECTION_OUTAGES = f"""
    WITH hours AS (
        SELECT city, {hour_start_sql("timestamp")} AS hour, count(*) FILTER (aqi > 0) AS n_real
        FROM ({CURRENT_ROWS}) GROUP BY ALL
    ),
    span AS (SELECT min(hour) AS earliest, max(hour) AS newest FROM hours),
    due AS (
        SELECT city, newest, unnest(generate_series(coalesce(own_first, earliest), newest, INTERVAL 1 HOUR)) AS hour
        FROM (SELECT city, min(hour) AS own_first FROM hours FULL JOIN sites USING (city) GROUP BY city), span
    )
    SELECT city, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
           count(*) - count(n_real) AS n_empty_hours, bool_or(hour = newest) AS ongoing
    FROM (
        SELECT *, sum(coalesce(n_real, 0)) OVER (PARTITION BY city ORDER BY hour) AS real_so_far
        FROM due LEFT JOIN hours USING (city, hour)
    )
    WHERE coalesce(n_real, 0) = 0 GROUP BY city, real_so_far
"""

NULL_COUNTS = f"""
    SELECT *, (sum(n_null) OVER (PARTITION BY city))::BIGINT AS city_nulls,
           (row_number() OVER (PARTITION BY city ORDER BY n_null DESC, measure))::INT AS rank
    FROM (
        SELECT city, measure, count(*) - count(value) AS n_null, count(value) AS n_present
        FROM ({unpivot_sql(CURRENT_ROWS, MEASURES)}) GROUP BY ALL
    )
    WHERE n_null > 0
"""

PROFILE_BY_HOUR = _mean_aqi_sql("city, hour(utc) AS hour")

PROFILE_BY_WEEKDAY = _mean_aqi_sql(
    "city, isodow(utc) - 1 AS day_of_week, dayname(utc) AS day_name"
)

PROFILE_BY_MONTH = _mean_aqi_sql(
    "city, month(utc) AS month, strftime(utc, '%b') AS month_name"
)

CORR_MATRIX = f"""
    SELECT city, measure_a, measure_b, count(x) AS n_pairs, {_CORRELATION} AS correlation
    FROM ({_value_pairs_sql(MEASURES, MEASURES)}) GROUP BY ALL
"""

TARGET_CORR = f"""
    SELECT *, (row_number() OVER (PARTITION BY city ORDER BY round(correlation, 9) NULLS LAST, pollutant))::INT AS rank
    FROM (
        SELECT city, measure_a AS pollutant, {_CORRELATION} AS correlation
        FROM ({_value_pairs_sql(POLLUTANTS, ["aqi"])}) GROUP BY ALL
    )
"""

TIME_ORDER = f"""
    SELECT city, timestamp, row_number() OVER (ORDER BY timestamp, city) - 1 AS position,
           row_number() OVER (PARTITION BY city ORDER BY timestamp) - 1 AS city_position,
           if(aqi > 0, aqi, NULL) AS aqi, temperature, humidity, pressure, wind_speed
    FROM ({CURRENT_ROWS})
"""

DESCRIBE_MEASURES = f"""
    WITH everything AS ({unpivot_sql(CURRENT_ROWS, MEASURES)})
    SELECT city, scope, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max
    FROM (
        SELECT city, 'all' AS scope, measure, value FROM everything
        UNION ALL SELECT city, 'real', measure, if(value > 0, value, NULL) FROM everything WHERE measure = 'aqi'
    )
    GROUP BY ALL
"""

MEASURE_HISTOGRAMS = histogram_sql(unpivot_sql(REAL_ROWS, POLLUTION), "city, measure")

BOX_STATS = f"""
    SELECT city, count(*) AS n, q1, median, q3,
           least(q1, min(value) FILTER (value >= low)) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
           count(*) FILTER (value < low) AS n_low, count(*) FILTER (value > high) AS n_high
    FROM ({_iqr_fences_sql(["aqi"])}) GROUP BY city, q1, median, q3
"""

OUTLIER_READINGS = f"""
    SELECT city, timestamp, measure, value, if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
    FROM ({_iqr_fences_sql(POLLUTION)}) WHERE value < low - 1e-9 OR value > high + 1e-9
"""

EXPLORATION_REPORT = f"""
    SELECT 'rows' AS section, unnest(['total', 'real', 'real_pct']) AS item,
           unnest([count(*), count(*) FILTER (aqi > 0), 100 * count(*) FILTER (aqi > 0) / nullif(count(*), 0)]) AS value
    FROM ({CURRENT_ROWS})
    UNION ALL
    SELECT 'nulls', measure, count(*) FROM ({unpivot_sql(CURRENT_ROWS, MEASURES)}) WHERE value IS NULL GROUP BY measure
    UNION ALL
    SELECT 'aqi', unnest(['mean', 'median', 'min', 'max', 'std']),
           unnest([avg(aqi), median(aqi), min(aqi), max(aqi), stddev_samp(aqi)])
    FROM ({REAL_ROWS})
    UNION ALL
    SELECT 'corr', measure_a, {_CORRELATION}
    FROM (SELECT unnest({list(MEASURES)}) AS measure_a) LEFT JOIN ({_value_pairs_sql(MEASURES, ["aqi"])}) USING (measure_a)
    GROUP BY measure_a
    UNION ALL SELECT 'hour', item, avg_aqi FROM ({_mean_aqi_sql("hour(utc)::VARCHAR AS item")})
    UNION ALL SELECT 'weekday', item, avg_aqi FROM ({_mean_aqi_sql("dayname(utc) AS item")})
"""
