"""DuckDB SQL for the queries of :mod:`airshed.plans.outlook` that do not require a tree-based model."""

from airshed.functions.scales import CATEGORIES
from airshed.plans.datasets_sql import HISTORY_MERGE
from airshed.plans.feeds_sql import CSV_SCAN
from airshed.plans.views_sql import MEASURE_LIST, REAL_ROWS, DURATION_DAYS


def _convert_aqi_sql(aqi: str) -> str:
    return f"""
        CASE WHEN {aqi} < 1 THEN 125 - 100 * {aqi} WHEN {aqi} < 4 THEN 25 + 50 * ({aqi} - 1)
             WHEN {aqi} < 5 THEN 175 + 75 * ({aqi} - 4) WHEN {aqi} < 6 THEN 250 + 50 * ({aqi} - 5)
             ELSE 125 + 50 * ({aqi} - floor({aqi})) END
    """


def _epa(aqi: str) -> str:
    return f"if({aqi} <= 5, round_even({_convert_aqi_sql(aqi)}, 1), {aqi})"


def _category_label_sql(epa_aqi: str, field: str = "category") -> str:
    labels = ", ".join(f"'{getattr(category, field)}'" for category in CATEGORIES)
    category_index = " + ".join(
        f"({epa_aqi} > {threshold})::INT" for threshold in (50, 100, 150, 200, 300)
    )
    return f"[{labels}][1 + {category_index}]"


def trailing_metrics_sql(real_rows_sql: str) -> str:
    """Build SQL for each city's latest reading, row count, duration, trailing metrics and trend."""
    return f"""
        SELECT * EXCLUDE (newest), newest AS timestamp,
               CASE WHEN change > 0.1 THEN 'Rising' WHEN change < -0.1 THEN 'Falling' ELSE 'Stable' END AS trend
        FROM (
            SELECT *, recent[1] AS aqi, list_avg(recent[1:24]) AS avg_24, list_max(recent[1:24]) AS peak_24,
                   list_avg(recent[1:168]) AS avg_168, coalesce(recent[1] - recent[24], 0) AS change
            FROM (
                SELECT city, max(timestamp) AS newest, count(*) AS n_rows, {DURATION_DAYS} AS duration_days,
                       list(aqi ORDER BY timestamp DESC) AS recent
                FROM ({real_rows_sql}) GROUP BY city
            )
        )
    """


HEALTH_STATUS = f"""
    {_epa("aqi")} AS epa_aqi, {_category_label_sql("epa_aqi")} AS category,
    CASE WHEN epa_aqi > 300 THEN 'hazardous' WHEN epa_aqi > 200 THEN 'very_unhealthy'
         WHEN epa_aqi > 150 THEN 'unhealthy' END AS alert
"""

AQI_CATEGORY = f"""
    SELECT file_id, line_no, city, timestamp, aqi, round_even({_convert_aqi_sql("aqi")}, 1) AS converted,
           {_epa("aqi")} AS epa_aqi, {_category_label_sql("epa_aqi")} AS category, {_category_label_sql("epa_aqi", "emoji")} AS emoji,
           {_category_label_sql("epa_aqi", "color")} AS color, {_category_label_sql("epa_aqi", "health_message")} AS health_message
    FROM ({CSV_SCAN}) WHERE aqi > 0
"""

ALERT_LEVEL = f"""
    SELECT city, timestamp, aqi, epa_aqi, alert, data_source
    FROM (SELECT *, {HEALTH_STATUS} FROM ({HISTORY_MERGE}) WHERE aqi >= 1) WHERE epa_aqi > 150
"""

ALERT_EPISODES = f"""
    WITH rated AS (SELECT city, timestamp, {HEALTH_STATUS} FROM ({HISTORY_MERGE}) WHERE aqi >= 1),
    marked AS (
        SELECT *, lead(timestamp) OVER w IS NULL AS is_newest,
               coalesce(alert IS NULL OR timestamp > lag(timestamp) OVER w + INTERVAL 3 HOUR, false) AS breaks
        FROM rated WINDOW w AS (PARTITION BY city ORDER BY timestamp)
    )
    SELECT city, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_readings,
           avg(epa_aqi) AS mean_epa_aqi, max(epa_aqi) AS peak_epa_aqi,
           first(timestamp ORDER BY epa_aqi DESC, timestamp) AS peak_at, arg_max(alert, epa_aqi) AS alert,
           bool_or(is_newest) AS is_latest
    FROM (SELECT *, sum(breaks::INT) OVER (PARTITION BY city ORDER BY timestamp) AS spell FROM marked)
    WHERE epa_aqi > 150 GROUP BY city, spell
"""

_CONVERTED_METRICS = ", ".join(
    f"{name}, if({name} <= 5, {_convert_aqi_sql(name)}, {name}) AS {name}_epa, {_category_label_sql(_epa(name))} AS {name}_category"
    for name in ("avg_24", "peak_24", "avg_168")
)

CURRENT_STATUS = f"""
    SELECT city, timestamp, aqi, {HEALTH_STATUS}, n_rows, duration_days, {_CONVERTED_METRICS},
           change, 50 * change AS change_epa, trend
    FROM ({trailing_metrics_sql(REAL_ROWS)})
"""

RECENT_READINGS = f"""
    SELECT city, timestamp, (row_number() OVER (PARTITION BY city ORDER BY timestamp DESC))::INT AS recency,
           {MEASURE_LIST}
    FROM ({REAL_ROWS}) QUALIFY recency <= 100
"""

BASELINE_FORECAST = f"""
    WITH RECURSIVE walk AS (
        SELECT city, 0 AS step, max(timestamp) AS timestamp, arg_max(aqi, timestamp) AS aqi
        FROM ({REAL_ROWS}) GROUP BY city
        UNION ALL
        SELECT city, step + 1, timestamp + INTERVAL 1 HOUR AS next_time,
               least(greatest(aqi + 0.15 * sin((hour(timezone('UTC', next_time)) - 6) * 2 * pi() / 24), 1), 5)
        FROM walk WHERE step < 72
    )
    SELECT *, {_category_label_sql(_epa("aqi"))} AS category FROM walk WHERE step > 0
"""
