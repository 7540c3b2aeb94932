"""DuckDB SQL for the final state of the sink tables in :mod:`airshed.plans.streams`."""

from airshed.plans.datasets_sql import POLL_OBSERVATIONS
from airshed.plans.outlook_sql import HEALTH_STATUS, trailing_metrics_sql
from airshed.plans.views_sql import HOURLY_MEANS

_ACCEPTED_ROWS = """
    SELECT * FROM readings WHERE aqi > 0 AND NOT isnan(aqi)
    QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY reading_id DESC) = 1
"""

STREAM_INGEST = POLL_OBSERVATIONS

STREAM_HOURLY_MEAN = HOURLY_MEANS

STREAM_ALERTS = f"SELECT city, timestamp, aqi, {HEALTH_STATUS} FROM ({trailing_metrics_sql(_ACCEPTED_ROWS)})"

STREAM_TRAILING_KPIS = f"""
    SELECT city, timestamp, avg_24, peak_24, avg_168, change, trend FROM ({trailing_metrics_sql(_ACCEPTED_ROWS)})
"""
