"""Streaming queries that update hourly means, alerts, trailing metrics and forecasts as readings arrive.

Late readings are never dropped, so no query uses a watermark. Fixed-size state per city is kept in Spark's
state store. Unbounded state is kept in keyed tables, where each micro-batch rewrites only the affected
periods. Results are independent of batch boundaries, arrival order and restarts.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from airshed.functions import clock
from airshed.jobs.seeds import SEED_SUMMARIES, refresh_seeds
from airshed.jobs.tables import CURRENT_READINGS
from airshed.models.bundle import Model
from airshed.models.forecast import model_forecast, presented
from airshed.operators.hourly import hourly_means
from airshed.operators.observations import nan_as_null, real_rows
from airshed.operators.status import (
    WEEK_ROWS,
    compute_trailing_metrics,
    add_health_status,
)
from airshed.schema import KEY
from airshed.session import materialize
from airshed.sources.keyed_table import TableSpec
from airshed.streaming.recent import track_latest_readings
from airshed.streaming.runner import start
from airshed.workspace import Workspace

HOURLY_MEANS = TableSpec(
    name="hourly_means",
    description="Mean PM2.5 and index per city and hour",
    schema="city string, timestamp timestamp, n_readings bigint, pm2_5 double, aqi double",
    key=KEY,
    event_time="timestamp",
)
CITY_ALERTS = TableSpec(
    name="city_alerts",
    description="Each city's newest index with its health category and alert tier",
    schema="city string, timestamp timestamp, aqi double, epa_aqi double, category string, alert string",
    key=("city",),
)
CITY_TRENDS = TableSpec(
    name="city_trends",
    description="Each city's trailing means, peak and trend",
    schema=(
        "city string, timestamp timestamp, avg_24 double, peak_24 double, avg_168 double, change double, trend string"
    ),
    key=("city",),
)
CITY_FORECASTS = TableSpec(
    name="city_forecasts",
    description="Each city's 72-hour forecast from its newest reading",
    schema="city string, step int, timestamp timestamp, aqi double, category string",
    key=("city", "step"),
)

# Tables are single-writer, so each stream needs its own state table.
_HOURLY_STATE = replace(
    CURRENT_READINGS,
    name="hourly_means_state",
    schema="reading_id bigint, city string, timestamp timestamp, pm2_5 double, aqi double",
)
_FORECAST_STATE = replace(CURRENT_READINGS, name="city_forecasts_state")


def maintain_hourly_means(
    workspace: Workspace, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Recompute the means for each city and hour in a batch. An updated reading replaces or retracts the old one."""
    state_table, means_table = (
        workspace.table(spec, period_days=1) for spec in (_HOURLY_STATE, HOURLY_MEANS)
    )

    def process_batch(batch_df: DataFrame) -> None:
        periods = state_table.upsert(nan_as_null(batch_df), prefer=["reading_id"])
        hour = clock.hour_start("timestamp")
        affected_keys_df = materialize(
            batch_df.select("city", hour.alias("timestamp")).distinct()
        )
        valid_df = real_rows(state_table.read_periods(periods)).withColumn(
            "timestamp", hour
        )
        means_table.replace(
            affected_keys_df,
            hourly_means(valid_df.join(affected_keys_df, list(KEY), "left_semi")),
        )

    projected_df = readings.select("reading_id", *KEY, "pm2_5", "aqi")
    return start(workspace, HOURLY_MEANS.name, projected_df, process_batch, interval)


def maintain_alerts(
    workspace: Workspace, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the health category and alert for each city in a batch. The state store holds one reading per city."""
    latest_df = (
        real_rows(readings)
        .groupBy("city")
        .agg(F.max(struct("timestamp", "reading_id", "aqi")).alias("newest"))
    )
    status_df = add_health_status(
        latest_df.select("city", "newest.timestamp", "newest.aqi")
    )
    return start(
        workspace,
        CITY_ALERTS.name,
        status_df,
        workspace.table(CITY_ALERTS).upsert,
        interval,
    )


def maintain_trends(
    workspace: Workspace, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the trailing metrics for each city in a batch.

    Readings without pollution data are ignored and do not retract earlier ones, so the state only needs
    the latest 168 readings per city.
    """
    trends_table = workspace.table(CITY_TRENDS)
    recent_df = track_latest_readings(real_rows(readings), WEEK_ROWS)
    return start(
        workspace,
        CITY_TRENDS.name,
        recent_df,
        lambda batch_df: trends_table.upsert(compute_trailing_metrics(batch_df)),
        interval,
    )


def maintain_forecasts(
    workspace: Workspace, readings: DataFrame, model: Model, interval: str | None = None
) -> StreamingQuery:
    """Replace the forecast for each city in a batch, or delete it if the city has no valid readings left."""
    state_table, summaries_table, forecasts_table = map(
        workspace.table, (_FORECAST_STATE, SEED_SUMMARIES, CITY_FORECASTS)
    )

    def process_batch(batch_df: DataFrame) -> None:
        state_table.upsert(nan_as_null(batch_df), prefer=["reading_id"])
        forecast_df = model_forecast(
            refresh_seeds(state_table, summaries_table, batch_df), [model]
        )
        forecasts_table.replace(
            batch_df.select("city").distinct(), presented(forecast_df)
        )

    return start(workspace, CITY_FORECASTS.name, readings, process_batch, interval)
