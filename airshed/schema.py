"""Column groups and schema definitions."""

from collections.abc import Iterable

KEY = ("city", "timestamp")
WEATHER = ("temperature", "humidity", "pressure", "wind_speed")
POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "so2", "o3")
POLLUTION = (*POLLUTANTS, "aqi")
MEASURES = (*WEATHER, *POLLUTION)
COORDINATES = ("latitude", "longitude")
CALENDAR = ("hour", "day_of_week", "day", "month", "is_weekend", "is_rush_hour")
DERIVED = ("pm_ratio", "temp_humidity_interaction")
OBSERVATION_COLUMNS = (*KEY, *MEASURES, *CALENDAR, *DERIVED)

# The 34 model features, in the order used for training.
MODEL_CALENDAR = ("hour", "day_of_week", "month", "is_weekend", "is_rush_hour")
MODEL_HISTORY_MEASURES = ("pm2_5", "pm10", "aqi")
MODEL_LAGS = (1, 3, 6)
MODEL_WINDOWS = (3, 6)
MODEL_FEATURES = (
    *WEATHER,
    *POLLUTANTS,
    *MODEL_CALENDAR,
    *DERIVED,
    *(
        f"{measure}_lag_{lag}"
        for measure in MODEL_HISTORY_MEASURES
        for lag in MODEL_LAGS
    ),
    *(
        f"{measure}_rolling_mean_{size}"
        for measure in MODEL_HISTORY_MEASURES
        for size in MODEL_WINDOWS
    ),
    "aqi_change_rate",
    "aqi_change_rate_pct",
)


def columns_ddl(columns: Iterable[str], sql_type: str) -> str:
    """Build a DDL string for columns of the same type."""
    return ", ".join(f"{column} {sql_type}" for column in columns)


MEASURES_SCHEMA = f"city string, timestamp timestamp, {columns_ddl(MEASURES, 'double')}"
OBSERVATION_SCHEMA = f"{MEASURES_SCHEMA}, {columns_ddl(CALENDAR, 'bigint')}, {columns_ddl(DERIVED, 'double')}"
COMBINED_SCHEMA = f"{MEASURES_SCHEMA}, data_source string"
FEATURE_SCHEMA = f"city string, timestamp timestamp, aqi double, {columns_ddl(MODEL_FEATURES, 'double')}"
RESPONSE_SCHEMA = (
    "response_id bigint, city string, fetched_at timestamp, payload string"
)

INPUT_SCHEMAS = {
    "sites": "city string, country string, latitude double, longitude double, utc_offset_seconds int",
    "readings": f"reading_id bigint, ingested_at timestamp, {MEASURES_SCHEMA}, {columns_ddl(COORDINATES, 'double')}",
    "weather_polls": RESPONSE_SCHEMA,
    "pollution_polls": RESPONSE_SCHEMA,
    "weather_archives": RESPONSE_SCHEMA,
    "measurement_pages": f"{RESPONSE_SCHEMA}, country string, page int",
    "history_lines": "file_id bigint, line_no bigint, line string",
    "training_runs": (
        "run_id bigint, name string, trained_at timestamp, data_source string, duration_days bigint"
    ),
    "holdout_scores": (
        "run_id bigint, model string, city string, timestamp timestamp, actual double, predicted double"
    ),
    "model_bundles": (
        "model string, kind string, rmse double, base_value double, feature_names array<string>, "
        "scaler_mean array<double>, scaler_scale array<double>, coefficients array<double>"
    ),
    "model_trees": (
        "tree_id bigint, model string, weight double, split_feature array<int>, threshold array<double>, "
        "left_child array<int>, right_child array<int>, node_value array<double>, cover array<bigint>, "
        "gain array<double>"
    ),
}
