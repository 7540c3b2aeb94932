"""Current air quality status and trend per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, when

from airshed.functions import clock, scales
from airshed.operators.series import Series

# Hourly readings per day and per week. Trailing windows are row-based and ignore time gaps.
DAY_ROWS = 24
WEEK_ROWS = 168

# A daily AQI change within this threshold is reported as stable.
TREND_THRESHOLD = 0.1

TRAILING_METRICS = ("avg_24", "peak_24", "avg_168")


def add_health_status(df: DataFrame) -> DataFrame:
    """Add the EPA-scale value, health category and alert tier for ``aqi``."""
    epa_aqi = col("epa_aqi")
    epa_df = df.withColumn("epa_aqi", scales.to_epa_scale(col("aqi")))
    return epa_df.withColumns(
        {
            "category": scales.category_label(epa_aqi),
            "alert": scales.alert_tier(epa_aqi),
        }
    )


def add_health_advice(df: DataFrame) -> DataFrame:
    """Add the EPA-scale value for ``aqi`` with its category's name, symbol, colour and advice."""
    epa_df = df.withColumn("epa_aqi", scales.to_epa_scale(col("aqi")))
    return epa_df.withColumns(scales.category_columns(col("epa_aqi")))


def alerts(df: DataFrame) -> DataFrame:
    """Return the rows that exceed a health alert threshold, with their alert tier."""
    lowest_threshold = min(threshold for _, threshold in scales.ALERT_TIERS)
    return add_health_status(df.filter(scales.has_pollution_data())).filter(
        col("epa_aqi") > lowest_threshold
    )


def compute_trailing_metrics(recent_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each city's latest AQI, trailing means and peak, daily change and trend.

    ``recent_df`` holds each city's latest 168 rows, ranked from 1 in ``recency``. ``extra_aggs`` are additional
    aggregates to compute over those rows.
    """
    last_day_aqi = expr(f"if(recency <= {DAY_ROWS}, aqi, NULL)")
    latest_aqi, day_ago_aqi = (
        expr(f"max(if(recency = {rank}, aqi, NULL))") for rank in (1, DAY_ROWS)
    )
    metrics_df = recent_df.groupBy("city").agg(
        F.max("timestamp").alias("timestamp"),
        latest_aqi.alias("aqi"),
        avg(last_day_aqi).alias("avg_24"),
        F.max(last_day_aqi).alias("peak_24"),
        avg("aqi").alias("avg_168"),
        coalesce(latest_aqi - day_ago_aqi, lit(0.0)).alias("change"),
        *extra_aggs,
    )
    change = col("change")
    trend = when(change > TREND_THRESHOLD, "Rising").when(
        change < -TREND_THRESHOLD, "Falling"
    )
    return metrics_df.withColumn("trend", trend.otherwise("Stable"))


def get_last_week(real_series: Series) -> DataFrame:
    """Return each city's latest 168 rows ranked by ``recency``, with ``n_rows`` and ``first_at`` of its full series."""
    return (
        real_series.with_totals({"n_rows": "count(*)", "first_at": "min(timestamp)"})
        .newest(WEEK_ROWS)
        .rows()
    )


def compute_current_status(real_series: Series) -> DataFrame:
    """Return one row per city: latest AQI, category, alert, row count, time span, trailing metrics and trend."""
    return compute_status_from_week(get_last_week(real_series))


def compute_status_from_week(week_df: DataFrame) -> DataFrame:
    """Compute the result of :func:`compute_current_status` from the output of :func:`get_last_week`.

    Trailing metrics are aggregated on the raw AQI and then converted to the EPA scale.
    """
    metrics_df = compute_trailing_metrics(
        week_df,
        F.max("n_rows").alias("n_rows"),
        clock.whole_days_between(F.min("first_at"), F.max("timestamp")).alias(
            "duration_days"
        ),
    )
    unrounded_cols = {
        f"{name}_epa": scales.to_epa_scale(col(name), rounded=False)
        for name in TRAILING_METRICS
    }
    rounded_cols = {
        f"{name}_shown": scales.to_epa_scale(col(name)) for name in TRAILING_METRICS
    }
    category_cols = {
        f"{name}_category": scales.category_label(col(f"{name}_shown"))
        for name in TRAILING_METRICS
    }
    status_df = (
        add_health_status(metrics_df)
        .withColumns(unrounded_cols | rounded_cols)
        .withColumns(category_cols)
    )
    return status_df.selectExpr(
        *(
            "city",
            "timestamp",
            "aqi",
            "epa_aqi",
            "category",
            "alert",
            "n_rows",
            "duration_days",
        ),
        *(
            name + suffix
            for name in TRAILING_METRICS
            for suffix in ("", "_epa", "_category")
        ),
        *("change", f"change * {scales.EPA_POINTS_PER_STEP} AS change_epa", "trend"),
    )
