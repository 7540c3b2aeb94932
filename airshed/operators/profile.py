"""Dataset profiling: row counts, time spans, completeness and calendar breakdowns.

Each function groups by ``by``: per city by default, or over all rows with ``by=()``. All use simple
aggregates that are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, posexplode, when

from airshed.functions import clock
from airshed.functions.scales import has_pollution_data
from airshed.schema import MEASURES

PER_CITY = ("city",)

# Target and minimum number of days of training data.
TARGET_DAYS = 90
MINIMUM_DAYS = 30


def time_span_aggregates() -> list[Column]:
    """Return aggregate expressions for the first and last timestamp and the whole days between them."""
    first_at = F.min("timestamp")
    last_at = F.max("timestamp")
    duration_days = clock.whole_days_between(first_at, last_at)
    return [
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        duration_days.alias("duration_days"),
    ]


def coverage_grade(duration_days: Column) -> Column:
    """Grade coverage as ``meets_target`` (at least 90 days), ``short`` (at least 30) or ``insufficient``."""
    grade = when(duration_days >= TARGET_DAYS, "meets_target").when(
        duration_days >= MINIMUM_DAYS, "short"
    )
    return grade.otherwise("insufficient")


def dataset_summary(rows: DataFrame, by: Sequence[str] = PER_CITY) -> DataFrame:
    """Summarize row count, time span and coverage grade, plus the percentage and AQI statistics of real rows."""
    summary_df = rows.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *time_span_aggregates(),
        count_if(has_pollution_data()).alias("n_real"),
        *_aqi_aggregates(when(has_pollution_data(), col("aqi"))),
    )
    return summary_df.withColumn(
        "coverage", coverage_grade(col("duration_days"))
    ).selectExpr(
        *(*by, "n_rows", "first_at", "last_at", "duration_days", "coverage", "n_real"),
        "n_rows - n_real AS n_placeholder",
        "try_divide(100D * n_real, n_rows) AS real_pct",
        *("min_aqi", "max_aqi", "mean_aqi"),
    )


def summarize_merge_quality(
    merged_df: DataFrame, by: Sequence[str] = PER_CITY
) -> DataFrame:
    """Summarize the data quality of merged historical and real-time rows.

    Reports the source breakdown, time span, 90-day coverage check, AQI statistics and null count.
    """
    null_count_sql = " + ".join(
        f"int({measure} IS NULL)"
        for measure in MEASURES
        if measure in merged_df.columns
    )
    summary_df = merged_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(col("data_source") == "historical").alias("n_historical"),
        count_if(col("data_source") == "realtime").alias("n_realtime"),
        *time_span_aggregates(),
        *_aqi_aggregates(col("aqi")),
        F.sum(expr(null_count_sql)).alias("missing_values"),
    )
    return summary_df.selectExpr(
        *(*by, "n_rows", "n_historical", "n_realtime"),
        "try_divide(100D * n_historical, n_rows) AS historical_pct",
        "try_divide(100D * n_realtime, n_rows) AS realtime_pct",
        *("first_at", "last_at", "duration_days"),
        f"duration_days >= {TARGET_DAYS} AS meets_3_month_requirement",
        *("min_aqi", "max_aqi", "mean_aqi", "missing_values"),
    )


def null_counts(
    rows: DataFrame, by: Sequence[str] = PER_CITY, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Rank columns with nulls by descending null count, then name, and include the group's ``total_nulls``."""
    counts_sql = ", ".join(
        f"struct(count({c}) - count(*) AS shortfall, '{c}' AS measure)" for c in columns
    )
    total_nulls_sql = " + ".join(f"count(*) - count({column})" for column in columns)
    counts_df = rows.groupBy(*by).agg(
        count("*").alias("n_rows"),
        expr(total_nulls_sql).alias("total_nulls"),
        expr(f"sort_array(array({counts_sql}))").alias("worst_first"),
    )
    exploded_df = counts_df.select(
        "*", posexplode("worst_first").alias("place", "entry")
    )
    return exploded_df.filter("entry.shortfall < 0").selectExpr(
        *by,
        "entry.measure",
        "-entry.shortfall AS n_null",
        "n_rows + entry.shortfall AS n_present",
        "total_nulls",
        "place + 1 AS rank",
    )


def profile_by_hour(rows: DataFrame, by: Sequence[str] = PER_CITY) -> DataFrame:
    """Return the mean AQI per UTC hour of the day."""
    return _aggregate_mean_aqi(rows, *by, clock.hour_of_day("timestamp").alias("hour"))


def profile_by_weekday(rows: DataFrame, by: Sequence[str] = PER_CITY) -> DataFrame:
    """Return the mean AQI per UTC weekday (Monday = 0), with the English day name."""
    weekday = F.weekday(clock.utc_date("timestamp")).cast("bigint")
    day_name = clock.weekday_name(col("day_of_week"))
    means_df = _aggregate_mean_aqi(rows, *by, weekday.alias("day_of_week"))
    return means_df.select(
        *by, "day_of_week", day_name.alias("day_name"), "n_rows", "avg_aqi"
    )


def profile_by_month(rows: DataFrame, by: Sequence[str] = PER_CITY) -> DataFrame:
    """Return the mean AQI per UTC month across all years, with the three-letter English month name."""
    month = F.month(clock.utc_date("timestamp")).cast("bigint")
    month_name = expr("monthname(make_date(2000, month, 1))")
    means_df = _aggregate_mean_aqi(rows, *by, month.alias("month"))
    return means_df.select(
        *by, "month", month_name.alias("month_name"), "n_rows", "avg_aqi"
    )


def _aggregate_mean_aqi(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), avg("aqi").alias("avg_aqi")
    )


def _aqi_aggregates(aqi: Column) -> list[Column]:
    return [
        F.min(aqi).alias("min_aqi"),
        F.max(aqi).alias("max_aqi"),
        avg(aqi).alias("mean_aqi"),
    ]
