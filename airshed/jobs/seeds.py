"""Build forecast seeds incrementally from the readings table, without scanning its full history.

For most cities the latest periods are enough to compute the seed. The others, such as a city with a failed sensor,
keep a summary of all older data: the last known value of each feature and the last few readings. A summary is
extended as periods age, and is rebuilt only when a late reading arrives for the time range it covers.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, inline, lit, struct

from airshed.jobs.features import CityFilter
from airshed.operators.features import (
    SEED_COLUMNS,
    SERVING_FEATURE_SPEC,
    to_forecast_seeds,
    get_last_known_features,
    find_cities_with_full_lookback,
)
from airshed.operators.observations import real_rows
from airshed.operators.series import Series
from airshed.schema import KEY, MEASURES, columns_ddl
from airshed.session import get_first_record, materialize, run_concurrently
from airshed.sources.keyed_table import KeyedTable, TableSpec

# The latest period may have only just started, so the latest two count as recent.
RECENT_PERIODS = 2

SEED_SUMMARIES = TableSpec(
    name="seed_summaries",
    description="What a forecast needs of each city's real readings from first_at up to until",
    schema=(
        "city string, first_at timestamp, until timestamp, n_before_tail bigint, "
        f"known struct<{columns_ddl(SEED_COLUMNS, 'double')}>, "
        f"tail array<struct<timestamp timestamp, {columns_ddl(MEASURES, 'double')}>>"
    ),
    key=("city",),
)


def refresh_seeds(
    readings: KeyedTable, summaries: KeyedTable, increment: DataFrame
) -> DataFrame:
    """Update the summaries and return the seeds for the cities in an increment just upserted into ``readings``.

    Must be called for every increment; replaying one is safe. ``n_rows`` is the number of readings a seed is based on.
    """
    periods = readings.periods()
    older_periods = periods[:-RECENT_PERIODS]
    recent_periods = periods[-RECENT_PERIODS:]
    changed_cities = CityFilter(
        increment.groupBy("city").agg(F.min("timestamp").alias("changed_from"))
    )
    recent_readings = real_rows(changed_cities.pick(readings, recent_periods))
    current = materialize(
        _reset_stale_summaries(
            changed_cities.rows.join(summaries.read(), "city", "left")
        )
    )
    if older_periods:
        cutoff = datetime.fromisoformat(recent_periods[0]).replace(tzinfo=UTC)
        missing_lookback = current.join(
            find_cities_with_full_lookback(recent_readings), "city", "left_anti"
        )
        lagging_cities = CityFilter(
            missing_lookback.filter(col("until") < cutoff).select("city", "until")
        )
        if lagging_cities.count:
            current = materialize(
                _extend_summaries(
                    current, lagging_cities, readings, older_periods, cutoff
                )
            )
    actions = [
        partial(_prepend_summary_tails, recent_readings, current),
        partial(summaries.upsert, current),
    ]
    return to_forecast_seeds(
        _get_last_known_features(run_concurrently(readings.spark, actions)[0], current)
    )


def _reset_stale_summaries(summaries: DataFrame) -> DataFrame:
    """Replace summaries that are missing or overlap the changed data with empty ones at the start of the series."""
    first_at = "least(first_at, changed_from)"
    is_valid = "until <= changed_from"
    exprs = (
        f"if({is_valid}, {column}, NULL) AS {column}"
        for column in ("n_before_tail", "known", "tail")
    )
    return summaries.selectExpr(
        "city",
        f"{first_at} AS first_at",
        f"if({is_valid}, until, {first_at}) AS until",
        *exprs,
    )


def _extend_summaries(
    summaries: DataFrame,
    lagging_cities: CityFilter,
    readings: KeyedTable,
    older_periods: list[str],
    cutoff: datetime,
) -> DataFrame:
    """Return all summaries, with those of ``lagging_cities`` extended over the older periods up to ``cutoff``."""
    since = get_first_record(lagging_cities.rows.agg(F.min("until").alias("since")))[
        "since"
    ]
    pending = [period for period in readings.periods(since) if period in older_periods]
    lagging = summaries.join(lagging_cities.rows, "city", "left_semi")
    series = _prepend_summary_tails(
        real_rows(lagging_cities.pick(readings, pending)).filter("timestamp >= until"),
        lagging,
    )
    latest_rows = series.newest(SERVING_FEATURE_SPEC.depth).rows()
    tails = latest_rows.groupBy("city").agg(
        collect_list(struct("timestamp", *MEASURES)).alias("tail")
    )
    extended = (
        lagging.select("city", "first_at")
        .join(
            _get_last_known_features(series, lagging).join(tails, "city"),
            "city",
            "left",
        )
        .select(
            "city",
            "first_at",
            lit(cutoff).alias("until"),
            (col("n_rows") - array_size("tail")).alias("n_before_tail"),
            struct(*SEED_COLUMNS).alias("known"),
            "tail",
        )
    )
    return summaries.join(lagging_cities.rows, "city", "left_anti").unionByName(
        extended
    )


def _prepend_summary_tails(rows: DataFrame, summaries: DataFrame) -> Series:
    return Series.of(
        materialize(
            rows.select(*KEY, *MEASURES).union(summaries.select("city", inline("tail")))
        )
    )


def _get_last_known_features(series: Series, summaries: DataFrame) -> DataFrame:
    """Return the last known features of series prefixed with a summary tail, filling nulls from the summary."""
    feature_exprs = (
        f"coalesce(double({column}), known.{column}) AS {column}"
        for column in SEED_COLUMNS
    )
    joined = get_last_known_features(series).join(summaries, "city")
    return joined.selectExpr(
        *KEY, *feature_exprs, "n_rows + coalesce(n_before_tail, 0) AS n_rows"
    )
