"""Tests that incremental jobs match a full rebuild and process only the data a new batch can affect."""

import pyarrow.parquet as pq
from airshed.jobs.features import refresh_features
from airshed.operators.features import serving_features
from airshed.operators.observations import build_real_series
from tests.support import assert_same_rows, at, readings, values

HOURS_PER_WEEK = 168


def build_city_readings(city, n_weeks, **measures):
    hours = range(0, n_weeks * HOURS_PER_WEEK, 12)
    return [
        {
            "city": city,
            "hour": hour,
            "aqi": 1.0 + hour % 5,
            "pm10": hour / 7,
            **measures,
        }
        for hour in hours
    ]


def test_refresh_forward_fills_values_and_detects_changed_partitions_by_digest(
    spark, workspace
):
    rows = (
        build_city_readings("Alpha", 3)
        + build_city_readings("Dead", 3, pm2_5=None)
        + [{"city": "Dead", "hour": 1, "pm2_5": 7.0}]
    )
    previous_df = refresh_features(workspace, readings(spark, rows)).read()
    late_rows = [{"city": "Dead", "hour": 3 * HOURS_PER_WEEK - 30, "pm2_5": None}]
    table = refresh_features(
        workspace, readings(spark, late_rows, first_id=len(rows) + 1)
    )
    assert_same_rows(
        table.read(),
        serving_features(build_real_series(readings(spark, rows + late_rows))).rows(),
    )
    assert table.differing_periods(previous_df, table.read()) == table.periods()[-1:]
    assert table.differing_periods(previous_df, previous_df) == []
