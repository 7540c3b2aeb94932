"""Tests that columns computed on sorted row batches match the equivalent Spark window functions."""

import random
import re
from dataclasses import replace

import pytest

from airshed.operators import features
from airshed.operators.observations import (
    build_current_series,
    drop_placeholders_if_enough_rows,
    to_observations,
)
from airshed.schema import CALENDAR, KEY, MEASURES
from tests.support import assert_same_rows, to_pandas_frame, readings


def build_rows_with_gaps():
    """Build rows for series of varying length with random nulls, late-starting sensors and an all-null sensor."""
    rng = random.Random(0)
    return [
        {
            **{
                measure: rng.uniform(1, 5) if rng.random() < 0.6 else None
                for measure in MEASURES
            },
            **{
                "city": f"city {length}",
                "hour": hour,
                "co": None,
                "pressure": 1e9 + 0.1,
            },
            **({"o3": None, "pm10": None} if hour < length - 4 else {}),
            **({"so2": None, "pm2_5": None} if 20 < hour < 150 else {}),
        }
        for length in (1, 2, 4, 7, 30, 200)
        for hour in range(length)
    ]


def apply_lookback(series, spec):
    return series.look_back(spec.measures, spec.depth, spec.expressions)


@pytest.mark.parametrize(("limit", "full_windows"), [(1_000, True), (20, False)])
def test_rolling_stddev_avoids_sliding_window_frame(
    spark, long_series_from, capsys, limit, full_windows
):
    spec = replace(
        features.WIDE_FEATURE_SPEC,
        measures=("aqi", "co", "pressure"),
        full_windows=full_windows,
    )
    df = readings(
        spark,
        [
            *build_rows_with_gaps(),
            {"city": "city 200", "hour": 99, "aqi": float("inf")},
        ],
    )
    expected = to_pandas_frame(apply_lookback(build_current_series(df), spec).rows())
    long_series_from(limit)
    actual_df = features.add_window_features(build_current_series(df), spec).rows()
    actual_df.explain("formatted")
    assert "stddev" not in capsys.readouterr().out
    assert_same_rows(to_pandas_frame(actual_df), expected, tolerance=0)


@pytest.fixture(scope="module")
def filled_by_windows(spark):
    observations = drop_placeholders_if_enough_rows(
        build_current_series(readings(spark, build_rows_with_gaps()))
    ).transform(to_observations)
    unfilled = features.add_change_features(
        apply_lookback(observations, features.WIDE_FEATURE_SPEC)
    )
    return to_pandas_frame(
        features.forward_backward_fill(
            unfilled, [c for c in unfilled.columns if c not in (*KEY, *CALENDAR)]
        ).rows()
    )


@pytest.mark.parametrize("limit", [1_000, 20])
def test_wide_features_are_filled_without_per_column_windows(
    spark, long_series_from, capsys, filled_by_windows, limit
):
    long_series_from(limit)
    wide_df = features.build_training_features(
        build_current_series(readings(spark, build_rows_with_gaps()))
    )
    wide_df.explain("formatted")
    assert not re.search(r"(first|last)\(\w+_rolling_", capsys.readouterr().out)
    assert_same_rows(wide_df, filled_by_windows, tolerance=0)


def test_windows_and_fills_span_block_boundaries(spark):
    df = spark.range(25_030).selectExpr(
        "id AS reading_id",
        "if(id < 25000, 'middle', if(id < 25010, 'first', 'next')) AS city",
        "timestamp_seconds(id) AS timestamp",
        "1D + pmod(id * id, 7) AS aqi",
        "if(id IN (12000, 15000, 25020), double(id), NULL) AS co",
    )
    expected = to_pandas_frame(df).sort_values("timestamp")
    by_city = expected.groupby("city")
    expected["aqi_rolling_std_24"] = by_city["aqi"].transform(
        lambda aqi: aqi.rolling(24, 1).std().bfill()
    )
    expected["co_lag_24"] = by_city["co"].transform(
        lambda co: co.shift(24).ffill().bfill()
    )
    columns = [*KEY, "aqi_rolling_std_24", "co_lag_24"]
    assert_same_rows(
        features.build_training_features(build_current_series(df)).select(columns),
        expected[columns],
    )


@pytest.mark.parametrize("limit", [1_000, 20])
def test_model_lags_and_rolling_means_need_no_separate_fill(
    spark, long_series_from, capsys, filled_by_windows, limit
):
    long_series_from(limit)
    columns = [*KEY, *features.MODEL_COLUMNS]
    design_df = features.design_matrix(
        build_current_series(readings(spark, build_rows_with_gaps()))
    ).select(columns)
    design_df.explain("formatted")
    assert not re.search(r"(first|last)\(\w+_(lag|rolling)_", capsys.readouterr().out)
    assert_same_rows(
        design_df,
        filled_by_windows.dropna(subset="aqi")[columns].fillna(0),
        tolerance=0,
    )
