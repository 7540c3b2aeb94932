"""Tests for observation and feature tables, using small inputs with known results."""

import math

import pytest

from airshed.errors import InvalidDataError
from airshed.models.scaler import Scaler
from airshed.operators import features, observations
from airshed.operators.observations import build_current_series, build_real_series
from airshed.operators.status import compute_current_status
from tests.support import at, to_pandas_frame, hourly, readings, records, values


def test_latest_write_replaces_entire_row(spark):
    writes = [
        {"hour": 0, "aqi": 3.0},
        {"hour": 0, "aqi": math.nan, "co": None},
        {"hour": 0, "city": "alpha"},
    ]
    readings_df = readings(spark, writes)
    duplicated_df = readings_df.union(readings_df)
    updated, unchanged = records(observations.compact_log(duplicated_df), "city")
    assert (
        updated["aqi"],
        updated["co"],
        updated["n_writes"],
        unchanged["n_writes"],
    ) == (None, None, 2, 1)
    assert values(build_real_series(duplicated_df).rows(), "city") == ["alpha"]


def test_cast_for_store_truncates_fractions_and_fills_missing_with_zero(spark):
    readings_df = readings(spark, hourly([2.75, -0.5, None, math.nan]))
    assert values(observations.cast_for_store(readings_df), "aqi") == [2, 0, 0, 0]


def test_placeholders_are_kept_only_below_fifty_real_rows(spark):
    readings_df = readings(
        spark,
        hourly([1.0] * 49 + [0.0] * 10, "few")
        + hourly([1.0] * 50 + [0.0] * 10, "many"),
    )
    filtered_df = observations.drop_placeholders_if_enough_rows(
        build_current_series(readings_df)
    ).rows()
    assert values(filtered_df.groupBy("city").count(), "count", "city") == [59, 50]


def test_training_and_serving_features_differ_at_series_start(spark):
    readings_df = readings(spark, hourly([2.0, 4.0, 3.0, 5.0, 1.0]))
    training_pdf = to_pandas_frame(
        features.design_matrix(build_current_series(readings_df))
    ).sort_values("timestamp")
    serving_pdf = to_pandas_frame(
        features.serving_features(build_real_series(readings_df)).rows()
    ).sort_values("timestamp")
    assert list(training_pdf["aqi_lag_1"]) == [2, 2, 4, 3, 5]
    assert list(serving_pdf["aqi_lag_1"]) == [0, 2, 4, 3, 5]
    assert list(training_pdf["aqi_rolling_mean_3"]) == [2, 3, 3, 4, 3]
    assert list(serving_pdf["aqi_rolling_mean_3"]) == [0, 0, 3, 4, 3]
    assert list(training_pdf["aqi_change_rate_pct"]) == pytest.approx(
        [100, 100, -25, 200 / 3, -80]
    )
    assert set(training_pdf["aqi_lag_6"]) == set(serving_pdf["aqi_lag_6"]) == {0}


def test_missing_measure_column_yields_zero_valued_features(spark):
    (row,) = records(
        features.design_matrix(
            build_current_series(readings(spark, hourly([3.0])).drop("pm10"))
        )
    )
    assert (row["pm2_5"], row["pm10"], row["pm_ratio"], row["pm10_rolling_mean_3"]) == (
        2,
        0,
        0,
        0,
    )


def test_full_lookback_requires_seven_consecutive_non_null_rows(spark):
    patterns = {
        "seven": "xxxxxxx",
        "six": "xxxxxx",
        "split": "xxxxxx.xxxxxx",
        "split longer": "xxxxxx.xxxxxxx",
    }
    rows = [
        {"city": city, "hour": hour, "pm10": 1.0 if marker == "x" else None}
        for city, pattern in patterns.items()
        for hour, marker in enumerate(pattern)
    ]
    rows += [{"city": "dead sensor", "hour": hour, "co": None} for hour in range(20)]
    assert values(
        features.find_cities_with_full_lookback(readings(spark, rows)), "city", "city"
    ) == ["seven", "split longer"]


def test_holdout_is_latest_twenty_percent_rounded_up(spark):
    row_counts = {"eleven": 11, "lone": 1, "ten": 10}
    rows = [
        row for city, count in row_counts.items() for row in hourly([2.0] * count, city)
    ] + hourly([None] * 5, "unknown")
    design_pdf = to_pandas_frame(
        features.design_matrix(build_current_series(readings(spark, rows)))
    ).sort_values("timestamp")
    assert design_pdf.groupby("city")["split"].agg(list).to_dict() == {
        "eleven": ["train"] * 8 + ["test"] * 3,
        "lone": ["test"],
        "ten": ["train"] * 8 + ["test"] * 2,
    }


def test_aqi_changes_around_zeros_and_nulls_are_never_infinite(spark):
    readings_df = readings(spark, hourly([2.0, None, 3.0, 0.0, 4.0]))
    changes = records(
        features.compute_aqi_changes(build_current_series(readings_df)), "timestamp"
    )
    assert [tuple(row.values())[3:] for row in changes] == [
        (None, None, None),
        (None, 0, None),
        (None, 50, None),
        (-3, -100, -100),
        (4, None, 0),
    ]


def test_trend_requires_twenty_four_rows(spark):
    readings_df = readings(
        spark,
        hourly([2.0] * 23 + [3.0], "enough") + hourly([2.0] * 22 + [3.0], "short"),
    )
    rows = records(compute_current_status(build_real_series(readings_df)), "city")
    assert [(row["trend"], row["change_epa"]) for row in rows] == [
        ("Rising", 50),
        ("Stable", 0),
    ]


def test_scaler_uses_population_stddev_and_handles_constant_features(spark):
    df = spark.range(0, 999, numPartitions=4).selectExpr(
        "double(pmod(id, 3) + 1) AS x", "1015.1D AS stuck"
    )
    scaled_df = Scaler.fit(df, ["x", "stuck"]).transform(df).distinct()
    assert values(scaled_df, "x", "x") == pytest.approx(
        [-1.224745, 0, 1.224745], abs=1e-6
    )
    assert values(scaled_df, "stuck", "x") == [0, 0, 0]


def test_scaler_error_identifies_feature_with_infinite_value(spark):
    df = spark.range(3).selectExpr(
        "double(id) AS x", "if(id = 1, double('inf'), 0D) AS broken"
    )
    with pytest.raises(InvalidDataError, match="in broken;"):
        Scaler.fit(df, ["x", "broken"])
