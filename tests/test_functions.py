"""Tests for column expressions, using small inputs with known results."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, parse_json, struct

from airshed.functions import clock, derived, parsing, scales
from airshed.session import create_small_df
from tests.support import at, records

X, Y = "x", "y"


def evaluate(spark, schema, inputs, expression):
    rows = [
        dict(zip((X, Y), case if isinstance(case, tuple) else (case,)))
        for case in inputs
    ]
    return (
        create_small_df(spark, rows, schema).select(expression).toArrow()[0].to_pylist()
    )


def test_calendar_columns_use_utc_and_weeks_start_on_monday(spark):
    timestamps = [
        datetime(2026, 2, 1, 16, 4, 3, tzinfo=UTC),
        at(7),
        datetime(1969, 12, 31, 19, 59, 59, 999999, UTC),
    ]
    df = create_small_df(
        spark, [{"t": timestamp} for timestamp in timestamps], "t timestamp"
    )
    date_parts = [
        tuple(row.values())[1:]
        for row in records(df.withColumns(clock.calendar_columns("t")))
    ]
    assert date_parts == [
        (16, 6, 1, 2, 1, 0),
        (7, 0, 6, 1, 0, 1),
        (19, 2, 31, 12, 0, 1),
    ]


def test_whole_days_between_uses_elapsed_time_not_calendar_days(spark):
    intervals = [(at(23), at(25)), (at(0), at(24)), (at(1e-6), at(48))]
    assert evaluate(
        spark, "x timestamp, y timestamp", intervals, clock.whole_days_between(X, Y)
    ) == [0, 1, 1]


def test_format_time_of_day_truncates_seconds(spark):
    assert evaluate(
        spark, "x timestamp", [at(7.083), at(23.9999)], clock.format_time_of_day(X)
    ) == ["07:04", "23:59"]


def test_parse_iso_timestamp(spark):
    cases = {
        "2025-01-06T10:30": at(10.5),
        "2025-01-06 10:30Z": at(10.5),
        "2025-01-06T16:00+05:30": at(10.5),
        "2025-01-06T07:00:00-0330": at(10.5),
        "2025-01-06 10:30:00.1234567": at(10.5).replace(microsecond=123456),
        **dict.fromkeys(
            [
                "2025-02-30T10:30",
                "2025-01-06T24:30",
                "2025-01-06",
                "10:30",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(
        spark, "x string", cases, parsing.parse_iso_timestamp(col(X))
    ) == list(cases.values())


def test_parse_finite_number(spark):
    cases = {
        "1": 1.0,
        "-.5": -0.5,
        " 2e3 ": 2000.0,
        **dict.fromkeys(["", "NaN", "inf", "1e999", "n/a", "1d", "--"]),
    }
    assert evaluate(
        spark, "x string", cases, parsing.parse_finite_number(col(X))
    ) == list(cases.values())


def test_parse_json_number(spark):
    cases = {
        "1": 1.0,
        "-2.5e1": -25.0,
        **dict.fromkeys(['"1"', "true", "null", "[1]", "1e999", "-1e999"]),
    }
    assert evaluate(
        spark, "x string", cases, parsing.parse_json_number(parse_json(X))
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("guard", "expected"),
    [
        ("zero", [0, 0, 0, None, None]),
        ("unit", [10, -5, -10_000, None, None]),
        ("epsilon", [10_000, 10 / -1.999, None, None, None]),
    ],
)
def test_pm_ratio_guards_against_division_by_zero(spark, guard, expected):
    cases = [(10.0, 0.0), (10.0, -2.0), (10.0, -0.001), (None, 0.0), (1.0, None)]
    ratio = derived.pm_ratio(col(X), col(Y), guard)
    assert evaluate(spark, "x double, y double", cases, ratio) == pytest.approx(
        expected
    )


def test_pm25_band_upper_bounds_are_inclusive(spark):
    cases = {
        -1.0: 1,
        12.0: 1,
        12.01: 2,
        35.0: 2,
        55.0: 3,
        150.0: 4,
        150.01: 5,
        None: None,
    }
    assert evaluate(spark, "x double", cases, scales.pm25_band(col(X))) == list(
        cases.values()
    )


def test_aqi_maps_to_epa_scale_category_and_alert_tier(spark):
    cases = {
        1.0: (25, 25, "Good", None),
        1.125: (31.2, 31.2, "Good", None),
        1.5: (50, 50, "Good", None),
        2.5: (100, 100, "Moderate", None),
        3.5: (150, 150, "Unhealthy for Sensitive Groups", None),
        4.0: (175, 175, "Unhealthy", "unhealthy"),
        4.5: (212.5, 212.5, "Very Unhealthy", "very_unhealthy"),
        5.0: (250, 250, "Very Unhealthy", "very_unhealthy"),
        0.5: (75, 75, "Moderate", None),
        5.5: (275, 5.5, "Good", None),
        320.0: (125, 320, "Hazardous", "hazardous"),
        1e300: (125, 1e300, "Hazardous", "hazardous"),
        None: (None, None, None, None),
    }
    epa = scales.to_epa_scale(col(X))
    labels = struct(
        scales.index_to_epa(col(X)),
        epa,
        scales.category_label(epa),
        scales.alert_tier(epa),
    )
    assert [
        tuple(row.values()) for row in evaluate(spark, "x double", cases, labels)
    ] == list(cases.values())


def test_clamp_index_preserves_nulls(spark):
    assert evaluate(
        spark, "x double", [0.2, 3.3, 9.0, None], scales.clamp_index(col(X))
    ) == [1, 3.3, 5, None]
