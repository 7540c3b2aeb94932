"""Tests for ordered operations on segmented and unsegmented series, with pandas as the reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airshed.operators import features
from airshed.operators.ordering import add_global_row_number
from airshed.operators.quartiles import quartiles
from airshed.operators.segments import SEGMENT
from airshed.operators.series import LENGTH, POSITION, Series
from airshed.session import create_small_df
from tests.support import assert_same_rows, at, to_pandas_frame, records, values

SCHEMA = "city string, timestamp timestamp, x double"

nullable_values = st.lists(
    st.none() | st.integers(-3, 3).map(float), min_size=8, max_size=40
)


def create_series_df(spark, values_by_city):
    rows = [
        {"city": city, "timestamp": at(position**2 / 7), "x": value}
        for city, series in values_by_city.items()
        for position, value in enumerate(series)
    ]
    return create_small_df(spark, rows[::-1], SCHEMA)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(first=nullable_values, second=nullable_values, limit=st.integers(2, 12))
def test_windows_and_fills_match_pandas_across_segments(
    spark, long_series_from, first, second, limit
):
    long_series_from(limit)
    df = create_series_df(
        spark, {"a": first, "b": second, "lone": [1.0], "unknown": [None] * 14}
    )
    series = Series.of(df).with_columns({"forward": "x", "both": "x"})
    series = features.add_window_features(
        series,
        features.WindowFeatureSpec(["x"], lags=[1, 7], windows=[5], deviations=True),
    )
    series = features.forward_fill(series, ["forward"])
    series = features.forward_backward_fill(
        series, ["both"], position=POSITION, length=LENGTH
    )

    expected = to_pandas_frame(df).sort_values("timestamp")
    x_by_city = expected.groupby("city")["x"]
    expected = expected.assign(
        forward=x_by_city.ffill(),
        both=x_by_city.transform(lambda column: column.ffill().bfill()),
        x_lag_1=x_by_city.shift(1),
        x_lag_7=x_by_city.shift(7),
        x_rolling_mean_5=x_by_city.transform(
            lambda column: column.rolling(5, min_periods=1).mean()
        ),
        x_rolling_std_5=x_by_city.transform(
            lambda column: column.rolling(5, min_periods=1).apply(pd.Series.std)
        ),
        position=x_by_city.cumcount(),
        length=x_by_city.transform("size"),
    )
    assert_same_rows(series.rows(), expected)


@pytest.mark.parametrize("limit", [3, 1_000])
def test_reversed_series_support_lead_and_backward_fill(spark, long_series_from, limit):
    long_series_from(limit)
    x = [None, 1.0, None, None, None, None, 2.0, 3.0, None]
    with_lead = features.add_window_features(
        Series.of(create_series_df(spark, {"a": x})).reversed(),
        features.WindowFeatureSpec(["x"], lags=[5]),
    )
    filled_df = features.backward_fill(with_lead.reversed(), ["x"]).rows()
    assert values(filled_df, "x") == [1, 1, 2, 2, 2, 2, 2, 3, None]
    assert values(filled_df, "x_lag_5") == x[5:] + [None] * 5


def test_lags_skip_segments_emptied_by_filter(spark, long_series_from):
    long_series_from(4)
    series = Series.of(create_series_df(spark, {"a": [float(i) for i in range(60)]}))
    filtered = series.transform(lambda df: df.where("x IN (0, 1, 30, 59)"))
    lagged = features.add_window_features(
        filtered, features.WindowFeatureSpec(["x"], lags=[2])
    )
    assert values(lagged.rows(), "x_lag_2") == [None, None, 0, 1]


def test_hot_key_is_segmented_evenly_despite_timestamp_skew(spark):
    city_expr = "if(id < 100000, 'hot', string(pmod(id, 500))) AS city"
    timestamp_expr = "timestamp_millis(if(id < 90000, id, id * 60000)) AS timestamp"
    series = Series.of(spark.range(300_000).selectExpr(city_expr, timestamp_expr))
    assert values(series.segments.lanes, "city", "city") == ["hot"]
    segment_sizes = values(
        series.segments.assign(series.long).groupBy(SEGMENT).count(), "count", SEGMENT
    )
    assert sum(segment_sizes) == 100_000
    assert max(segment_sizes) < 40_000


def test_quartiles_of_long_series_are_exact(spark, long_series_from):
    long_series_from(1)
    rng = np.random.default_rng(1)
    samples = {
        "smooth": rng.lognormal(size=60_000).tolist(),
        "tied": rng.integers(0, 3, 5_000).astype(float).tolist(),
        **{f"few {size}": rng.normal(size=size).tolist() for size in range(1, 8)},
    }
    rows = [
        {"city": city, "timestamp": at(0), "x": x}
        for city, sample in samples.items()
        for x in [*sample, None]
    ]
    for row in records(
        quartiles(
            Series.of(create_small_df(spark, rows, SCHEMA)), ["x"], {"n": "count(x)"}
        )
    ):
        assert row["x_quartiles"] == pytest.approx(
            np.quantile(samples[row["city"]], [0.25, 0.5, 0.75]), abs=1e-12
        )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = add_global_row_number(
        session.range(1_000).withColumn("x", -col("id")), ["x"]
    )
    assert values(numbered_df, "position", "x") == list(range(1_000))
