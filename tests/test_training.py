"""Tests for trained models, using holdout accuracy, round trips and brute-force references."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from airshed.models import learners, sequence
from airshed.models.batches import matrix_to_list_array
from airshed.models.lstm import Lstm
from airshed.operators.observations import build_real_series
from airshed.operators.series import Series
from airshed.plans.features_sql import DESIGN_MATRIX, SERVING_FEATURES
from tests.support import at, to_pandas_frame, hourly, readings, rmse, run_sql


@pytest.fixture(scope="module")
def design(tables):
    return to_pandas_frame(run_sql(DESIGN_MATRIX, tables)).sort_values("timestamp")


@pytest.fixture(scope="module")
def train(design):
    return design.query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(design):
    return design.query("split == 'test'")


@pytest.fixture(scope="module")
def mean_rmse(train, held_out):
    """Return the holdout RMSE of a baseline that always predicts the mean training label."""
    return rmse(held_out["aqi"] - train["aqi"].mean())


def test_lstm_gradient_matches_finite_differences():
    network = Lstm(inputs=2, hidden=3, outputs=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(0)))
    inputs = rng.normal(size=(6, 5, 2))
    targets = rng.normal(size=(6, 5, 4))
    targets[rng.random(targets.shape) < 0.3] = np.nan

    def loss(candidate_weights):
        return np.nanmean((network.predict(candidate_weights, inputs) - targets) ** 2)

    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.gradient(weights, inputs, targets), numerical_grad, atol=1e-7
    )


def test_bulk_window_encoding_matches_per_batch_encoding():
    rng = np.random.default_rng(0)
    aqi = rng.uniform(1, 5, (sequence.ENCODED_WINDOWS + 40, sequence.WINDOW_HOURS))
    aqi[rng.random(aqi.shape) < 0.3] = np.nan
    windows = pa.record_batch(
        {"start": np.arange(len(aqi)), "hourly": matrix_to_list_array(aqi)}
    )
    offsets = range(0, len(aqi), sequence.BATCH_WINDOWS)
    for offset, batch in zip(
        offsets, sequence._iter_training_batches([windows]), strict=True
    ):
        np.testing.assert_equal(
            batch,
            sequence._build_examples(windows.slice(offset, sequence.BATCH_WINDOWS)),
        )


def test_lstm_learns_daily_cycle_despite_missing_values(spark):
    cycle = [
        3 + math.sin(hour * math.tau / 24) if hour % 11 else None for hour in range(720)
    ]
    rows = [
        row for city in range(30) for row in hourly(cycle[: 720 - city], f"city {city}")
    ] + hourly([2.0], "lone")
    result = to_pandas_frame(
        sequence.fit_and_forecast(build_real_series(readings(spark, rows)))
    )
    assert list(result.query("city == 'lone'").sort_values("step")["timestamp"]) == [
        at(h) for h in range(1, 73)
    ]
    baseline_rmse = math.sqrt(0.5)
    assert result["holdout_rmse"].max() < baseline_rmse / 2
