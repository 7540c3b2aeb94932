"""An LSTM that forecasts a city's next 72 hours of AQI in one pass from its hourly history.

Spark splits each city's hourly series into fixed-length sliding windows, so examples have the same shape
regardless of series length. Training uses data-parallel local SGD (Stich, arXiv:1805.09767): in each epoch,
every task updates the shared weights on its own partition, and Spark averages the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from airshed.errors import NoDataError
from airshed.functions import clock
from airshed.functions.scales import INDEX_RANGE, clamp_index
from airshed.models.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    repartition_across_cores,
)
from airshed.models.forecast import HORIZON_HOURS
from airshed.models.lstm import Lstm
from airshed.operators.hourly import hourly_means
from airshed.operators.scoring import root_mean_square
from airshed.operators.series import Series
from airshed.session import materialize

# The context is the network's input. A training window spans context plus horizon, and one starts every stride.
CONTEXT_HOURS = 48
STRIDE_HOURS = 24
WINDOW_HOURS = CONTEXT_HOURS + HORIZON_HOURS

NETWORK = Lstm(inputs=5, hidden=16, outputs=HORIZON_HOURS)
EPOCHS = 8
BATCH_WINDOWS = 32
LEARNING_RATE = 0.01
SEED = 42

# Encode windows in chunks of several mini-batches, which uses about 15 MB.
ENCODED_WINDOWS = 16 * BATCH_WINDOWS


@dataclass(frozen=True, eq=False)
class SequenceModel:
    """The trained weights of :data:`NETWORK`."""

    weights: np.ndarray

    @classmethod
    def fit(cls, hourly_df: DataFrame, epochs: int = EPOCHS) -> "SequenceModel":
        """Train on all ``(city, hour, aqi)`` rows, where ``hour`` is hours since the Unix epoch."""
        latest_start = col("hour") - pmod(col("hour") + F.hash("city"), STRIDE_HOURS)
        starts = sequence(
            latest_start, col("hour") - WINDOW_HOURS + 1, lit(-STRIDE_HOURS)
        )
        windows = _build_windows(
            hourly_df.withColumn("start", explode(starts)), WINDOW_HOURS
        )
        examples = materialize(
            repartition_across_cores(windows, "city", "start").sortWithinPartitions(
                xxhash64("city", "start")
            )
        )
        if examples.isEmpty():
            raise NoDataError("there are no hours to train on")
        weights = NETWORK.initial_weights(SEED)
        for epoch in range(epochs):
            weights = _train_epoch(
                examples, weights, LEARNING_RATE * (1 - epoch / epochs)
            )
        return cls(weights)

    def forecast(self, hourly_df: DataFrame) -> DataFrame:
        """Forecast the 72 hours after each city's ``origin``, an epoch hour required on every input row."""
        context_df = hourly_df.withColumn("start", col("origin") - CONTEXT_HOURS + 1)
        windows = _build_windows(
            context_df.filter("hour BETWEEN start AND origin"), CONTEXT_HOURS
        )
        weights = self.weights

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs, running_mean = _encode_windows(batch)
                predictions = np.clip(
                    running_mean[-1] + NETWORK.predict(weights, inputs)[-1],
                    *INDEX_RANGE,
                )
                yield batch.append_column("path", matrix_to_list_array(predictions))

        forecast_df = windows.mapInArrow(
            predict_partition,
            "city string, start bigint, hourly array<double>, path array<double>",
        )
        return forecast_df.selectExpr(
            "*", "posexplode(path) AS (place, aqi)"
        ).selectExpr(
            "city",
            "place + 1 AS step",
            f"start + {CONTEXT_HOURS} + place AS hour",
            "aqi",
            "element_at(hourly, -1) AS last_value",
        )


def fit_and_forecast(real_series: Series, epochs: int = EPOCHS) -> DataFrame:
    """Train the network and forecast the 72 hours after each city's latest hour, with holdout metrics.

    Each city's last 72 hours are held out from training. ``holdout_rmse`` is the error across all cities of
    forecasting them from the preceding hours, and ``last_value_rmse`` is that of a persistence baseline.
    """
    hourly_columns = {
        "hour": clock.epoch_hour("timestamp"),
        "aqi": clamp_index(col("aqi")),
    }
    with_cutoffs = (
        real_series.transform(lambda df: hourly_means(df).withColumns(hourly_columns))
        .with_totals({"newest": "max(hour)"})
        .with_totals(
            {"last_trained": f"max(if(hour <= newest - {HORIZON_HOURS}, hour, NULL))"}
        )
    )
    hourly_df = materialize(
        with_cutoffs.rows().select("city", "hour", "aqi", "newest", "last_trained")
    )
    model = SequenceModel.fit(hourly_df.filter("hour <= last_trained"), epochs)

    actuals = hourly_df.selectExpr("city", "hour", "aqi AS actual")
    backtest_df = model.forecast(
        hourly_df.withColumn("origin", col("last_trained"))
    ).join(actuals, ["city", "hour"])
    metrics = backtest_df.agg(
        _rmse("aqi").alias("holdout_rmse"), _rmse("last_value").alias("last_value_rmse")
    ).first()
    metric_columns = (
        lit(value).cast("double").alias(name)
        for name, value in metrics.asDict().items()
    )
    forecast_df = model.forecast(hourly_df.withColumn("origin", col("newest")))
    return forecast_df.select(
        "city",
        "step",
        clock.from_epoch_hour(col("hour")).alias("timestamp"),
        "aqi",
        *metric_columns,
    )


def _rmse(forecast_column: str) -> Column:
    return root_mean_square(col("actual") - col(forecast_column))


def _build_windows(hourly_df: DataFrame, length: int) -> DataFrame:
    """Collect ``length`` consecutive hourly AQI values per city and ``start``, with null for missing hours."""
    aqi_by_offset_sql = "map_from_entries(collect_list((hour - start, aqi)))"
    hourly_sql = (
        f"transform(sequence(0L, {length - 1}), place -> try_element_at(known, place))"
    )
    # Bind the map to a lambda variable. As a column, Spark would inline it and rebuild it for every hour.
    return hourly_df.groupBy("city", "start").agg(
        expr(
            f"transform(array({aqi_by_offset_sql}), known -> {hourly_sql})[0] AS hourly"
        )
    )


def _train_epoch(
    examples: DataFrame, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train for one epoch and return the mean of the per-partition weights, weighted by step count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        updated_weights, steps = NETWORK.train(
            weights, _iter_training_batches(batches), learning_rate
        )
        yield pa.record_batch(
            {
                "weights": matrix_to_list_array(updated_weights[None]),
                "steps": [float(steps)],
            }
        )

    results = examples.mapInArrow(
        train_partition, "weights array<double>, steps double"
    )
    (mean,) = results.select(
        Summarizer.mean(array_to_vector(col("weights")), col("steps"))
    ).first()
    return mean.toArray()


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ENCODED_WINDOWS):
            inputs, targets = _build_examples(batch.slice(start, ENCODED_WINDOWS))
            for offset in range(0, inputs.shape[1], BATCH_WINDOWS):
                yield inputs[:, offset : offset + BATCH_WINDOWS], targets[
                    :, offset : offset + BATCH_WINDOWS
                ]


def _encode_windows(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the network inputs and the running mean AQI, which is added back to the network's outputs.

    The input channels are the AQI's deviation from the running mean, the centred running mean, a mask of
    observed hours, and a sine/cosine encoding of the hour of day.
    """
    aqi = list_array_to_matrix(windows["hourly"])[:, :CONTEXT_HOURS].T
    is_observed = np.isfinite(aqi)
    n_observed = is_observed.cumsum(axis=0)
    running_mean = np.nancumsum(aqi, axis=0) / np.where(
        n_observed > 0, n_observed, np.nan
    )
    angle = (
        (windows["start"].to_numpy() + np.arange(CONTEXT_HOURS)[:, None])
        * 2
        * np.pi
        / 24
    )
    channels = [
        aqi - running_mean,
        running_mean - np.mean(INDEX_RANGE),
        is_observed,
        np.sin(angle),
        np.cos(angle),
    ]
    return np.nan_to_num(np.stack(channels, axis=2)), running_mean[:, :, None]


def _build_examples(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Build inputs and targets. Each context hour's target is the next 72 hours minus the running mean."""
    inputs, running_mean = _encode_windows(windows)
    future_aqi = sliding_window_view(
        list_array_to_matrix(windows["hourly"])[:, 1:], HORIZON_HOURS, axis=1
    )
    return inputs, np.subtract(future_aqi.transpose(1, 0, 2), running_mean, order="C")
