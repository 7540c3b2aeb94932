"""Feature engineering queries over the readings."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.errors import NoDataError
from airshed.jobs.features import refresh_features
from airshed.models.learners import split_train_test
from airshed.models.scaler import Scaler
from airshed.operators import features, hourly, observations
from airshed.operators.features import (
    SERVING_FEATURE_SPEC,
    WIDE_FEATURE_SPEC,
    WindowFeatureSpec,
)
from airshed.plans.views import load_all_series, load_current_rows, load_real_series
from airshed.schema import KEY, MEASURES
from airshed.session import materialize
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace

# Ingestion-time cutoffs that split the readings into an initial load and two incremental batches.
INCREMENT_CUTS = (datetime(2025, 2, 20, tzinfo=UTC), datetime(2025, 2, 26, tzinfo=UTC))


def observation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert current readings to 21-column observations with calendar features and two derived measures."""
    return observations.to_observations(load_current_rows(spark, data_dir))


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features for each reading in its city's local time."""
    keys_df = read_input(spark, data_dir, "readings").select(*KEY).distinct()
    return observations.add_local_calendar(
        keys_df, read_input(spark, data_dir, "sites")
    )


def derived_feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variants of the PM2.5/PM10 ratio and the temperature-humidity interaction."""
    return observations.compare_derived_variants(load_current_rows(spark, data_dir))


def real_rows_with_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rows for training, dropping placeholders unless a city has fewer than 50 real readings."""
    training_series = observations.drop_placeholders_if_enough_rows(
        load_all_series(spark, data_dir)
    )
    return training_series.rows().select(*KEY, *MEASURES, "n_real")


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's real readings to hourly means, adding a row for each missing hour in between."""
    return (
        load_real_series(spark, data_dir)
        .transform(hourly.hourly_means)
        .transform(hourly.with_empty_hours)
        .rows()
    )


def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics of hourly AQI over time-based rather than row-based windows."""
    return (
        load_real_series(spark, data_dir)
        .transform(hourly.hourly_means)
        .transform(hourly.clock_windows)
        .rows()
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag each measure by 1, 3, 6, 12 and 24 real readings."""
    return _build_window_features(
        spark, data_dir, replace(WIDE_FEATURE_SPEC, windows=())
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's rolling mean and sample standard deviation over 3, 6, 12 and 24 real readings."""
    return _build_window_features(spark, data_dir, replace(WIDE_FEATURE_SPEC, lags=()))


def rolling_mean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling means used for serving, before imputation. Incomplete windows yield null."""
    return _build_window_features(
        spark, data_dir, replace(SERVING_FEATURE_SPEC, lags=())
    )


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percentage change in AQI between consecutive rows."""
    return features.compute_aqi_changes(load_all_series(spark, data_dir))


def fill_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each measure using both the training and the serving strategy, for comparison."""
    return features.compare_fills(load_all_series(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of all lag, rolling and change features, forward- and backward-filled."""
    return features.build_training_features(load_all_series(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 34 model features for each real reading, without lookahead."""
    return features.serving_features(load_real_series(spark, data_dir)).rows()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 34 model features, with the latest 20% of each city's rows as the test split."""
    return features.design_matrix(load_all_series(spark, data_dir)).drop(
        "position", "length"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the design matrix with training-set statistics and save them. Empty if there are no training rows."""
    design_df = materialize(design_matrix(spark, data_dir))
    train_df, _ = split_train_test(design_df)
    try:
        scaler = Scaler.fit(train_df)
    except NoDataError:
        return train_df
    Workspace.scratch(spark).write_reports({"scaler": scaler.to_frame(spark)})
    return scaler.transform(design_df)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all readings as an initial load and two incremental batches, and return the stored serving features."""
    workspace = Workspace.scratch(spark)
    readings_df = read_input(spark, data_dir, "readings")
    ingested_at, (first_cutoff, second_cutoff) = col("ingested_at"), INCREMENT_CUTS
    refresh_features(workspace, readings_df.filter(ingested_at < first_cutoff))
    refresh_features(
        workspace,
        readings_df.filter(
            (ingested_at >= first_cutoff) & (ingested_at < second_cutoff)
        ),
    )
    return refresh_features(
        workspace, readings_df.filter(ingested_at >= second_cutoff)
    ).read()


def _build_window_features(
    spark: SparkSession, data_dir: str, history: WindowFeatureSpec
) -> DataFrame:
    series = load_real_series(spark, data_dir)
    return (
        features.add_window_features(series, history)
        .rows()
        .drop(*(c for c in series.columns if c not in KEY))
    )
