"""Tests for histogram-based tree training, compared with exhaustive search and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from airshed.models import learners
from airshed.schema import MODEL_FEATURES

FEATURE_NAMES = list(MODEL_FEATURES[:3])


@pytest.fixture(scope="module")
def examples():
    """Generate synthetic training data with low-cardinality features so that binning is lossless."""
    rng, n_rows = np.random.default_rng(0), 6_000
    features_pdf = pd.DataFrame(
        rng.integers(20, size=(n_rows, len(MODEL_FEATURES))),
        columns=MODEL_FEATURES,
        dtype=float,
    )
    x1, x2, x3 = features_pdf[FEATURE_NAMES].to_numpy().T
    labels = np.sin(x1) + x2 * x3 / 100 + rng.normal(0, 0.3, n_rows)
    return features_pdf.assign(
        aqi=labels,
        city="A",
        timestamp=pd.date_range("2025-01-01", periods=n_rows, freq="h", tz="UTC"),
    )


@pytest.fixture(scope="module")
def rows(spark, examples):
    return spark.createDataFrame(examples).coalesce(2).localCheckpoint()


def compute_split_gain(labels, left_mask):
    left = labels[left_mask]
    right = labels[~left_mask]
    return (
        labels.var() * len(labels) - left.var() * len(left) - right.var() * len(right)
    )


def test_forest_trained_on_single_row_or_constant_label_predicts_that_label(rows):
    constant_label_df = rows.withColumn("aqi", lit(0.1))
    for train_df in (constant_label_df, constant_label_df.limit(1)):
        predictions_df = learners.fit(train_df, ["random_forest"]).predict(
            rows.limit(3)
        )
        assert [row["prediction"] for row in predictions_df.collect()] == [0.1] * 3
