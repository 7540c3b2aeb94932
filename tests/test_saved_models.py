"""Tests for saved model predictions, forecasts and explanations against brute-force references."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from airshed.functions.scales import CATEGORIES
from airshed.models import bundle, explain
from airshed.models.bundle import SavedModels
from airshed.models.shapley import expected_output, shapley_values
from airshed.plans import evaluation
from airshed.plans.datasets_sql import HISTORY_MERGE
from airshed.plans.features_sql import DESIGN_MATRIX, SERVING_FEATURES
from tests.brute_force import PlainModel, expected_tree_output
from tests.support import assert_same_rows, to_pandas_frame, rmse, run_sql, table


@pytest.fixture(scope="module")
def models(tables):
    return PlainModel.read_all(tables)


@pytest.fixture(scope="module")
def best(models):
    return next(iter(models.values()))


@pytest.fixture(scope="module")
def serving(tables):
    return to_pandas_frame(run_sql(SERVING_FEATURES, tables)).sort_values("timestamp")


@pytest.fixture(scope="module")
def expected_forecast(best, serving):
    rows = [
        {
            "city": latest_row["city"],
            "step": step,
            "timestamp": latest_row["timestamp"] + timedelta(hours=step),
            "aqi": round(aqi, 2),
            **CATEGORIES[
                np.searchsorted([50, 100, 150, 200, 300], round(to_epa(aqi), 1))
            ]._asdict(),
        }
        for latest_row in newest(serving)
        for step, aqi in enumerate(best.forecast(latest_row), start=1)
    ]
    return pd.DataFrame(rows)


def newest(features):
    return features.sort_values("timestamp").groupby("city").tail(1).to_dict("records")


def to_epa(aqi):
    return np.interp(aqi, [1, 2, 3, 4, 5], [25, 75, 125, 175, 250])


def build_random_tree(rng, tree_id, depth):
    """Build a random tree over four of five features, allowing repeated split features and zero-cover leaves."""
    tree = {
        name: []
        for name in (
            "split_feature",
            "threshold",
            "left_child",
            "right_child",
            "node_value",
            "cover",
        )
    }

    def build_subtree(remaining_depth, cover):
        node = len(tree["cover"])
        for column, value in zip(
            tree.values(), (-1, float(rng.integers(-1, 2)), -1, -1, rng.normal(), cover)
        ):
            column.append(value)
        if remaining_depth and cover:
            left_cover = int(rng.integers(0, cover + 1))
            tree["split_feature"][node] = int(rng.integers(4))
            tree["left_child"][node] = build_subtree(remaining_depth - 1, left_cover)
            tree["right_child"][node] = build_subtree(
                remaining_depth - 1, cover - left_cover
            )
        return node

    build_subtree(depth, 40)
    return {
        **tree,
        "gain": tree["node_value"],
        "tree_id": tree_id,
        "model": "toy",
        "weight": rng.random(),
    }


@pytest.mark.parametrize("n_rows", [1, 60])
def test_shapley_values_match_brute_force(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    trees = [build_random_tree(rng, depth, depth) for depth in range(7)]
    bundle_row = {
        "model": "toy",
        "kind": "boosted",
        "rmse": 1.0,
        "base_value": 0.0,
        "feature_names": list("abcde"),
    }
    bundle_row |= {
        "scaler_mean": [1.0] * 5,
        "scaler_scale": [2.0] * 5,
        "coefficients": [],
    }
    model = SavedModels(
        table(spark, "model_bundles", [bundle_row]), table(spark, "model_trees", trees)
    ).load()
    reference_model = PlainModel(bundle_row, trees)

    features = rng.integers(-3, 5, (n_rows, 5)).astype(float)
    rows = [dict(zip("abcde", row)) for row in features]
    expected = [reference_model.shapley_values(row) for row in rows]
    np.testing.assert_allclose(
        shapley_values(model.trees, model.scale(features)), expected, atol=1e-12
    )
    np.testing.assert_allclose(
        model.predict(features),
        [reference_model.predict(row) for row in rows],
        atol=1e-12,
    )
    assert expected_output(model.trees) == pytest.approx(
        sum(tree["weight"] * expected_tree_output(tree, [], ()) for tree in trees)
    )


def test_splitting_trees_into_blocks_preserves_attributions(
    spark, small_tables, monkeypatch
):
    expected = to_pandas_frame(evaluation.tree_shap(spark, small_tables))
    monkeypatch.setattr(explain, "BLOCK_NODES", 300)
    assert_same_rows(evaluation.tree_shap(spark, small_tables), expected)
