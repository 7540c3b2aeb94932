"""Brute-force, row-at-a-time reference implementations of the library's model computations."""

import math
from datetime import timedelta
from itertools import combinations

import pyarrow.parquet as pq


class PlainModel:
    """Pure-Python model built from a ``model_bundles`` row and its ``model_trees`` rows."""

    def __init__(self, bundle: dict, trees: list[dict]):
        self.bundle = bundle
        self.trees = [tree for tree in trees if tree["model"] == bundle["model"]]

    @classmethod
    def read_all(cls, model_dir: str) -> dict[str, "PlainModel"]:
        """Load the saved models, keyed by name and ordered by ascending RMSE."""
        bundles, trees = (
            pq.read_table(f"{model_dir}/model_{name}.parquet").to_pylist()
            for name in ("bundles", "trees")
        )
        return {
            b["model"]: cls(b, trees)
            for b in sorted(bundles, key=lambda b: (b["rmse"], b["model"]))
        }

    def scaled(self, row: dict) -> list[float]:
        scaler = zip(
            self.bundle["feature_names"],
            self.bundle["scaler_mean"],
            self.bundle["scaler_scale"],
        )
        return [(row[name] - mean) / scale for name, mean, scale in scaler]

    def predict(self, row: dict) -> float:
        x = self.scaled(row)
        linear_term = sum(
            coefficient * value
            for coefficient, value in zip(self.bundle["coefficients"], x)
        )
        known_features = range(len(x))
        return (
            self.bundle["base_value"]
            + linear_term
            + sum(
                tree["weight"] * expected_tree_output(tree, x, known_features)
                for tree in self.trees
            )
        )

    def shapley_values(self, row: dict) -> list[float]:
        """Compute exact Shapley values by enumerating every coalition of the features each tree uses."""
        x = self.scaled(row)
        contributions = [0.0] * len(x)
        for tree in self.trees:
            split_features = {
                feature for feature in tree["split_feature"] if feature >= 0
            }
            for feature in split_features:
                for size in range(len(split_features)):
                    weight = tree["weight"] / (
                        len(split_features) * math.comb(len(split_features) - 1, size)
                    )
                    for coalition in combinations(split_features - {feature}, size):
                        contributions[feature] += weight * (
                            expected_tree_output(tree, x, {*coalition, feature})
                            - expected_tree_output(tree, x, coalition)
                        )
        return contributions

    def forecast(self, seed: dict, history: list[float] | None = None) -> list[float]:
        """Recursively forecast 72 hourly steps from the ``seed`` feature row.

        If the city's ``history`` is given, lag features come from that history extended with the predictions.
        """
        row = dict(seed)
        previous_aqi = seed["aqi"]
        predictions = []
        for step in range(1, 73):
            timestamp = seed["timestamp"] + timedelta(hours=step)
            row |= {
                "hour": timestamp.hour,
                "day_of_week": timestamp.weekday(),
                "month": timestamp.month,
            }
            row |= {
                "is_weekend": timestamp.weekday() > 4,
                "is_rush_hour": 7 <= timestamp.hour <= 9 or 17 <= timestamp.hour <= 19,
            }
            predictions.append(min(max(self.predict(row), 1.0), 5.0))
            if history is None:
                row |= {
                    "aqi_lag_1": predictions[-1],
                    "aqi_lag_3": previous_aqi,
                    "aqi_lag_6": previous_aqi,
                }
                previous_aqi = predictions[-1]
            else:
                row |= {
                    f"aqi_lag_{lag}": ([0.0] * 6 + history + predictions)[-lag]
                    for lag in (1, 3, 6)
                }
        return predictions


def expected_tree_output(
    tree: dict, x: list[float], known_features, node: int = 0
) -> float:
    """Return the tree's expected output given ``known_features``. Other splits weight their children by cover."""
    feature = tree["split_feature"][node]
    children = (tree["left_child"][node], tree["right_child"][node])
    if feature < 0:
        return tree["node_value"][node]
    if feature in known_features:
        return expected_tree_output(
            tree,
            x,
            known_features,
            children[0] if x[feature] <= tree["threshold"][node] else children[1],
        )
    return (
        sum(
            tree["cover"][child] * expected_tree_output(tree, x, known_features, child)
            for child in children
        )
        / tree["cover"][node]
    )
