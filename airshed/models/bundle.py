"""Saved model bundles: feature order, scaler, and linear coefficients or regression trees.

Models are stored in two tables: ``model_bundles`` (one row per model) and ``model_trees`` (one row per
tree). Loading a model converts it to arrays that tasks use for vectorized batch inference.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from airshed.errors import ModelTooLargeError, NotFound
from airshed.sources.inputs import read_input

# Loaded models are sent to every executor, so they are processed in groups of bounded size.
# A single model may exceed the group limit, up to MAX_NODES (about 400 MB). That is above the largest ensemble
# the library can train: 100 full trees of depth 15.
GROUP_MODELS = 1_000
GROUP_NODES = 2_000_000
MAX_NODES = 8_000_000

# All trees are traversed at once, in blocks of this many (row, tree) pairs so that each block fits in CPU cache.
_BLOCK_CELLS = 32_768


@dataclass(frozen=True, eq=False)
class Trees:
    """A tree ensemble stored as flat node arrays.

    ``children[node]`` is (right, left), so the result of ``value <= threshold`` indexes the child.
    Leaves point to themselves. ``value`` is premultiplied by the tree's weight.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_rows(cls, trees: pa.Table) -> "Trees":
        """Flatten ``model_trees`` rows into arrays with ensemble-wide node indices."""

        def flatten(column: str) -> np.ndarray:
            return pc.list_flatten(trees[column]).to_numpy()

        sizes = pc.list_value_length(trees["threshold"]).to_numpy().astype(np.intp)
        roots = np.cumsum(sizes) - sizes
        local = np.column_stack([flatten("right_child"), flatten("left_child")])
        children = np.where(
            local < 0,
            np.arange(len(local))[:, None],
            local + np.repeat(roots, sizes)[:, None],
        )
        value = flatten("node_value") * np.repeat(trees["weight"].to_numpy(), sizes)
        feature = np.maximum(flatten("split_feature"), 0).astype(np.intp)
        return cls(
            roots,
            feature,
            flatten("threshold"),
            children,
            value,
            flatten("cover").astype(float),
        )

    def predict(self, scaled: np.ndarray) -> np.ndarray:
        """Return the weighted sum of leaf values for each row of scaled features."""
        totals = np.zeros(len(scaled))
        if len(self.roots):
            block = max(1, _BLOCK_CELLS // len(self.roots))
            for start in range(0, len(scaled), block):
                totals[start : start + block] = self.value[
                    self._leaves(scaled[start : start + block])
                ].sum(axis=1)
        return totals

    def blocks(self, nodes_per_block: int) -> list["Trees"]:
        """Split into blocks of whole trees with about ``nodes_per_block`` nodes each, sharing the node arrays."""
        split_indices = np.flatnonzero(np.diff(self.roots // nodes_per_block)) + 1
        return [
            replace(self, roots=roots) for roots in np.split(self.roots, split_indices)
        ]

    def _leaves(self, scaled: np.ndarray) -> np.ndarray:
        flat_features = scaled.ravel()
        children = self.children.ravel()
        row_offsets = np.arange(len(scaled))[:, None] * scaled.shape[1]
        nodes = np.tile(self.roots, (len(scaled), 1))
        while True:
            goes_left = flat_features.take(
                row_offsets + self.feature.take(nodes)
            ) <= self.threshold.take(nodes)
            next_nodes = children.take(2 * nodes + goes_left)
            if np.array_equal(next_nodes, nodes):
                return nodes
            nodes = next_nodes


@dataclass(frozen=True, eq=False)
class Model:
    """A loaded model. Its prediction is the sum of the base value, the linear term and the tree outputs."""

    name: str
    kind: str
    feature_names: tuple[str, ...]
    scaler_mean: np.ndarray
    scaler_scale: np.ndarray
    base_value: float
    coefficients: np.ndarray
    trees: Trees

    @property
    def is_linear(self) -> bool:
        """Whether this is a linear model rather than a tree ensemble."""
        return self.kind == "linear"

    @property
    def is_attributable(self) -> bool:
        """Whether SHAP values can be computed. Trees require cover, the training row count at each node."""
        return bool(np.all(self.trees.cover[self.trees.roots] > 0))

    def scale(self, features: np.ndarray) -> np.ndarray:
        """Standardise a feature matrix with columns in ``feature_names`` order."""
        return (features - self.scaler_mean) / self.scaler_scale

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict from an unscaled feature matrix with columns in ``feature_names`` order."""
        scaled = self.scale(features)
        linear_term = scaled @ self.coefficients if len(self.coefficients) else 0.0
        return self.base_value + linear_term + self.trees.predict(scaled)


@dataclass(frozen=True)
class SavedModels:
    """The bundle and tree tables for a set of saved models."""

    bundles: DataFrame
    trees: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> "SavedModels":
        """Read the saved model tables from a directory."""
        return cls(
            read_input(spark, model_dir, "model_bundles"),
            read_input(spark, model_dir, "model_trees"),
        )

    def linear(self) -> "SavedModels":
        """Filter to linear models."""
        return SavedModels(self.bundles.filter("kind = 'linear'"), self.trees)

    def ensembles(self) -> "SavedModels":
        """Filter to tree ensembles."""
        return SavedModels(self.bundles.filter("kind != 'linear'"), self.trees)

    def named(self, *names: str) -> "SavedModels":
        """Filter to models with the given names."""
        condition = col("model").isin(*names)
        return SavedModels(self.bundles.filter(condition), self.trees.filter(condition))

    def load(self, name: str | None = None) -> Model:
        """Load the named model, or by default the one with the lowest recorded RMSE, breaking ties by name."""
        candidates = self if name is None else self.named(name)
        best = candidates.bundles.orderBy("rmse", "model").take(1)
        if not best:
            raise NotFound(
                "there is no saved model" + ("" if name is None else f" named {name!r}")
            )
        (n_nodes,) = (
            self.named(best[0]["model"]).trees.agg(F.sum(size("threshold"))).first()
        )
        return self._load([best[0].asDict() | {"n_nodes": n_nodes or 0}])[0]

    def in_groups(self, func: Callable[[list[Model]], DataFrame]) -> DataFrame:
        """Load the models in groups of bounded size, apply ``func`` to each group and union the results."""
        return reduce(
            DataFrame.unionByName,
            (func(self._load(bundles)) for bundles in self._groups()),
        )

    def _groups(self) -> Iterator[list[dict[str, Any]]]:
        """Yield groups of bundles with their ``n_nodes``. Yields one empty group if there are no models."""
        node_counts = self.trees.groupBy("model").agg(
            F.sum(size("threshold")).alias("n_nodes")
        )
        group, n_nodes = [], 0
        for bundle in (
            self.bundles.join(node_counts, "model", "left")
            .fillna(0, "n_nodes")
            .toLocalIterator()
        ):
            if group and (
                len(group) == GROUP_MODELS or n_nodes + bundle["n_nodes"] > GROUP_NODES
            ):
                yield group
                group, n_nodes = [], 0
            group.append(bundle.asDict())
            n_nodes += bundle["n_nodes"]
        yield group

    def _load(self, bundles: Sequence[dict[str, Any]]) -> list[Model]:
        if (n_nodes := sum(bundle["n_nodes"] for bundle in bundles)) > MAX_NODES:
            raise ModelTooLargeError(
                f"model {bundles[0]['model']!r} has {n_nodes} nodes, over {MAX_NODES}"
            )
        trees = (
            self.named(*(bundle["model"] for bundle in bundles))
            .trees.toArrow()
            .sort_by("tree_id")
        )
        return [
            Model(
                name=bundle["model"],
                kind=bundle["kind"],
                feature_names=tuple(bundle["feature_names"]),
                scaler_mean=np.array(bundle["scaler_mean"]),
                scaler_scale=np.array(bundle["scaler_scale"]),
                base_value=bundle["base_value"],
                coefficients=np.array(bundle["coefficients"]),
                trees=Trees.from_rows(
                    trees.filter(pc.equal(trees["model"], bundle["model"]))
                ),
            )
            for bundle in bundles
        ]
