"""Exact Shapley values of a tree ensemble for a batch of rows.

Uses the path-dependent TreeSHAP value function of Lundberg, Erion and Lee (arXiv:1802.03888): splits on
features in the coalition follow the row, and other splits average both children weighted by cover. This
decomposes into a sum over leaves, where each feature on a leaf's path contributes one factor. Inside the
coalition the factor is ``on_path``: 1 if the row meets all the path's conditions on the feature, otherwise 0.
Outside it the factor is ``share``, the cover fraction (the fraction of training rows that met them). For a
single leaf, the Shapley value of feature i is

    leaf value * (on_path_i - share_i) * integral_0^1 prod_{j != i} (t * on_path_j + (1 - t) * share_j) dt

The integrand is a polynomial, so Gauss-Legendre quadrature evaluates it exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airshed.models.bundle import Trees


class _Leaf(NamedTuple):
    """A leaf's weighted value, with the interval (low, high] and cover fraction of each feature on its path."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def expected_output(trees: Trees) -> float:
    """Return the SHAP base value (empty coalition): the ensemble's mean output over its training rows."""
    nodes = np.arange(len(trees.value))
    is_leaf = trees.children[:, 0] == nodes
    node_roots = trees.roots[np.searchsorted(trees.roots, nodes, side="right") - 1]
    return float(np.sum((trees.value * trees.cover / trees.cover[node_roots])[is_leaf]))


def shapley_values(trees: Trees, scaled_features: np.ndarray) -> np.ndarray:
    """Compute a Shapley value for each row and feature. Features that no tree splits on get 0."""
    by_feature = np.ascontiguousarray(scaled_features.T)
    totals = np.zeros_like(by_feature)
    quadrature_rules = [
        np.polynomial.legendre.leggauss(n_features // 2 + 1)
        for n_features in range(len(by_feature) + 1)
    ]
    for leaf in _leaves(trees):
        n_features, values = len(leaf.features), by_feature[leaf.features]
        on_path = (values > leaf.low) & (values <= leaf.high)
        if 2**n_features < len(scaled_features):
            # There are fewer possible on_path patterns than rows, so precompute a lookup table indexed by bitmask.
            bits = (
                1 << np.arange(n_features, dtype=np.min_scalar_type(2**n_features))
            )[:, None]
            lookup_table = _leaf_shapley_values(
                leaf,
                (np.arange(2**n_features) & bits) > 0,
                quadrature_rules[n_features],
            )
            contributions = lookup_table.take(
                np.bitwise_or.reduce(on_path * bits), axis=1
            )
        else:
            contributions = _leaf_shapley_values(
                leaf, on_path, quadrature_rules[n_features]
            )
        for feature, contribution in zip(leaf.features, contributions):
            totals[feature] += contribution
    return totals.T


def _leaf_shapley_values(
    leaf: _Leaf, on_path: np.ndarray, quadrature_rule: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the Shapley values for one leaf. ``on_path`` has shape (path features, samples)."""
    points = (quadrature_rule[0][:, None, None] + 1) / 2
    weights = quadrature_rule[1][:, None, None] / 2
    factors = points * on_path + (1 - points) * leaf.share
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.where(
        factors == 0, 1, factors
    )
    return (
        leaf.value
        * (on_path - leaf.share)
        * (weights * leave_one_out_products).sum(axis=0)
    )


def _leaves(trees: Trees) -> Iterator[_Leaf]:
    """Yield each non-root leaf. Repeated splits on a feature narrow its interval and multiply its cover fraction."""
    stack = [(root, {}) for root in trees.roots]
    while stack:
        node, path = stack.pop()
        right, left = trees.children[node]
        if left != node:
            feature = trees.feature[node]
            threshold = trees.threshold[node]
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            share_per_row = share / max(trees.cover[node], 1)
            stack.append(
                (
                    left,
                    path
                    | {
                        feature: (
                            low,
                            min(high, threshold),
                            share_per_row * trees.cover[left],
                        )
                    },
                )
            )
            stack.append(
                (
                    right,
                    path
                    | {
                        feature: (
                            max(low, threshold),
                            high,
                            share_per_row * trees.cover[right],
                        )
                    },
                )
            )
        elif path:
            yield _Leaf(
                trees.value[node],
                np.array(list(path)),
                *np.array(list(path.values())).T[:, :, None]
            )
