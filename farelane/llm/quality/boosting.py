"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``min_weight`` is the minimum sum of Hessians in a leaf."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 256
    shrinkage: float = 1.0
    min_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in parallel node arrays. Leaves point to themselves, so every traversal takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities from the summed leaf values, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingConfig,
) -> Forest:
    """Fit the ensemble with Newton steps on the logistic loss. With no training rows, it always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, directions, settings)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        predictions = _logistic(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            predictions - labels, predictions * (1 - predictions)
        )
    return Forest(
        *map(np.array, zip(*builder.nodes, strict=True)),
        np.array(roots),
        settings.depth,
        bias
    )


@dataclass(frozen=True)
class _Split:
    gain: float
    feature: int
    last_bin: int
    middle: float


class _TreeBuilder:
    """Grows trees from histograms and appends their nodes as (feature, threshold, left, right, value)."""

    def __init__(
        self, features: np.ndarray, directions: Sequence[int], settings: BoostingConfig
    ):
        self.directions = directions
        self.settings = settings
        self.edges = [_bin_edges(column, settings.bins) for column in features.T]
        self.binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T, strict=True)
        ]
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each training row."""
        leaf_values = np.zeros(len(gradients))
        self._grow(
            np.arange(len(gradients)),
            np.stack([gradients, hessians]),
            (-np.inf, np.inf),
            0,
            leaf_values,
        )
        return leaf_values

    def _grow(
        self,
        row_ids: np.ndarray,
        derivatives: np.ndarray,
        bounds: tuple[float, float],
        depth: int,
        leaf_values: np.ndarray,
    ) -> int:
        node = len(self.nodes)
        value = self.settings.learning_rate * float(
            self._best_value(derivatives.sum(axis=1), bounds)
        )
        self.nodes.append((0, np.inf, node, node, value))
        split = (
            self._best_split(row_ids, derivatives, bounds)
            if depth < self.settings.depth
            else None
        )
        if split is None:
            leaf_values[row_ids] = value
            return node
        # Enforce monotonicity by bounding both subtrees of a constrained split at the midpoint of its child values.
        below = (bounds[0], split.middle)
        above = (split.middle, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (below, above), -1: (above, below)}[
            self.directions[split.feature]
        ]
        goes_left = self.binned[split.feature][row_ids] <= split.last_bin
        left, right = (
            self._grow(
                row_ids[mask],
                derivatives[:, mask],
                subtree_bounds,
                depth + 1,
                leaf_values,
            )
            for mask, subtree_bounds in zip(
                (goes_left, ~goes_left), child_bounds, strict=True
            )
        )
        self.nodes[node] = (
            split.feature,
            self.edges[split.feature][split.last_bin],
            left,
            right,
            value,
        )
        return node

    def _best_split(
        self, row_ids: np.ndarray, derivatives: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        parent_sums = derivatives.sum(axis=1)
        parent_loss = self._loss(parent_sums, self._best_value(parent_sums, bounds))
        splits = []
        for feature, (edges, direction) in enumerate(
            zip(self.edges, self.directions, strict=True)
        ):
            bins = self.binned[feature][row_ids]
            histograms = np.stack(
                [np.bincount(bins, weights, len(edges) + 1) for weights in derivatives]
            )
            left_sums = histograms.cumsum(axis=1)[:, :-1]
            right_sums = parent_sums[:, None] - left_sums
            left_value = self._best_value(left_sums, bounds)
            right_value = self._best_value(right_sums, bounds)
            gains = (
                parent_loss
                - self._loss(left_sums, left_value)
                - self._loss(right_sums, right_value)
            )
            meets_min_weight = (
                np.minimum(left_sums[1], right_sums[1]) >= self.settings.min_weight
            )
            gains = np.where(
                meets_min_weight & (direction * (right_value - left_value) >= 0),
                gains,
                0,
            )
            if gains.max(initial=0) > 1e-9:
                # Empty bins produce tied gains; pick the middle one for the widest margin.
                tied_bins = np.flatnonzero(gains == gains.max())
                best_bin = int(tied_bins[len(tied_bins) // 2])
                splits.append(
                    _Split(
                        gains[best_bin],
                        feature,
                        best_bin,
                        (left_value[best_bin] + right_value[best_bin]) / 2,
                    )
                )
        return max(splits, key=lambda split: split.gain, default=None)

    def _best_value(self, sums: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
        return np.clip(-sums[0] / (sums[1] + self.settings.shrinkage), *bounds)

    def _loss(self, sums: np.ndarray, value: np.ndarray) -> np.ndarray:
        return sums[0] * value + (sums[1] + self.settings.shrinkage) * value**2 / 2


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile-based bin edges, each at the midpoint of two adjacent distinct values."""
    unique_values = np.unique(column)
    if len(unique_values) < 2:
        return np.empty(0)
    lower_indices = np.searchsorted(
        unique_values, np.quantile(column, np.linspace(0, 1, n_bins), method="lower")
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(unique_values) - 2))
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
