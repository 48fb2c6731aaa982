"""In-memory gradient boosting for one instrument's rows within a single task.

Spark ML cannot fit a model per group. This module runs the same algorithm as its ``GBTClassifier`` on the same bins,
so with the tie-breaking in ``models.ties`` both implementations produce the same trees for an instrument.
"""

import numpy as np

from tickertone.models.binning import Binning
from tickertone.models.boosting import (
    MIN_SPLIT_GAIN,
    BoostingSettings,
    FittedNode,
    to_model,
)
from tickertone.models.ties import compute_node_bounds, canonicalize_splits
from tickertone.models.trees import ROOT, FeatureValues, TreeModel, logistic


def fit_arrays(
    values: FeatureValues,
    labels: np.ndarray,
    settings: BoostingSettings,
    tie_weights: np.ndarray | None = None,
) -> TreeModel:
    """Fit boosted trees sequentially, recomputing the targets (negative gradients of the loss) after each tree."""
    binning = Binning.of_arrays(values, settings.bins)
    bins = binning.apply(values)
    weights = np.ones(len(labels)) if tie_weights is None else tie_weights
    order = np.lexsort([weights, labels, *bins.T])
    grower = _TreeGrower(bins[order], weights[order], settings)
    labels = labels[order]

    trees = []
    half_margins = 0.0
    targets = 2.0 * labels - 1
    for tree_no in range(1, settings.trees + 1):
        tree, predictions = grower.grow(targets)
        trees.append(tree)
        half_margins += settings.step_size(tree_no) * predictions
        targets = 4 * (labels - logistic(2 * half_margins))
    return to_model(
        (
            trees
            if tie_weights is None
            else canonicalize_splits(trees, compute_node_bounds(trees, bins))
        ),
        binning,
        settings,
    )


class _TreeGrower:
    """Grows least-squares regression trees with thresholds at the midpoints between observed bins."""

    def __init__(
        self, bins: np.ndarray, weights: np.ndarray, settings: BoostingSettings
    ):
        self._levels, level_indices = zip(
            *(np.unique(column, return_inverse=True) for column in bins.T)
        )
        self._shape = len(self._levels), max(map(len, self._levels))
        self._cells = (
            np.stack(level_indices, axis=1) + np.arange(self._shape[0]) * self._shape[1]
        )
        self._weights, self._settings = weights, settings

    def grow(self, targets: np.ndarray) -> tuple[dict[int, FittedNode], np.ndarray]:
        tree = {}
        predictions = np.empty(len(targets))
        stack = [(ROOT, np.arange(len(targets)))]
        while stack:
            node_id, indices = stack.pop()
            weights = self._weights[indices]
            can_split = node_id < 2**self._settings.depth
            tree[node_id] = node = FittedNode(
                len(indices), float(weights @ targets[indices] / weights.sum())
            )
            cell = (
                self._best_cell(
                    self._cells[indices], weights, targets[indices] - node.mean
                )
                if can_split
                else None
            )
            if cell is None:
                predictions[indices] = node.mean
                continue
            column, level_index = divmod(cell, self._shape[1])
            tree[node_id] = node._replace(
                column=column,
                threshold=self._levels[column][level_index : level_index + 2].mean(),
            )
            left_mask = self._cells[indices, column] <= cell
            stack += (2 * node_id, indices[left_mask]), (
                2 * node_id + 1,
                indices[~left_mask],
            )
        return tree, predictions

    def _best_cell(
        self, cells: np.ndarray, weights: np.ndarray, residuals: np.ndarray
    ) -> int | None:
        """Return the last histogram cell left of the first split with maximum variance reduction, or None if none qualifies."""
        (num_rows, num_columns), total_weight = cells.shape, weights.sum()
        left_counts, left_weights, left_sums = (
            np.bincount(cells.ravel(), cell_weights, self._shape[0] * self._shape[1])
            .reshape(self._shape)
            .cumsum(axis=1)
            for cell_weights in (
                None,
                weights.repeat(num_columns),
                (weights * residuals).repeat(num_columns),
            )
        )
        is_valid = (
            np.minimum(left_counts, num_rows - left_counts)
            >= self._settings.min_leaf_rows
        )
        gains = np.divide(
            left_sums**2,
            left_weights * (total_weight - left_weights),
            out=np.zeros(self._shape),
            where=is_valid,
        )
        return int(gains.argmax()) if gains.max() >= MIN_SPLIT_GAIN else None
