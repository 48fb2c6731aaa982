"""Distributed boosting for large datasets: one Spark job aggregates the next tree level's histograms for all fits.

This runs the same algorithm as Spark ML's ``GBTClassifier`` on the same bins, at a lower per-row cost. One histogram
per feature covers both missing-value directions. Only the smaller of two siblings is aggregated; the other is derived
by histogram subtraction from the parent. Sums use fixed-point integers and are exact, so a model is independent of
partitioning and of other fits, and ties between splits go to the first candidate.
"""

from collections.abc import Callable, Generator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickertone.models.boosting import MIN_SPLIT_GAIN, BoostingSettings, FittedNode
from tickertone.models.row_blocks import BLOCK_ROWS, Block, RowSet, row_blocks
from tickertone.models.ties import FittedTree
from tickertone.models.trees import ROOT, Node, Tree, logistic

# Updating the stored margins copies every block, so jobs between updates reapply the pending trees instead.
_JOBS_PER_UPDATE = 24
_MAX_TARGET = 4
# Histogram layers: target sums, row counts and weight sums. Unweighted fits use the row counts as weights.
_TARGETS, _ROWS, _WEIGHTS = 0, 1, -1

_BlockAggregator = Callable[[Sequence[Tree], Block], np.ndarray | int]
"""Computes partial sums over a block, given the trees not yet applied to its margins."""


class DistributedFitSpec(NamedTuple):
    """Specification of one distributed fit. ``least_gain`` enables early stopping; see ``fitting.EarlyStopping``."""

    rows: RowSet
    settings: BoostingSettings
    least_gain: float | None = None


def fit_distributed(
    labelled_df: DataFrame, specs: Sequence[DistributedFitSpec]
) -> list[list[FittedTree]]:
    """Fit the trees for each spec. Only histograms leave the executors, and their size is independent of row count."""
    boosters = [_Booster(spec) for spec in specs]
    coroutines = [booster.steps() for booster in boosters]
    aggregators = dict(enumerate(map(next, coroutines)))
    with row_blocks(labelled_df, [spec.rows for spec in specs]) as blocks:
        for job_no in count(1):
            totals = blocks.totals(
                {
                    idx: partial(agg, boosters[idx].latest)
                    for idx, agg in aggregators.items()
                }
            )
            aggregators = {
                idx: agg
                for idx, total in totals.items()
                if (agg := coroutines[idx].send(total))
            }
            if not aggregators:
                return [booster.trees for booster in boosters]
            if job_no % _JOBS_PER_UPDATE == 0 or len(aggregators) < len(totals):
                blocks.add_trees(
                    {idx: boosters[idx].hand_over() for idx in aggregators}
                )


class _Booster:
    def __init__(self, spec: DistributedFitSpec):
        self.trees: list[FittedTree] = []
        self._binning = spec.rows.binning
        self._settings = spec.settings
        self._least_gain = spec.least_gain
        # Fixed-point scale: per-block sums must be exact as doubles, and global sums must fit in 63 bits.
        self._units = (
            min(2**53 // BLOCK_ROWS, 2**63 >> spec.rows.row_count.bit_length())
            // _MAX_TARGET
        )
        self._units_per_weight = self._units if spec.rows.weight is None else 1
        self.latest: list[Tree] = []
        self._root: np.ndarray | None = None

    def hand_over(self) -> list[Tree]:
        """Return and clear the pending trees. The caller must apply them to the stored margins."""
        pending_trees, self.latest = self.latest, []
        return pending_trees

    def steps(self) -> Generator[_BlockAggregator | None, np.ndarray, None]:
        """Yield the next aggregator and receive its total over all blocks. Yield None when training is complete."""
        best_loss = np.inf
        for tree_no in range(1, self._settings.trees + 1):
            tree = yield from self._grow(tree_no)
            if self._least_gain is not None:
                total_loss, total_weight = yield partial(_validation_loss, self._units)
                if not total_weight:
                    raise ValueError(
                        "there are no labelled rows to decide when to stop"
                    )
                loss = total_loss / total_weight
                if best_loss - loss < self._least_gain * max(loss, 0.01):
                    break
                best_loss = loss
            self.trees.append(tree)
        yield None

    def _grow(
        self, tree_no: int
    ) -> Generator[_BlockAggregator, np.ndarray, FittedTree]:
        histogram_fn = partial(
            _compute_histograms, self._units, self._binning.width, tree_no == 1
        )
        (root_histogram,) = yield partial(histogram_fn, {}, [ROOT])
        self._root = (
            root_histogram
            if tree_no == 1
            else np.concatenate([root_histogram, self._root[_ROWS:]])
        )
        fitted, splits, level = (
            {ROOT: self._leaf(self._root[:, 0].sum(axis=1))},
            {},
            {ROOT: self._root},
        )
        while level:
            smaller_ids = []
            for node_id, histogram in level.items():
                if best_split := self._best_split(histogram):
                    column, last_bin, left, right = best_split
                    fitted[node_id], splits[node_id] = self._split(
                        fitted[node_id], column, last_bin
                    )
                    fitted[2 * node_id], fitted[2 * node_id + 1] = left, right
                    if 2 * node_id < 2**self._settings.depth:
                        smaller_ids.append(2 * node_id + (right.rows < left.rows))
            computed = (
                dict(
                    zip(smaller_ids, (yield partial(histogram_fn, splits, smaller_ids)))
                )
                if smaller_ids
                else {}
            )
            level = computed | {
                node_id ^ 1: level[node_id // 2] - sums
                for node_id, sums in computed.items()
            }

        step = 2 * self._settings.step_size(tree_no)
        self.latest.append(
            {
                node_id: Node(leaf_value=step * node.mean)
                for node_id, node in fitted.items()
            }
            | splits
        )
        return fitted

    def _split(
        self, node: FittedNode, column: int, last_bin: int
    ) -> tuple[FittedNode, Node]:
        """Return a split on the binning's columns, midway to the next non-empty bin, and its block equivalent."""
        missing_left, feature_idx = divmod(column, len(self._binning.features))
        # Every bin except the first starts at an observed value, so only the first can be empty.
        next_bin = (
            2
            if last_bin == 0 and not self._root[_ROWS, feature_idx, 1]
            else last_bin + 1
        )
        binning_column = self._binning.column(
            self._binning.features[feature_idx], bool(missing_left)
        )
        fitted = node._replace(
            column=binning_column, threshold=(last_bin + next_bin) / 2
        )
        return fitted, Node(column, last_bin + missing_left, missing_left=True)

    def _leaf(self, sums: np.ndarray) -> FittedNode:
        return FittedNode(int(sums[_ROWS]), float(self._mean(sums)))

    def _mean(self, sums: np.ndarray) -> np.ndarray:
        return sums[_TARGETS] / sums[_WEIGHTS] / self._units_per_weight

    def _best_split(
        self, histogram: np.ndarray
    ) -> tuple[int, int, FittedNode, FittedNode] | None:
        """Return the block column, last left bin and children of the first maximum-gain split, if any qualifies."""
        cumulative = histogram.cumsum(axis=2)
        left = np.concatenate([cumulative - histogram[:, :, :1], cumulative], axis=1)
        right = cumulative[:, :1, -1:] - left
        weight = cumulative[_WEIGHTS, 0, -1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (left[_WEIGHTS] / weight)
                * (right[_WEIGHTS] / weight)
                * (self._mean(left) - self._mean(right)) ** 2
            )
        gains[np.minimum(left[_ROWS], right[_ROWS]) < self._settings.min_leaf_rows] = 0
        column, last_bin = divmod(int(gains.argmax()), gains.shape[1])
        if gains[column, last_bin] < MIN_SPLIT_GAIN:
            return None
        return (
            column,
            last_bin,
            self._leaf(left[:, column, last_bin]),
            self._leaf(right[:, column, last_bin]),
        )


def _compute_histograms(
    units: int,
    width: int,
    is_first: bool,
    splits: Tree,
    nodes: Sequence[int],
    latest: Sequence[Tree],
    block: Block,
) -> np.ndarray | int:
    """Sum by node, layer, feature and bin. After the first tree, skip the root's constant row and weight layers."""
    if block.validates:
        return 0
    end_offsets = [len(block.labels)]
    if splits:
        node_rows = _node_row_indices(splits, nodes, block)
        block = block.take(np.concatenate(node_rows))
        end_offsets = np.cumsum([len(indices) for indices in node_rows])
    targets = (
        2.0 * block.labels - 1
        if is_first
        else 4 * (block.labels - logistic(block.after(latest).margins))
    )
    weights = _integer_weights(units, block)
    layers = [np.rint(weights * targets)]
    if is_first or splits:
        layers += [None] if block.weights is None else [None, weights]

    sums = np.empty((len(nodes), len(layers), len(block.bins), width), np.int64)
    for node, rows in enumerate(map(slice, [0, *end_offsets], end_offsets)):
        for feature, bins in enumerate(block.bins):
            node_bins = bins[rows].astype(np.intp)
            for layer, values in enumerate(layers):
                sums[node, layer, feature] = np.bincount(
                    node_bins, None if values is None else values[rows], width
                )
    return sums


def _node_row_indices(
    splits: Tree, nodes: Sequence[int], block: Block
) -> list[np.ndarray]:
    columns = block.columns
    row_masks = {ROOT: np.ones(len(block.labels), bool)}
    for node_id, split in sorted(splits.items()):
        row_masks[2 * node_id + 1] = row_masks[node_id] & split.goes_right(
            columns[split.feature]
        )
        row_masks[2 * node_id] = row_masks.pop(node_id) ^ row_masks[2 * node_id + 1]
    return [np.flatnonzero(row_masks[node_id]) for node_id in nodes]


def _validation_loss(units: int, latest: Sequence[Tree], block: Block) -> np.ndarray:
    """Return total weighted loss and weight as arbitrary-precision integers. Log loss is doubled, as in Spark ML."""
    if not block.validates:
        return np.zeros(2, object)
    weights = np.broadcast_to(_integer_weights(units, block), block.labels.shape)
    losses = 2 * np.logaddexp(0, (1 - 2.0 * block.labels) * block.after(latest).margins)
    return np.array(
        [
            int(np.rint(values).astype(np.int64).sum())
            for values in (weights * losses, weights)
        ],
        object,
    )


def _integer_weights(units: int, block: Block) -> np.ndarray | int:
    return (
        units
        if block.weights is None
        else np.maximum(np.rint(units * block.weights), 1)
    )
