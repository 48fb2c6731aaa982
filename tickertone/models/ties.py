"""Deterministic tie-breaking for equal-gain splits, so models do not depend on a learner's floating-point rounding.

Ties are common on small datasets. Those between splits that partition the rows differently are broken by perturbing
each row's weight slightly from 1. Splits that partition them identically train the same and are canonicalised afterwards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import finite
from tickertone.models.binning import Binning
from tickertone.models.boosting import FittedNode
from tickertone.models.trees import ROOT, feature_arrays, feature_columns

_WEIGHT_RANGE = 1e-3
_NO_BIN = np.iinfo(np.int32).max

FittedTree = dict[int, FittedNode]


def tie_breaking_weight(features: Sequence[str], seed: int) -> Column:
    """Return a deterministic weight close to 1, derived from a hash of the row's label and features."""
    return (
        1
        + _WEIGHT_RANGE
        * F.xxhash64(F.lit(seed), "label", *map(finite, features))
        / 2.0**64
    )


def compute_node_bounds(trees: Sequence[FittedTree], bins: np.ndarray) -> np.ndarray:
    """Return each node's minimum bins followed by its negated maximum bins, ordered by tree and node ID.

    Negating the maxima lets partial results be merged with an element-wise minimum.
    """
    signed_bins, bounds = np.hstack([bins, -bins]), []
    for tree in trees:
        rows_by_node = {ROOT: signed_bins}
        for node_id, (_, _, column, threshold) in sorted(tree.items()):
            rows = rows_by_node.pop(node_id)
            bounds.append(rows.min(axis=0, initial=_NO_BIN))
            if threshold is not None:
                left_mask = rows[:, column] <= threshold
                rows_by_node[2 * node_id], rows_by_node[2 * node_id + 1] = (
                    rows[left_mask],
                    rows[~left_mask],
                )
    return np.array(bounds)


def compute_table_bounds(
    trees: Sequence[FittedTree], df: DataFrame, binning: Binning
) -> np.ndarray:
    """Run ``compute_node_bounds`` over a DataFrame of any size. Each partition emits one set of partial bounds."""

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounds = np.array([_NO_BIN])
        for batch in batches:
            bins = binning.apply(feature_arrays(binning.features, batch.columns))
            bounds = np.minimum(bounds, compute_node_bounds(trees, bins).ravel())
        yield pa.record_batch({"place": np.arange(len(bounds)), "least": bounds})

    partial_bounds_df = df.select(feature_columns(binning.features)).mapInArrow(
        compute_partition_bounds, "place bigint, least bigint"
    )
    merged = (
        partial_bounds_df.groupBy("place")
        .agg(F.min("least").alias("least"))
        .toArrow()
        .sort_by("place")
    )
    return merged["least"].to_numpy().reshape(sum(map(len, trees)), -1)


def canonicalize_splits(
    trees: Sequence[FittedTree], bounds: np.ndarray
) -> list[FittedTree]:
    """Rewrite each split to use the first column that separates its children, with the threshold at the midpoint."""
    bounds_iter = iter(bounds.reshape(len(bounds), 2, -1) * [[1], [-1]])
    canonical_trees = []
    for tree in trees:
        node_bounds = {node_id: next(bounds_iter) for node_id in sorted(tree)}
        canonical_tree = {}
        stack = [(ROOT, ROOT)]
        while stack:
            old_id, new_id = stack.pop()
            canonical_tree[new_id] = tree[old_id]
            if tree[old_id].threshold is not None:
                min_bins, max_bins = np.stack(
                    [node_bounds[2 * old_id], node_bounds[2 * old_id + 1]], axis=1
                )
                column = int((max_bins.min(axis=0) < min_bins.max(axis=0)).argmax())
                threshold = (
                    float(max_bins[:, column].min() + min_bins[:, column].max()) / 2
                )
                canonical_tree[new_id] = tree[old_id]._replace(
                    column=column, threshold=threshold
                )
                lower_side = int(min_bins[:, column].argmin())
                stack += (2 * old_id + lower_side, 2 * new_id), (
                    2 * old_id + 1 - lower_side,
                    2 * new_id + 1,
                )
        canonical_trees.append(canonical_tree)
    return canonical_trees
