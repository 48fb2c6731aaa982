"""Exact Shapley values of tree predictions (Lundberg, Erion and Lee, 2018).

When only some features are known, a split on an unknown feature takes the cover-weighted average of its children.
A leaf's weight is then a product with one factor per feature on its path, so its Shapley values depend only on which
of the row's features satisfy the path's splits. They are precomputed once per leaf and looked up for each row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.models.inference import model_udf
from tickertone.models.trees import (
    ROOT,
    FeatureValues,
    Tree,
    TreeModel,
    feature_arrays,
    feature_columns,
    get_leaf_ids,
)
from tickertone.schemas import require_columns


class _Path(NamedTuple):
    """A root-to-leaf path: per feature, the child nodes its splits lead to and the fraction of cover they retain."""

    children: dict[str, list[int]]
    shares: np.ndarray
    leaf_value: float


def with_contributions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per input row and ``feature``. A row's contributions plus ``base_margin`` sum to its log odds."""
    require_columns(df, model.features, "feature table")
    paths = [
        [_path(tree, leaf_id) for leaf_id in get_leaf_ids(tree)]
        for tree in model.trees.values()
    ]
    base_margin = float(
        sum(
            path.leaf_value * path.shares.prod()
            for tree_paths in paths
            for path in tree_paths
        )
    )
    quadrature = np.polynomial.legendre.leggauss(len(model.features) // 2 + 1)
    tables = [
        [(path.children, _shapley_table(path, *quadrature)) for path in tree_paths]
        for tree_paths in paths
    ]

    @model_udf("array<double>")
    def shapley_values(*arrays: pa.Array) -> pa.Array:
        values = feature_arrays(model.features, arrays)
        totals = {name: np.zeros(len(arrays[0])) for name in model.features}
        for tree, leaf_tables in zip(model.trees.values(), tables):
            masks = _child_row_masks(tree, values)
            for children, table in leaf_tables:
                feature_matches = (
                    np.all([masks[child] for child in child_ids], axis=0)
                    for child_ids in children.values()
                )
                bitmask = np.intp(
                    sum(
                        matches * np.uint16(1 << bit)
                        for bit, matches in enumerate(feature_matches)
                    )
                )
                for name, lookup in zip(children, table):
                    totals[name] += lookup.take(bitmask)
        flat = np.column_stack(list(totals.values())).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, len(totals), dtype=np.int32), flat
        )

    contributions = F.posexplode_outer(
        shapley_values(*feature_columns(model.features))
    ).alias("index", "contribution")
    return df.select("*", contributions).select(
        *df.columns,
        F.get(F.lit(list(model.features)), "index").alias("feature"),
        "contribution",
        F.lit(base_margin).alias("base_margin"),
    )


def _path(tree: Tree, leaf_id: int) -> _Path:
    children: dict[str, list[int]] = {}
    node_id = leaf_id
    while node_id != ROOT:
        children.setdefault(tree[node_id // 2].feature, []).append(node_id)
        node_id //= 2
    cover_fractions = [
        np.prod([tree[child].cover / tree[child // 2].cover for child in child_ids])
        for child_ids in children.values()
    ]
    return _Path(children, np.array(cover_fractions), tree[leaf_id].leaf_value)


def _shapley_table(path: _Path, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a lookup table of the leaf's contributions, indexed by feature and by bitmask of matching features.

    A Shapley value is the integral of a feature's marginal contribution over the probability t that each other feature
    is known (Owen, 1972). The integrand is a polynomial in t, which Gauss-Legendre quadrature integrates exactly.
    """
    num_features = len(path.shares)
    matches = (np.arange(1 << num_features)[:, None] >> np.arange(num_features)) & 1
    delta = matches - path.shares
    factors = path.shares + delta * ((points + 1) / 2)[:, None, None]
    other_factors = factors.prod(axis=2, keepdims=True) / factors
    return np.ascontiguousarray(
        (path.leaf_value * delta * np.tensordot(weights / 2, other_factors, 1)).T
    )


def _child_row_masks(tree: Tree, values: FeatureValues) -> dict[int, np.ndarray]:
    """Return, for each non-root node, a mask of the rows that its parent's split would route to it."""
    masks = {}
    for node_id in tree.keys() - get_leaf_ids(tree):
        masks[2 * node_id + 1] = tree[node_id].goes_right(values[tree[node_id].feature])
        masks[2 * node_id] = ~masks[2 * node_id + 1]
    return masks
