"""The direction model, an additive decision tree ensemble, and functions to score DataFrames with it.

A hundred trees in one SQL expression exceed Spark's codegen method size limit, so trees are evaluated on
Arrow batches instead. The model is serialized in the UDF closure; scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import (
    MIN_PROBABILITY,
    UP_THRESHOLD,
    sigmoid,
    up_label,
)
from tickertone.models.inference import model_udf
from tickertone.schemas import require_columns

ROOT = 1
LEAF = "leaf"

SCORING_DECIMALS = 8
"""Rounding precision for newly computed features, so that floating-point summation order cannot flip a split."""


class Node(NamedTuple):
    """A leaf, or a split that sends values below ``split_value`` to the left."""

    feature: str = LEAF
    split_value: float = 0.0
    missing_left: bool = False
    leaf_value: float = 0.0
    cover: int = 0

    def goes_right(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values routed right. Missing values are NaN, for which both comparisons are false."""
        return (
            values >= self.split_value
            if self.missing_left
            else ~(values < self.split_value)
        )


Tree = dict[int, Node]
"""Nodes keyed by ID: the children of node n are 2n and 2n + 1."""

FeatureValues = Mapping[str, np.ndarray]


def get_leaf_ids(tree: Tree) -> list[int]:
    return sorted(node_id for node_id, node in tree.items() if node.feature == LEAF)


def leaf_positions(tree: Tree, values: FeatureValues) -> np.ndarray:
    """Return the index in ``get_leaf_ids(tree)`` of the leaf that each row reaches."""
    index_type = np.min_scalar_type(len(tree)).type
    positions = {
        node_id: index_type(position)
        for position, node_id in enumerate(get_leaf_ids(tree))
    }

    def traverse(node_id: int) -> np.ndarray:
        if node_id in positions:
            return positions[node_id]
        node = tree[node_id]
        left = traverse(2 * node_id)
        right = traverse(2 * node_id + 1)
        # Branchless equivalent of np.where(goes_right, right, left).
        return left ^ (node.goes_right(values[node.feature]) * (left ^ right))

    return np.full(len(next(iter(values.values()))), traverse(ROOT), np.intp)


def predict_tree(tree: Tree, values: FeatureValues) -> np.ndarray:
    return np.array([tree[node_id].leaf_value for node_id in get_leaf_ids(tree)]).take(
        leaf_positions(tree, values)
    )


@dataclass(frozen=True)
class TreeModel:
    """An ordered ensemble of trees, keyed by ID, whose leaf values sum to the log odds of Up."""

    features: tuple[str, ...]
    trees: Mapping[int, Tree]
    settings: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_node_rows(
        cls, features: Sequence[str], rows: Iterable[Sequence], settings=None
    ) -> "TreeModel":
        """Build a model from rows that follow the ``schemas.TREE_NODES`` schema."""
        trees: dict[int, Tree] = {}
        for tree_id, node_id, *node_fields in sorted(rows):
            trees.setdefault(tree_id, {})[node_id] = Node(*node_fields)
        return cls(tuple(features), trees, settings or {})

    def node_rows(self) -> list[tuple]:
        return [
            (tree_id, node_id, *node)
            for tree_id, tree in self.trees.items()
            for node_id, node in tree.items()
        ]

    def first_trees(self, count: int) -> "TreeModel":
        """Return the model truncated to its first ``count`` trees, as if boosting had stopped there."""
        return replace(
            self,
            trees=dict(list(self.trees.items())[:count]),
            settings={**self.settings, "trees": count},
        )

    def margins(self, values: FeatureValues) -> np.ndarray:
        return sum(
            (predict_tree(tree, values) for tree in self.trees.values()),
            np.zeros(len(values[self.features[0]])),
        )


def feature_columns(features: Iterable[str]) -> list[Column]:
    return [F.col(name).cast("double") for name in features]


def feature_arrays(
    features: Iterable[str], arrays: Iterable[pa.Array]
) -> dict[str, np.ndarray]:
    """Convert Arrow columns to NumPy arrays keyed by feature name, replacing null and non-finite values with NaN."""
    numpy_arrays = (array.to_numpy(zero_copy_only=False) for array in arrays)
    return {
        name: np.where(np.isfinite(values), values, np.nan)
        for name, values in zip(features, numpy_arrays)
    }


def up_probability(model: TreeModel, decimals: int | None = None) -> Column:
    """Return the predicted probability of Up. Feature columns are first rounded to ``decimals``, if given."""

    @model_udf("double")
    def tree_margin(*arrays: pa.Array) -> pa.Array:
        return pa.array(model.margins(feature_arrays(model.features, arrays)))

    columns = feature_columns(model.features)
    return sigmoid(
        tree_margin(
            *(
                columns
                if decimals is None
                else [F.round(column, decimals) for column in columns]
            )
        )
    )


def up_probability_by(key_col: str, models: Mapping[int, TreeModel]) -> Column:
    """Return the predicted probability of Up, using ``key_col`` to select the model for each row."""
    features = sorted({name for model in models.values() for name in model.features})

    @model_udf("double")
    def tree_margin(*arrays: pa.Array) -> pa.Array:
        keys = arrays[0].to_numpy(zero_copy_only=False)
        values = feature_arrays(features, arrays[1:])
        margins = np.full(len(keys), np.nan)
        for model_key, model in models.items():
            indices = np.flatnonzero(keys == model_key)
            margins[indices] = model.margins(
                {name: column[indices] for name, column in values.items()}
            )
        return pa.array(margins, from_pandas=True)

    return sigmoid(tree_margin(key_col, *feature_columns(features)))


def with_prediction_columns(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` as ``pred_prob`` and its thresholded label as ``pred_label``."""
    return df.withColumn("pred_prob", probability).withColumn(
        "pred_label", up_label("pred_prob")
    )


def with_predictions(
    df: DataFrame, model: TreeModel, decimals: int | None = None
) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label`` to every row. Features are resolved by name and no label is needed."""
    require_columns(df, model.features, "feature table")
    return with_prediction_columns(df, up_probability(model, decimals))


def staged_scores(labelled_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute accuracy and log loss after each tree. Each batch is pre-aggregated to one row per tree."""
    require_columns(labelled_df, ["label", *model.features], "feature table")

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_arrays(model.features, batch.columns)
            is_up = batch["label"].to_numpy() == 1
            margin, totals = np.zeros(batch.num_rows), []
            for tree_id, tree in model.trees.items():
                margin += predict_tree(tree, values)
                probability = logistic(margin)
                true_class_prob = np.maximum(
                    np.abs(~is_up - probability), MIN_PROBABILITY
                )
                num_correct = np.count_nonzero((probability >= UP_THRESHOLD) == is_up)
                totals.append(
                    {
                        "tree": tree_id,
                        "rows": batch.num_rows,
                        "right": num_correct,
                        "loss": -np.log(true_class_prob).sum(),
                    }
                )
            if totals:
                yield pa.RecordBatch.from_pylist(totals)

    return (
        labelled_df.select(*feature_columns(model.features), "label")
        .mapInArrow(
            aggregate_batches, "tree bigint, rows bigint, right bigint, loss double"
        )
        .groupBy(F.col("tree").cast("int").alias("tree_count"))
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("right") / F.sum("rows")).alias("accuracy"),
            (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        )
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))
