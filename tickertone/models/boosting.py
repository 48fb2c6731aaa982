"""Hyperparameters for gradient boosting on log loss (Friedman, 2001), and conversion of trees to a direction model."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from tickertone.models.binning import Binning
from tickertone.models.trees import Node, TreeModel

MIN_SPLIT_GAIN = 1e-12
"""Minimum variance reduction for a split. Smaller gains are floating-point noise."""


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``learning_rate`` is the fraction of a Newton step a tree takes at probability 0.5."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 256
    min_leaf_rows: int = 4
    seed: int = 42

    def __post_init__(self):
        if (
            min(
                self.trees,
                self.depth,
                self.learning_rate,
                self.bins - 1,
                self.min_leaf_rows,
            )
            <= 0
        ):
            raise ValueError(
                f"boosting needs positive settings and two bins at least: {self}"
            )

    def step_size(self, tree_no: int) -> float:
        """Return a tree's weight on Spark ML's half-log-odds scale. No shrinkage is applied to the first tree."""
        return 1.0 if tree_no == 1 else self.learning_rate / 2


FINAL_SETTINGS = BoostingSettings()
VALIDATION_SETTINGS = BoostingSettings(trees=50)


class FittedNode(NamedTuple):
    """A regression tree node over binned features: row count, mean target and, for internal nodes, the split."""

    rows: int
    mean: float
    column: int = -1
    threshold: float | None = None


def to_model(
    fitted: Iterable[Mapping[int, FittedNode]],
    binning: Binning,
    settings: BoostingSettings,
) -> TreeModel:
    """Convert regression trees on bin indices to a model on raw features. Node IDs follow ``trees.Tree``."""

    def convert_node(
        tree_no: int, tree: Mapping[int, FittedNode], node_id: int
    ) -> Node:
        row_count, mean, column, threshold = tree[node_id]
        if threshold is None:
            return Node(
                leaf_value=2 * settings.step_size(tree_no) * mean, cover=row_count
            )
        return binning.split(
            column, threshold, tree[2 * node_id].rows, tree[2 * node_id + 1].rows
        )

    trees = {
        tree_no: {
            node_id: convert_node(tree_no, tree, node_id) for node_id in sorted(tree)
        }
        for tree_no, tree in enumerate(fitted, 1)
    }
    return TreeModel(binning.features, trees, asdict(settings))
