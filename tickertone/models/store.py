"""Saving and loading direction models.

A model is a Parquet table of tree nodes, with its feature names and settings in the schema metadata. Each save adds
a version under the model's path and loads read the latest committed version, so replacing a model is atomic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.limits import collect_bounded
from tickertone.models.trees import LEAF, TreeModel
from tickertone.schemas import FEATURES, TREE_NODES
from tickertone.sources.tables import read_parquet, create_local_dataframe
from tickertone.sources.versions import (
    next_version,
    list_committed_versions,
    write_version,
)

MAX_MODEL_NODES = 500_000
"""Limit on model size, since the model is sent to every task. Allows 16,000 trees of depth 4."""


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Save ``model`` as the latest version at ``path``, which is the one ``load_model`` reads."""
    save_nodes(
        create_local_dataframe(spark, model.node_rows(), TREE_NODES).coalesce(1),
        model.features,
        model.settings,
        path,
    )


def load_model(spark: SparkSession, path: str, symbol: str | None = None) -> TreeModel:
    """Load a saved model, or the model for ``symbol`` from a set of per-symbol models."""
    nodes_df = read_nodes(spark, path)
    features, settings = read_model_metadata(nodes_df)
    selected_df = (
        nodes_df if symbol is None else nodes_df.filter(F.col("symbol") == symbol)
    )
    if symbol is None and "symbol" in nodes_df.columns:
        raise ValueError(f"{path} holds one model per symbol; name the symbol")
    rows = collect_bounded(
        selected_df.select(*TREE_NODES), MAX_MODEL_NODES, "tree nodes"
    )
    if symbol is not None and not rows:
        raise KeyError(f"{path} holds no model for {symbol}")
    unknown_features = {row.feature for row in rows} - {LEAF, *features}
    if unknown_features:
        raise ValueError(
            f"the model at {path} splits on unknown features: {', '.join(sorted(unknown_features))}"
        )
    return TreeModel.from_node_rows(features, rows, settings)


def save_nodes(
    nodes_df: DataFrame,
    features: Sequence[str],
    settings: Mapping[str, object],
    path: str,
) -> None:
    annotated_df = nodes_df.withMetadata(
        "feature", {"features": list(features), "settings": dict(settings)}
    )
    write_version(annotated_df, path, next_version(nodes_df.sparkSession, path))


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed node table, or ``path`` itself if it is an unversioned, externally written table."""
    versions = list_committed_versions(spark, path)
    return read_parquet(
        spark,
        versions[max(versions)] if versions else path,
        TREE_NODES,
        list(TREE_NODES),
    )


def read_model_metadata(
    nodes_df: DataFrame,
) -> tuple[Sequence[str], Mapping[str, object]]:
    """Return a node table's feature names and settings. Tables without metadata default to the standard features."""
    metadata = nodes_df.schema["feature"].metadata
    return metadata.get("features", FEATURES), metadata.get("settings", {})
