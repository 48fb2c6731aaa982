"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.skew import join_skewed
from tickertone.sources.workspace import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected edge list (``source``, ``target``).

    Returns ``node`` and ``component``, the smallest reachable node. Nodes may have any orderable type. Self-loops
    and edges with a null endpoint are ignored, and nodes with no other edges are omitted.

    Implements Liu and Tarjan's algorithm A (2019): connect, shortcut, alter. The edge count never grows, and the
    number of iterations is logarithmic in the component size. It uses only partially aggregated minima and joins
    that Spark can split, so high-degree nodes are not a bottleneck. Each iteration is checkpointed to shared storage.
    """
    with RollingCheckpoint() as checkpoint:
        edges = checkpoint.pass_on(
            _canonicalize_edges(edges, F.col("source"), F.col("target"), F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            edges = checkpoint.pass_on(_contract_edges(edges))
        leaves = edges.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        )
        roots = leaves.select(F.col("component").alias("node"), "component").distinct()
        return materialize(leaves.unionByName(roots), "components")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest reachable ``first_id``, to a DataFrame with one row per ``node``."""
    members = connected_components(edges)
    component_ids = (
        members.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    assignments = join_skewed(members, component_ids, ["component"]).drop("component")
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _canonicalize_edges(
    edges: DataFrame, source: Column, target: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(source, target).alias("high"), F.least(source, target).alias(
        "low"
    )
    return (
        edges.filter(source != target)
        .groupBy(*endpoints)
        .agg(F.bool_or(changed).alias("moved"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction step, taking each node's smallest neighbour as its parent.

    The edge to the parent is shortcut to the grandparent. All other edges are rewired to their endpoints' parents.
    """
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    edges = join_skewed(
        join_skewed(edges, parents, ["high"]),
        parents.toDF("low", "above_low"),
        ["low"],
        "left",
    )
    is_parent_edge = F.col("low") == F.col("parent")
    return _canonicalize_edges(
        edges,
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
        F.coalesce("above_low", "low"),
        ~is_parent_edge | F.col("above_low").isNotNull(),
    )
