"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from starboard.workspace import stage_as_parquet


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component ids; unmatched nodes are unchanged.

    Both join sides are shuffled straight from storage, so AQE can split high-degree nodes' rows.
    """
    lookup_df = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller one, and drop self-loops."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "component"
    )
    return edges.select(*endpoints).filter(col("node") != col("component"))


def _find_roots(forest: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping, halving the tree depth in each iteration."""
    while True:
        parents = forest.select(col("component").alias("node")).distinct()
        if forest.join(parents, "node", "left_semi").isEmpty():
            return forest
        forest = stage_as_parquet(relabel(forest, "component", forest), "forest")


def compose(components: DataFrame | None, merges: DataFrame) -> DataFrame:
    """Update the node-to-component mapping with ``merges``, a component-to-component mapping."""
    if components is None:
        return merges
    return stage_as_parquet(
        relabel(components, "component", merges).union(merges), "components"
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a materialized edge list to ``component``, its smallest reachable node.

    Each component's smallest node is omitted. In each iteration, every node hooks to its smallest
    neighbour and the resulting trees are contracted to their roots. Every two iterations at least
    halve the remaining nodes. Edges of high-degree nodes only go through partial aggregates and joins.
    """
    edges = _orient_edges(pairs)
    components = None
    while not edges.isEmpty():
        forest = edges.groupBy("node").agg(F.min("component").alias("component"))
        roots = _find_roots(stage_as_parquet(forest, "forest"))
        components = compose(components, roots)
        contracted = relabel(relabel(edges, "node", roots), "component", roots)
        edges = stage_as_parquet(_orient_edges(contracted).distinct(), "edges")
    return edges.limit(0) if components is None else components
