"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.sources.storage import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root `node` that has an edge, with its `root`: the smallest node in its component.

    `input_edges` has two columns of node ids. Each step is an aggregation with a map-side combine and a
    many-to-one join, so adjacency lists are never collected and the number of edges never grows.
    A chain of n nodes converges in about log n steps.
    """
    endpoints = input_edges.toDF("one", "other").filter("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = scratch.store(edges.distinct())
        symmetric_edges = edges.union(edges.select("root", "node"))
        min_max_aggs = [F.min("node").alias("lowest"), F.max("node").alias("highest")]
        neighbor_bounds = scratch.store(
            symmetric_edges.groupBy("root").agg(*min_max_aggs)
        )
        if neighbor_bounds.filter("lowest < root AND lowest < highest").isEmpty():
            return edges
        # Connect each node's larger neighbors to its minimum neighbor (large-star), then its smaller ones (small-star).
        large_star_edges = edges.join(neighbor_bounds, "root").selectExpr(
            "node", "least(root, lowest) AS root"
        )
        min_neighbors = scratch.store(
            large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        edges = large_star_edges.join(min_neighbors, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )


def with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `component` column with the root of each `node`, defaulting to the node itself."""
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def with_component_min(
    nodes: DataFrame, roots: DataFrame, column: str, scratch: Scratch
) -> DataFrame:
    """Add a `leader` column with the minimum of `column` over the component of each `node`."""
    labeled_nodes = with_component(nodes, roots)
    component_mins = labeled_nodes.groupBy("component").agg(
        F.min(column).alias("leader")
    )
    return labeled_nodes.join(scratch.store(component_mins), "component").drop(
        "component"
    )
