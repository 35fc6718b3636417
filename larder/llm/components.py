"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the lowest id in its component.

    Root nodes have no output row. The edge count never grows, and a node's neighbours are only
    aggregated, never collected, so components can be of any size. Each iteration is materialized,
    so losing an executor recomputes at most one.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    steps = cycle((_small_star, _large_star))
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(_aggregate_neighbourhoods(edges))
        if nodes.filter("lowest < node AND n > 1").isEmpty():
            return edges
        edges = next(steps)(edges, nodes)


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its degree ``n`` and the ``lowest`` id among it and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    min_id = F.least(F.min("root"), "node").alias("lowest")
    return symmetric_edges.groupBy("node").agg(F.count("*").alias("n"), min_id)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the lowest id in its neighbourhood."""
    reversed_edges = edges.toDF("higher", "node")
    joined = lookup_join(
        reversed_edges, nodes, ["node"], key_counts=nodes, row_key="higher"
    )
    return joined.select("higher", "lowest").toDF("node", "root")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the lowest id among them."""
    joined = lookup_join(edges, nodes, ["node"], key_counts=nodes, row_key="root")
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("lowest").alias("root"))
