"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_aggregate
from skyledger.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes are omitted from the result. Each step is an aggregation and a join that Spark can split
    across tasks, so node degree is unbounded, and path lengths shrink geometrically.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_aggregate(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return node_stats.filter("has_root = 1 AND edges > 1").isEmpty()
