"""Connected components using only DataFrame operations.

Implements the alternating large-star, small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), whose iteration count grows with the logarithm of a component's size rather than its diameter. Each
step is a partially aggregated minimum and a join, so a high-degree node's neighbours are never collected in one place.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from siftline.llm.frames import materialize
from siftline.sources.scratch import drop_staged


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """For each node, compute the minimum of itself and its neighbours (``root``) and its largest neighbour (``last``)."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    return adjacency.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("root"),
        F.max("neighbour").alias("last"),
    )


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return edges.join(roots, col("low") == col("node")).selectExpr(
        "high", "root AS low"
    )


def _small_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(roots, col("high") == col("node"))
    return joined_df.selectExpr("if(low = root, high, low) AS high", "root AS low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its connected component as ``root``.

    ``edges`` has two columns of the same sortable type. Edges are treated as undirected; duplicates, self-loops and
    edges with a null endpoint are ignored. Every iteration is staged in shared storage, so losing an executor
    recomputes only part of one iteration.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges.distinct())
    steps = cycle((_small_star, _large_star))
    while True:
        nodes = materialize(_aggregate_neighbourhoods(edges))
        if nodes.filter("root < node AND root < last").isEmpty():
            drop_staged(edges)
            return nodes.select("node", "root")
        next_edges = materialize(next(steps)(edges, nodes).distinct())
        drop_staged(edges)
        drop_staged(nodes)
        edges = next_edges


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    connected_nodes = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = materialize(
        connected_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labelled_nodes = nodes.join(
        connected_nodes.join(component_ids, "root").select("node", "component_id"),
        "node",
        "left",
    )
    return labelled_nodes.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
