"""Connected components of a graph given as a table of edges.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n
nodes needs about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup
from shopmill.session import ScratchTables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component.

    ``edge_list`` has two columns of non-null nodes. Root nodes have no row of their own.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("root")
    )
    with ScratchTables(edge_list.sparkSession) as scratch:
        edges = scratch.store(edges.where("node != root").distinct())
        while not _is_star_forest(edges):
            previous, edges = edges, scratch.store(
                _small_star(_large_star(edges), skew_of=edges)
            )
            scratch.release(previous)
        return scratch.keep(edges)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, skew_of: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(
        edges, _find_min_neighbours(edges), ["node"], "inner", skew_of=skew_of
    )
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.where("is_upper = 1 AND n > 1").isEmpty()
