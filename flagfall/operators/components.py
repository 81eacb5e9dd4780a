"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and a path of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``peer``) edges, label each node with the minimum node in its ``component``.

    The minimum node itself has no output row. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.filter(col("node") != col("peer"))
    # From here on, every edge points from the larger node to the smaller one.
    edges = edges.select(
        greatest("node", "peer").alias("node"), least("node", "peer").alias("peer")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "component")


def _find_min_neighbours(edges: DataFrame, of: str) -> DataFrame:
    # Materializing the aggregate lets AQE split a skewed join key. It also provides accurate size statistics:
    # Spark's estimate for a self-join squares with every iteration, until planning alone takes hours.
    return broadcast_if_small(
        materialize(edges.groupBy("node").agg(F.min("peer")).toDF(of, "least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum peer, if it has one."""
    joined = edges.join(_find_min_neighbours(edges, of="peer"), "peer", "left")
    return joined.select("node", coalesce("least", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum peer, and connect its other peers to that minimum."""
    joined = edges.join(_find_min_neighbours(edges, of="node"), "node")
    source = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return joined.select(source.alias("node"), col("least").alias("peer")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("end", "id"))
    nodes = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return nodes.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
