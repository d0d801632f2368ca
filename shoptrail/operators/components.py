"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations grows only logarithmically with the longest path.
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

from shoptrail.operators.skew import Skew, measure_skew, salted_join
from shoptrail.sources.scratch import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `links` is a two-column undirected edge list. Returns (node, component) for every linked node
    except the smallest node of each component.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
    edge_count = edges.count()
    while not _is_star_forest(edges):
        low_skew = measure_skew(edges, ["low"], edge_count)
        high_skew = measure_skew(edges, ["high"], edge_count)
        edges = checkpoint(_small_star(_large_star(edges, low_skew), high_skew))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, low_skew: Skew) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, low_skew, "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, high_skew: Skew) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _find_min_neighbours(edges), high_skew)
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()
