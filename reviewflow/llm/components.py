"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the component size, and no step collects a node's full
adjacency list.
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
)

from reviewflow.sources.scratch import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum connected id) for a two-column edge list.

    The minimum id of each component has no row of its own.
    """
    edges = _stage_canonical_edges(pairs)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return _stage_canonical_edges(joined.select("high", coalesce("least", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return _stage_canonical_edges(
        edges.join(min_neighbours, "high").select("low", "least").union(min_neighbours)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("high").agg(F.min("low").alias("least")))


def _stage_canonical_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").where(col("one") != col("other"))
    high = greatest("one", "other").alias("high")
    low = least("one", "other").alias("low")
    return stage(edges.select(high, low).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("high")
    )
    return nodes.where((col("high") == 1) & (col("degree") > 1)).isEmpty()
