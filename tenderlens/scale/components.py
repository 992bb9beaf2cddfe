"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no step collects all of a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.scale.groups import lookup
from tenderlens.workspace import IntermediateTables


def connected_components(edges: DataFrame, one_end: str, other_end: str) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``."""
    endpoints = edges.select(
        F.greatest(one_end, other_end), F.least(one_end, other_end)
    )
    with IntermediateTables(edges.sparkSession) as intermediates:
        current_edges = intermediates.store(
            endpoints.toDF("high", "low").filter("high != low").distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = intermediates.store(_small_star(_large_star(current_edges)))
        leaves = current_edges.select(
            F.col("high").alias("node"), F.col("low").alias("root")
        )
        return intermediates.keep(
            leaves.union(current_edges.select("low", "low").distinct())
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
