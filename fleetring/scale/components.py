"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and paths shrink geometrically, so even long paths converge in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from fleetring.scale.joins import salted_join
from fleetring.scale.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to the minimum node of its connected component.

    Input and output edges are ``(high, low)`` pairs with ``high > low``. The minimum node of each
    component appears only as ``low``.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a lower one."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_join(edges, min_neighbours, ["low"], "left", salt_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    other_neighbours = salted_join(
        edges, min_neighbours, ["high"], salt_by="low"
    ).filter("low > lowest")
    return (
        min_neighbours.union(other_neighbours.select("low", "lowest"))
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
