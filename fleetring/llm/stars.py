"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
minimum and a salted join, so the neighbours of a high-degree node never end up in a single task.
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

from fleetring.llm.frames import stored
from fleetring.scale.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node id in its component.

    ``edges`` must have two columns of numeric node ids. Root nodes get no row of their own.
    """
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    current_edges = stored(
        non_loop_edges.select(greatest("one", "other"), least("one", "other"))
        .toDF("high", "low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = stored(_small_star(stored(_large_star(current_edges))))
    return current_edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left", salt_by="high").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, _find_min_neighbours(edges), ["high"], salt_by="low")
    return joined.select(relinked_node, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
