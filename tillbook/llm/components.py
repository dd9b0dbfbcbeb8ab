"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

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

from tillbook.operators.joins import join_lookup
from tillbook.workspace import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its minimum reachable id.

    That id is its ``component``; the minimum node itself has no row. The number of iterations is
    logarithmic in the component size, and no step collects all of a node's neighbours in one task.
    """
    id_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = checkpoint(oriented.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _get_min_neighbours(edges).toDF("low", "least"), ["low"], "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("lower")
    )
    return degrees.filter((col("lower") > 0) & (col("all") > 1)).isEmpty()
