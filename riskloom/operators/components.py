"""Connected components by alternating star operations (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. No
step collects a node's neighbours, because each needs only their minimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from riskloom.operators.skew import join_lookup
from riskloom.workspace import checkpoint


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the minimum node of its component (``low``).

    Input edges must have ``low < high``. A component's minimum node has no row of its own.
    """
    edges = checkpoint(input_edges.select("low", "high"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    child_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, min_neighbours, ["high"])
    return joined.select(col("least").alias("low"), child_node.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("high")
    )
    return degrees.filter("high = 1 AND degree > 1").isEmpty()
