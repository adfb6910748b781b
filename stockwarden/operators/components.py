"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component. Roots have no row of their own.

    ``pairs`` is an edge list with two columns of the same orderable type. Each iteration is written to the
    shared scratch directory to truncate lineage, so losing an executor costs at most the current iteration.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = materialize(edges.filter("node > root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), edges), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup_join(edges, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame, previous_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, estimating skew from ``previous_edges``."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["node"], proxy=previous_edges)
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND links > 1").isEmpty()
