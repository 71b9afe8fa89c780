"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize


def star_components(links: DataFrame) -> DataFrame:
    """Return (id, root) for each non-root node, given undirected (id, other) edges.

    Each component converges to a star rooted at its minimum id in a logarithmic number of iterations.
    Adjacency lists are never collected: the minimum neighbour is a partial aggregate that is joined
    back, for unconverged nodes only. Each iteration is checkpointed to the shared directory.
    """
    edges = links.selectExpr(
        "greatest(id, other) AS high", "least(id, other) AS low"
    ).filter("high <> low")
    while True:
        edges = materialize(edges.distinct())
        unconverged_nodes = Lookup.of(_find_unconverged_nodes(edges))
        if unconverged_nodes.is_empty:
            return edges.toDF("id", "root")
        edges = _small_star(_large_star(edges, unconverged_nodes))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return (low, least) for the nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.selectExpr(
        "stack(2, high, low, low, bigint(NULL)) AS (node, smaller)"
    )
    nodes = endpoints.groupBy(col("node").alias("low")).agg(
        F.min("smaller").alias("least"), count("*").alias("degree")
    )
    return nodes.filter("least IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, unconverged_nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return unconverged_nodes.join(edges, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbour_ranges = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )
    multi_parent_nodes = Lookup.of(
        neighbour_ranges.filter("least < greatest").drop("greatest")
    )
    return multi_parent_nodes.join(edges, ["high"], "left").selectExpr(
        "if(least < low, low, high) AS high", "coalesce(least, low) AS low"
    )
