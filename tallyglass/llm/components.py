"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyglass.llm.tables import skew_aware_join, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each node in the edges `(a, b)` connected to a smaller node.

    A component is identified by its smallest node. Each iteration is materialised, and the number
    of iterations is logarithmic in the node count. Neighbours are only aggregated to their
    minimum, never collected into adjacency lists.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links = store(oriented.distinct(), "links")
    while not _is_star_forest(links):
        links = _small_star_step(_large_star_step(links))
    return links.toDF("node", "component")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return store(links.groupBy("high").agg(F.min("low").alias("lowest")), "lowest")


def _large_star_step(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    joined = skew_aware_join(links, min_neighbours, ["low"], "left")
    return store(
        joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct(), "links"
    )


def _small_star_step(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(links, _find_min_neighbours(links), ["high"])
    relinked = joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
    return store(relinked.distinct(), "links")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    ends = links.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees = ends.groupBy("node").agg(
        count("*").alias("degree"), F.max("down").alias("down")
    )
    return degrees.filter("down = 1 AND degree > 1").isEmpty()
