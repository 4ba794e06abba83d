"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, the number of iterations is logarithmic in the component size, and no adjacency list is
ever collected. Each iteration is staged to shared storage to truncate the query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotcast.operators.joins import join_lookup
from lotcast.session import staged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest reachable node. ``pairs`` is a two-column edge list."""
    endpoints = pairs.toDF("one", "other").filter("one != other")
    edges = staged(
        endpoints.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = join_lookup(
        edges, _find_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = join_lookup(edges, _find_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    nodes = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        nodes.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
